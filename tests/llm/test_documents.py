"""Corpus operators on small made-up documents, against plain brute-force versions."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from salescast.llm import archive, components, decontaminate, mixing, personal, quality, repeats, secrets, sharding, simhash
from salescast.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, last string"
WORDS = "river stone amber window market signal garden copper ladder winter saddle meadow".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), n), rng.integers(0, 40, n)))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, a shared passage, odd and missing values, a repeated row."""
    passage, long_text = prose(1, 30), prose(2, 3000)
    texts = [prose(i + 10, 60) for i in range(12)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), "x") for i, t in enumerate(texts)]
    rows += [
        (20, texts[0], "en", "s0", None, None), (21, texts[0] + " tail", "en", None, 1, "y"),
        (22, f"Start {passage} end one", "en", "s1", 1, "y"), (23, f"Other {passage} finish", None, "s1", 1, "y"),
        (24, long_text, "en", "s2", 1, "y"), (25, long_text[:9000] + " née Ünïcode " + long_text[9000:], "en", "s2", 1, "y"),
        (26, None, None, None, None, None), (27, "", "en", "s0", 0, "y"), (28, " \t\n", "en", "s0", 3, "y"),
        (None, texts[3], "en", "s0", 5, "y"), (29, texts[5], "en", "s1", 7, "y"), (29, texts[5], "en", "s1", 7, "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def pairs(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def simhash_by_hand(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.collect()
    prints = [simhash_by_hand(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted(((r.doc_id, f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)), key=repr)
    assert pairs(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == expected


def test_bit_sliced_distances():
    rng = np.random.default_rng(0)
    left = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in left]
    right = left ^ np.array(flips, np.uint64)
    for radius in (0, 1, 2, 3):
        assert (simhash.within_distance(left, right, radius) == [f.bit_count() <= radius for f in flips]).all()


@pytest.mark.parametrize("parts", [1, 30])
def test_components_of_chains_and_stars(spark, parts):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 1)]
    found = components.connected_components(spark.createDataFrame(edges, "u long, v long").repartition(parts), Scratch(spark, "test"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert dict(pairs(found, "node", "root")) == expected


@pytest.mark.parametrize("block_bytes", [8 << 20, 3000])
def test_repeats_match_every_string_of_fifty_bytes(docs, block_bytes):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    last = 1 << 63
    first = {}
    for doc, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], last), last if doc is None else doc)
    expected = []
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < (last if doc is None else doc):
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((doc, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs, block_bytes=block_bytes)
    assert pairs(found, "*") == sorted(expected, key=repr)


def test_intervals_are_nested_groups_of_common_prefixes():
    assert set(repeats.intervals([3, 5, 5, 1, 4], 2)) == {(1, 4, 5), (0, 4, 3), (4, 6, 4)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_leaks_are_found_and_clean_text_is_left(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    item = prose(99, 36)
    words = item.split()
    edited = " ".join(w if i % 12 != 5 else "changed" for i, w in enumerate(words))
    texts = {1: f"{prose(3, 50)} {item} {prose(4, 50)}", 2: f"{prose(5, 13)} {edited} {prose(6, 9)}", 3: prose(7, 400), 4: None, 5: ""}
    texts |= {6: "It was Three, short words! Yes", 7: "three short other words", 8: "short words three"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, item), (8, prose(98, 20)), (9, None), (10, "three short words"), (11, " ?")], "item_id long, text string")
    assert pairs(decontaminate.leaks(docs, bench), "doc_id", "item_id") == [(1, 7), (2, 7), (6, 10)]
    assert decontaminate.leaks(docs.limit(0), bench).count() == 0 == decontaminate.leaks(docs, bench.limit(0)).count()


def _common(left, right):
    row = [0] * (len(right) + 1)
    for x in left:
        new = [0]
        for j, y in enumerate(right):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_subsequences_of_many_pairs():
    random = np.random.default_rng(1)
    items = [random.integers(0, 12, n) for n in (1, 7, 61, 62, 63, 124, 130, 200)]
    text = random.integers(-1, 12, 600)
    item, low = random.integers(0, len(items), 200), random.integers(0, 600, 200)
    high = np.minimum(600, low + random.integers(0, 250, 200))
    expected = [_common(items[i].tolist(), text[a:b].tolist()) for i, a, b in zip(item, low, high)]
    assert decontaminate.Subsequences(items, 12).common(item, text, low, high).tolist() == expected


def test_items_edited_up_to_the_limits_are_found(spark):
    random = np.random.default_rng(8)
    items, texts = [prose(200 + i, 15 + i) for i in range(45)], []
    for i, item in enumerate(items):
        for share, answer in ((0.8, 0), (0.6, 5)):
            words = item.split()
            lost = len(words) - int(np.ceil(share * len(words) - 1e-9))
            for at in random.choice(len(words) - answer, lost, replace=False):
                words[at] = f"other{at}"
            texts.append((2 * i + (answer > 0), f"{prose(300 + i, 5 + i)} {' '.join(words)} {prose(400 + i, 30)}"))
    found = decontaminate.leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert set(pairs(found, "doc_id", "item_id")) == {(i, i // 2) for i in range(90)}


def test_leak_search_compares_every_stretch():
    random = np.random.default_rng(2)
    items = [random.integers(0, 4, n) for n in (7, 8, 10, 13, 16)]
    texts = [random.integers(-1, 4, n) for n in (0, 3, 12, 40, 90, 90)]
    texts += [np.insert(item, random.integers(1, len(item), len(item) // 3), -1) for item in items]
    expected = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            size = len(item) + 2 * (len(item) // 4)
            for at in range(len(text)):
                part = text[at : at + size].tolist()
                share = _common(item.tolist(), part) / len(item)
                answer = share >= 0.6 and any(part[k : k + 3] == item[-3:].tolist() for k in range(len(part) - 2))
                if answer or share >= 0.8:
                    best = expected.get((t, i), (0, False))
                    expected[t, i] = max(best[0], share), best[1] or answer
    search = decontaminate.Search(decontaminate.Items([], items, np.arange(4, dtype=np.uint64)), 0.8, 0.6, 3, 7)
    assert len(expected) > 10
    assert search(np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])]) == expected


def test_quality_model_on_held_out_text(spark):
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(600):
        kind = min(i % 8, 2)  # an eighth each is toxic and poor
        words = prose(i + 1000, 40).split()
        if kind == 0:  # a made-up slur stands for toxic text
            words[int(rng.integers(40))] = "grobnik"
        if kind == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), "clash"))
        if i < 450:
            labels.append((i, int(kind != 1), int(kind == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string")
    labelled = spark.createDataFrame(labels + [(None, 1, 0), (451, None, None)], "doc_id long, quality int, toxic int")
    kept = quality.select(docs, labelled)
    assert kept.columns == docs.columns
    held_out = {r.doc_id for r in kept.where("doc_id >= 450").collect()}
    good = {i for i in range(450, 600) if i % 8 >= 2}
    assert len(held_out & good) >= 0.95 * len(good) and len(held_out - good) <= 5
    assert quality.select(docs, labelled.limit(0)).count() == 600


def test_mix_targets_and_flow():
    assert mixing.targets([100, 10, 10], [1, 1, 1]) == [60.0, 30.0, 30.0]
    # The first set can serve both quotas and must leave the first quota to the second set.
    assert mixing.cheapest_flow([10, 10], [[0, 1], [0]], [10, 10], 3) == [10, 10]
    assert mixing.cheapest_flow([10, 5], [[0], [1]], [4, 15], 3) == [4, 15]


def test_mix_comes_near_its_targets(docs):
    taken, sources = mixing.mix(docs, F.array(docs["source"]))
    rows = taken.select("row.source", "words", "copies").collect()
    assert all(0 <= r.copies <= 3 for r in rows) and len(rows) == docs.count()
    for source in sources.collect():
        own = [r for r in rows if r.source == source.source]
        gap = round(source.target) - sum(r.words * r.copies for r in own)
        # No single row that could be taken once more would bring the source nearer to its target.
        assert not [r for r in own if r.words and r.copies < 3 and abs(gap - r.words) < abs(gap)]
    assert pairs(taken, "row.doc_id", "copies") == pairs(mixing.mix(docs, F.array(docs["source"]))[0], "row.doc_id", "copies")


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.shard(docs, shards=3).collect()
    assert len(rows) == docs.count()
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.shard for r in rows if r.doc_id in (0, 20)}) == 1
    assert sharding.shard(docs.limit(0)).count() == 0


def test_best_fit_packs_like_trying_every_shard():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 60, 300).tolist()
    room = []
    for size in sorted(sizes, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        if fits:
            room[min(fits)[1]] -= size
        else:
            room.append(100 - size)
    counts = [(s, sizes.count(s)) for s in set(sizes)]
    runs = sharding.best_fit(counts, 100)
    assert 1 + max(r[3] for r in runs) == len(room)
    assert sum(end - first for _, first, end, _ in runs) == 300


def test_archive_gives_back_every_record(spark, tmp_path):
    long_page = "<html>" + "x" * 200 + "\r\n\r\nWARC/1.1\r\n</html>"
    pages = [(5, "u5", long_page), (3, "u3", long_page), (9, None, long_page), (1, "u1", "short"), (2, "u2", "short"), (4, "u4", None), (6, "ü", "é" * 60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    stored = archive.write_archive(df, Scratch(spark, "test"))
    assert stored.payloads.count() == 4
    back = {re.search(r"<urn:page:(\d+)>", r.header)[1]: (r.header, bytes(r.payload)) for r in archive.records(stored).collect()}
    assert {int(i): p.decode() for i, (_, p) in back.items()} == {i: html or "" for i, _, html in pages}
    assert {i for i, (h, _) in back.items() if "WARC-Refers-To: <urn:page:3>" in h} == {"5", "9"}
    archive.export(stored, str(tmp_path / "warc"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*")))
    read = 0
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1") and rest[length : length + 4] == b"\r\n\r\n"
        data, read = rest[length + 4 :], read + 1
    assert read == len(pages)


def test_archived_pages_with_odd_urls_and_missing_ids(spark, tmp_path):
    page = "<p>" + "y" * 200
    url = "http://a/\u2028WARC-Payload-Digest: sha256:forged\x85WARC-Type: forged"
    rows = [(1, url, page), (2, "u", page), (None, "u", page + "z"), (None, None, None), (3, "u", "short"), (3, "u", "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = [tuple(r) for r in archive.archived_pages(spark, str(tmp_path)).collect()]
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    expected = [(i, len(html or ""), digest(html), "revisit" if i == 2 else "response", 1 if i == 2 else None) for i, _, html in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


# Credentials and personal data in the next tests are made up.
def test_secret_places(spark):
    key = "".join(np.random.default_rng(1).choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 48))
    text = f'é Token: "abcdefgh12", token: passwd:short AKIA{"Z9" * 8} {"0af" * 12} then {key}'
    ordered = " ".join(f"aaaa{i:02d}bbbbccccddddeeeeffffgggghhhhiiiijjjj" for i in range(30))
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, ordered)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.found] for r in secrets.find_secrets(docs).collect()}
    assert found[1] == [(0, 'Token: "abcdefgh12'), (1, "AKIA" + "Z9" * 8), (2, "0af" * 12), (3, key)]
    assert found[2] == found[3] == found[4] == []


def test_sums_before_many_values(spark):
    row = spark.range(1).select(secrets.sums_before(F.sequence(F.lit(1).cast("long"), F.lit(1000).cast("long"))).alias("s")).first()
    assert row.s == [i * (i + 1) // 2 for i in range(1000)]


def test_personal_spans():
    text = "é mail a.b@x.org@y.com ip 1.2.3.256 10.0.0.001 card 4111 1111 1111 1111 or 4111111111111112 call +1 (208) 555-1177."
    found = [(personal.KINDS[s.kind], text[s.start : s.end]) for s in personal.personal_spans(text)]
    assert found == [("email", "a.b@x.org"), ("ip", "10.0.0.001"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (208) 555-1177")]
    assert [personal.KINDS[s.kind] for s in personal.personal_spans("IBAN GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal.personal_spans(None) == [] == personal.personal_spans("a" * 200_000 + "1" * 200_000)


def test_pipeline_stages(spark, docs, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    at, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, root)
        assert at.columns == docs.columns
        kept[name] = [r.doc_id for r in at.collect()]
    assert kept["near duplicates"].count(29) <= 1 and 20 not in kept["near duplicates"]
    assert not {22, 23} & set(kept["decontamination"])
    assert sorted(r.doc_id or -1 for r in corpus_pipeline.run(spark, root).collect()) == sorted(d or -1 for d in kept["mixing"])


def test_pipeline_stages_without_ids(spark, tmp_path):
    item, copied, other = prose(1, 30), prose(2, 60), prose(3, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{prose(4, 20)} {item}"), (None, copied), (None, copied), (None, other), (5, other), (None, prose(6, 60)), (7, None)]
    docs = spark.createDataFrame([(*r, "x", i, "y") for i, r in enumerate(rows)], "doc_id long, text string, _row string, leaking int, row string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()[1:]))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(str, kept.collect())) == sorted(str(r) for i, r in enumerate(docs.collect()) if i not in (2, 3))
