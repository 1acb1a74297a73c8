"""Remove passages that earlier documents already hold, found as maximal repeats of a suffix array.

Two documents that share `span` bytes also share an anchor inside them: the shingle with the smallest hash among
those of the stretch. So only suffixes that start at anchors are sorted, and only where an anchor occurs in more
than one text. The work is dealt out twice: texts lie in blocks, and anchors are gathered in buckets.

1. Blocks report the hashes of their anchors; buckets answer with those seen in several texts.
2. Blocks send the surroundings of these anchors; each bucket builds an enhanced suffix array over them, scans its
   common-prefix intervals, tells by their left extensions which are maximal, and answers how far every occurrence
   is covered by an earlier document.
3. Blocks cut the covered bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch, table

SHINGLE = 24
PIECE = 1 << 20
LAST = (1 << 63) - 1
POSITION_BITS = 24


class Texts:
    """Distinct texts of a block, one after the other, each with the smallest id of the documents that hold it."""

    def __init__(self, rows: pa.Table):
        first: dict[bytes, int] = {}
        for doc, text in zip(rows["doc"].to_pylist(), rows["text"].to_pylist()):
            first[text] = min(doc, first.get(text, LAST))
        self.texts = sorted(first, key=lambda text: (first[text], text))
        self.docs = np.array([first[text] for text in self.texts], np.int64)
        self.offsets = np.r_[0, np.cumsum([len(text) for text in self.texts])].astype(np.int64)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchors(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors of every stretch of `span` bytes inside one text."""
        positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for at in range(0, max(0, len(self.data) - span + 1), PIECE):
            piece = self.data[at : at + PIECE + span - 1]
            n = len(piece) - SHINGLE + 1
            words = [np.ndarray((n,), "<u8", piece, i, (1,)).copy() for i in range(0, SHINGLE, 8)]
            mixed = words[0] * np.uint64(0x9E3779B97F4A7C15)
            for word in words[1:]:
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
            mixed ^= mixed >> np.uint64(29)
            # The leftmost smallest hash of each stretch, by minima over doubling widths.
            low = np.uint64((1 << POSITION_BITS) - 1)
            least, width, wanted = (mixed & ~low) | np.arange(n, dtype=np.uint64), 1, span - SHINGLE + 1
            while width < wanted:
                step = min(width, wanted - width)
                least = np.minimum(least[:-step], least[step:])
                width += step
            starts = at + np.arange(len(least))
            inside = starts + span <= self.offsets[self.owner(starts) + 1]
            found = np.unique((least[inside] & low).astype(np.int64))
            positions.append(found + at)
            hashes.append(mixed[found])
        found, first = np.unique(np.concatenate(positions), return_index=True)
        return found, np.concatenate(hashes)[first]


def _rows(names: list[str], *columns: list) -> pa.Table:
    kinds = {"payload": pa.binary(), "sender": pa.int64(), "to": pa.int64()}
    return pa.table({name: pa.array(column, kinds[name]) for name, column in zip(names, columns)})


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions in `hashes` by bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.r_[True, bucket[order][1:] != bucket[order][:-1], True]) if len(order) else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(bucket[order[start]]), order[start:end]


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE)


def report_anchors(rows: pa.Table, span: int, buckets: int) -> pa.Table:
    """A block's anchor hashes for each bucket; the last bit tells that several texts of the block have it."""
    texts = Texts(rows)
    positions, hashes = texts.anchors(span)
    pairs = np.unique(np.column_stack([hashes, texts.owner(positions).astype(np.uint64)]), axis=0)
    distinct, counts = np.unique(pairs[:, 0], return_counts=True)
    block, to, payload = rows["block"][0].as_py(), [], []
    for bucket, members in _by_bucket(distinct, buckets):
        to.append(bucket)
        payload.append((_short(distinct[members]) | (counts[members] > 1)).astype("<u4").tobytes())
    return _rows(["to", "sender", "payload"], to, [block] * len(to), payload)


def shared_anchors(rows: pa.Table) -> pa.Table:
    """Answer every block with those of its anchors that several texts have."""
    sent = [np.frombuffer(p.as_py(), "<u4") for p in rows["payload"]]
    distinct, place, counts = np.unique(np.concatenate(sent) >> 1, return_inverse=True, return_counts=True)
    several = counts > 1
    several[place[(np.concatenate(sent) & 1).astype(bool)]] = True
    answers = np.split(several[place], np.cumsum([len(s) for s in sent])[:-1])
    bucket = rows["to"][0].as_py()
    payload = [((s >> 1)[a]).astype("<u4").tobytes() for s, a in zip(sent, answers)]
    return _rows(["to", "sender", "payload"], rows["sender"].to_pylist(), [bucket] * len(sent), payload)


def _context(span: int) -> np.dtype:
    """The surroundings of an anchor: bytes before it (nearest first) and from it on, and how many are in the text."""
    return np.dtype([("left", f"V{span - SHINGLE}"), ("n_left", "u1"), ("right", f"V{span}"), ("n_right", "u1")])


def _occurrence(span: int) -> np.dtype:
    return np.dtype([("context", _context(span)), ("doc", "<i8"), ("at", "<i8")])


def send_contexts(rows: pa.Table, answers: pa.Table, span: int, buckets: int) -> pa.Table:
    """Surroundings of a block's shared anchors, each once, for each bucket.

    Where several texts of the block have the same surroundings, the first one stands for them; the others are
    covered by it as far as they reach, which is passed on as a cover.
    """
    if not rows.num_rows or not answers.num_rows:
        return _rows(["to", "sender", "payload"], [], [], [])
    texts, block = Texts(rows), rows["block"][0].as_py()
    positions, hashes = texts.anchors(span)
    known = {b.as_py(): np.frombuffer(p.as_py(), "<u4") for b, p in zip(answers["sender"], answers["payload"])}
    before = span - SHINGLE
    padded = np.concatenate([np.zeros(before, np.uint8), texts.data, np.zeros(span, np.uint8)])
    view = np.lib.stride_tricks.sliding_window_view(padded, before + span)
    to, payload = [], []
    for bucket, members in _by_bucket(hashes, buckets):
        members = members[np.isin(_short(hashes[members]) >> 1, known.get(bucket, []))]
        at = positions[members]
        owner = texts.owner(at)
        n_left = np.minimum(before, at - texts.offsets[owner])
        n_right = np.minimum(span, texts.offsets[owner + 1] - at)
        around = view[at].copy()
        columns = np.arange(before + span)
        around[(columns < before - n_left[:, None]) | (columns >= before + n_right[:, None])] = 0
        packed = np.column_stack([around[:, before - 1 :: -1] if before else around[:, :0], n_left, around[:, before:], n_right])
        found = np.empty(len(at), _occurrence(span))
        found["context"] = np.ascontiguousarray(packed.astype(np.uint8)).view(_context(span)).ravel()
        found["doc"], found["at"] = texts.docs[owner], at
        keys = np.ascontiguousarray(packed.astype(np.uint8)).view(f"V{packed.shape[1]}").ravel()
        order = np.lexsort((at, found["doc"]))
        _, first, same = np.unique(keys[order], return_index=True, return_inverse=True)
        leader = order[first][same]
        later = (found["doc"][order] > found["doc"][leader]) & (n_left[order] + n_right[order] >= span)
        covered = order[later]
        covers = np.column_stack([at[covered] - n_left[covered], at[covered] + n_right[covered]])
        stays = np.ones(len(at), bool)
        stays[covered] = False
        to.append(bucket)
        payload.append(np.int64(len(covers)).tobytes() + covers.astype("<i8").tobytes() + found[stays].tobytes())
    return _rows(["to", "sender", "payload"], to, [block] * len(to), payload)


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Common-prefix intervals `first, end, length` of a sorted list, inner ones first, by one scan with a stack.

    `common[i]` is the common prefix of entries `i` and `i + 1`. Intervals shorter than `least` are left out.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][1] > length:
            first, inner = stack.pop()
            yield first, i + 1, inner
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def _common(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Common prefix of each row of bytes and the next, within their lengths."""
    differ = rows[1:] != rows[:-1]
    prefix = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(prefix, np.minimum(lengths[1:], lengths[:-1]))


def _sorted(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Order of rows of bytes, shorter texts first among equals."""
    width = -(-rows.shape[1] // 8) * 8
    words = np.zeros((len(rows), width), np.uint8)
    words[:, : rows.shape[1]] = rows
    return np.lexsort((lengths, *words.view(">u8").astype(np.uint64).T[::-1]))


def covered_by_earlier(found: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence of an anchor: bytes before and from it on that repeat an earlier document.

    Occurrences sorted by the text from the anchor on give intervals of equal continuation. An interval whose
    members also share what stands before the anchor is one repeat; if their left extensions are diverse, they are
    sorted by these, and each inner interval is a maximal repeat of its own. A repeat of at least `span` bytes covers
    all its occurrences but those in its first document.
    """
    context = found["context"]
    right = np.ascontiguousarray(context["right"]).view(np.uint8).reshape(len(found), span)
    left = np.ascontiguousarray(context["left"]).view(np.uint8).reshape(len(found), span - SHINGLE)
    n_left, n_right = context["n_left"].astype(np.int64), context["n_right"].astype(np.int64)
    order = _sorted(right, n_right)
    by_left = _sorted(left, n_left)
    left_rank = np.empty(len(found), np.int64)
    left_rank[by_left] = np.arange(len(found))
    # Common prefixes of neighbours by left extension; a range minimum gives that of any two.
    left_common = _common(left[by_left], n_left[by_left])
    docs, rank = found["doc"][order].tolist(), left_rank[order].tolist()
    levels = [left_common]
    while 1 << len(levels) <= len(left_common):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    before, after = [0] * len(found), [0] * len(found)

    def shared_left(low: int, high: int) -> int:
        if low == high:
            return span
        level = (high - low).bit_length() - 1
        return int(min(levels[level][low], levels[level][high - (1 << level)]))

    def cover(members: list[int], back: int, ahead: int) -> None:
        earliest = min(docs[i] for i in members)
        for i in members:
            if docs[i] > earliest:
                before[i] = max(before[i], back)
                after[i] = max(after[i], ahead)

    common = _common(right[order], n_right[order]).tolist()
    for first, end, ahead in intervals(common, SHINGLE):
        members = range(first, end)
        ranked = sorted(members, key=rank.__getitem__)
        back = shared_left(rank[ranked[0]], rank[ranked[-1]])
        if back + ahead >= span:
            cover(ranked, back, ahead)
        if len(ranked) > 2:
            steps = [shared_left(rank[a], rank[b]) for a, b in zip(ranked, ranked[1:])]
            for low, high, inner in intervals(steps, max(back + 1, span - ahead)):
                cover(ranked[low:high], inner, ahead)
    out_before, out_after = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
    out_before[order], out_after[order] = before, after
    return out_before, out_after


def answer_covers(rows: pa.Table, span: int) -> pa.Table:
    """Send every block the stretches of its texts that repeat earlier documents."""
    passed, sent = [], []
    for payload in rows["payload"]:
        raw = payload.as_py()
        n = int(np.frombuffer(raw[:8], "<i8")[0])
        passed.append(np.frombuffer(raw[8 : 8 + 16 * n], "<i8").reshape(-1, 2))
        sent.append(np.frombuffer(raw[8 + 16 * n :], _occurrence(span)))
    found = np.concatenate(sent)
    before, after = covered_by_earlier(found, span)
    covers = np.column_stack([found["at"] - before, found["at"] + after])
    own = np.split(covers, np.cumsum([len(s) for s in sent])[:-1])
    payload = [np.concatenate([p, c[c[:, 0] < c[:, 1]]]).astype("<i8").tobytes() for p, c in zip(passed, own)]
    return _rows(["to", "sender", "payload"], rows["sender"].to_pylist(), rows["to"].to_pylist(), payload)


def cut_texts(rows: pa.Table, covers: pa.Table) -> pa.Table:
    """What is removed from and left of each distinct text of a block."""
    texts = Texts(rows)
    edges = np.zeros(len(texts.data) + 1, np.int32)
    for payload in covers["payload"]:
        stretches = np.frombuffer(payload.as_py(), "<i8").reshape(-1, 2)
        np.add.at(edges, stretches[:, 0], 1)
        np.add.at(edges, stretches[:, 1], -1)
    gone = np.cumsum(edges)[:-1] > 0
    out: dict[str, list] = {name: [] for name in ("digest", "first_doc", "n_removed", "n_spans", "kept_sha256")}
    for i, text in enumerate(texts.texts):
        mask = gone[texts.offsets[i] : texts.offsets[i + 1]]
        kept = text if not mask.any() else texts.data[texts.offsets[i] : texts.offsets[i + 1]][~mask].tobytes()
        digest = hashlib.sha256(text).hexdigest()
        out["digest"].append(digest)
        out["first_doc"].append(int(texts.docs[i]))
        out["n_removed"].append(int(mask.sum()))
        out["n_spans"].append(int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()))
        out["kept_sha256"].append(digest if kept is text else hashlib.sha256(kept).hexdigest())
    return pa.table(out)


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a batch once, with its smallest document, so that masses of copies are not moved."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(["block", "text"]).aggregate([("doc", "min")]).select(
            ["block", "doc_min", "text"]
        ).rename_columns(["block", "doc", "text"]).to_batches()


def remove_repeats(docs: DataFrame, span: int = 50, block_bytes: int = 8 << 20) -> DataFrame:
    """Cut every byte that lies in a string of `span` bytes which also starts in a document with a smaller id.

    Returns `doc_id, n_bytes, n_removed, n_spans, kept_sha256` for every row of `docs`. Strings are bytes of the UTF-8
    text, never cross documents and are judged on the input. Null texts are empty. Documents without an id come after
    all others and, like rows that share an id, do not count as earlier than each other. `span` is 32 to 255 bytes; a task holds
    about `block_bytes` of text at a time.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    sizes = scratch.write(
        docs.select("doc_id", order.alias("doc"), F.octet_length(content).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("digest"))
    )
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    blocks = 1 + total // block_bytes
    block = F.pmod(F.xxhash64(content), F.lit(blocks))
    texts = docs.select(block.alias("block"), order.alias("doc"), content.alias("text"))
    texts = texts.mapInArrow(_once, texts.schema)

    message = "`to` long, sender long, payload binary"
    in_blocks = texts.groupBy("block")
    reported = in_blocks.applyInArrow(lambda rows: report_anchors(rows, span, blocks), message)
    shared = reported.groupBy("to").applyInArrow(shared_anchors, message)
    contexts = in_blocks.cogroup(shared.groupBy("to")).applyInArrow(lambda a, b: send_contexts(a, b, span, blocks), message)
    covers = contexts.groupBy("to").applyInArrow(lambda rows: answer_covers(rows, span), message)
    result = "digest string, first_doc long, n_removed long, n_spans long, kept_sha256 string"
    cut = scratch.write(in_blocks.cogroup(covers.groupBy("to")).applyInArrow(cut_texts, result))

    # A later copy of a whole text repeats all of it, if it is long enough to repeat anything.
    copy = (F.col("doc") > F.col("first_doc")) & (F.col("n_bytes") >= span)
    return sizes.join(cut, "digest").select(
        "doc_id",
        "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(copy, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All `documents` without the passages of 50 bytes and more that documents before them hold."""
    return remove_repeats(table(spark, root, "documents"))
