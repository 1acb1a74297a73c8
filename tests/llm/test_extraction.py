"""Main text of small made-up web pages; the labelling model against plain enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from salescast.llm.extraction import blocks, fit, main_texts, marginals, viterbi

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
WORDS = "river stone amber window market signal garden copper ladder winter saddle meadow".split()


def made_up(seed):
    """A made-up page in one of three layouts, and its main text."""
    rng = np.random.default_rng(seed)
    say = lambda low, high: " ".join(rng.choice(WORDS, rng.integers(low, high))) + "."
    text = [say(1, 6), *(say(1, 60) for _ in range(rng.integers(1, 6)))]
    main = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
    menu = "".join(f'<li><a href="/">{say(1, 3)}</a></li>' for _ in range(4))
    page = [
        f"<nav><ul>{menu}</ul></nav><article>{main}</article><footer>&copy; {say(2, 9)}</footer>",
        f'<div class="mainMenu">{menu}</div><div class="sideBar"><p>{say(5, 30)}</p></div><div id="content">{main}</div>',
        f'<main>{main}<div class="ad"><p>{say(5, 30)}</p></div></main><section id="comments"><p>{say(5, 60)}</p></section>',
    ][seed % 3]
    return f"<title>{say(1, 4)}</title><body>{page}", "\n".join(text)


def test_blocks_of_badly_nested_pages():
    page = """<!DOCTYPE html><title>No</title><script>var t="</p>";</script><!-- no --><style>p{}</style>
    <p><b>One &amp; only&nbsp;<i>line</i><br>here<p>Two &eacute; 3 &lt; 4</li></p><ul><li>a<ul><li>b</ul><li>c</ul><a href=x>all <div>link</div></a> tail &am"""
    found = blocks(page)
    assert [b.text for b in found] == ["One & only line here", "Two é 3 < 4", "a", "b", "c", "all", "link", "tail &am"]
    assert [b.path[0] for b in found[:3]] == [("p",), ("p",), ("ul",)]
    assert [len(b.path) for b in found[2:5]] == [2, 4, 2]
    assert found[6].linked == 4 and found[7].linked == 0
    assert blocks(None) == blocks("") == blocks("<p> </p>") == blocks("<script>x") == []


@pytest.mark.parametrize("seed", range(5))
def test_labelling_matches_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores, pairs = rng.normal(0, 2, 6).tolist(), rng.normal(0, 1, (2, 2))
    value = lambda y: sum(s for s, on in zip(scores, y) if on) + sum(pairs[a, b] for a, b in pairwise(y))
    all_labels = list(product((0, 1), repeat=6))
    chance = np.exp([value(y) for y in all_labels])
    chance /= chance.sum()
    found, counts = marginals(scores, pairs)
    assert np.allclose(found, np.array(all_labels).T @ chance)
    expected = np.zeros((2, 2))
    for y, p in zip(all_labels, chance):
        for a, b in pairwise(y):
            expected[a, b] += p
    assert np.allclose(counts, expected)
    assert tuple(map(int, viterbi(scores, pairs))) == all_labels[int(chance.argmax())]
    assert viterbi([], pairs) == []


def test_main_text_of_pages_not_trained_on(spark):
    model = fit(spark.createDataFrame([made_up(i) for i in range(90)], "html string, text string"), rounds=3)
    held_out = [made_up(i) for i in range(100, 160)]
    long_text = "<article><p>" + "word " * 200_000 + "</p></article>"
    rows = [(i, f"u{i}", page, "old", "x") for i, (page, _) in enumerate(held_out)]
    rows += [(90, None, None, None, None), (91, "u", "", "", ""), (None, "u", held_out[0][0], "", ""), (92, "u", long_text, "", "")] + rows[:1]
    found = main_texts(spark.createDataFrame(rows, SCHEMA).repartition(4), model).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    right = sum(texts[i] == text for i, (_, text) in enumerate(held_out))
    assert right >= 0.9 * len(held_out)
    assert texts[90] == texts[91] == "" and texts[None] == texts[0] and len(texts[92]) == 5 * 200_000 - 1
    assert all(r.n_chars == len(r.text) for r in found)


def test_no_labelled_page(spark):
    model = fit(spark.createDataFrame([], "html string, text string"))
    pages = spark.createDataFrame([(1, "u", "<p>Text</p>", "", "")], SCHEMA)
    assert main_texts(pages, model).first()["text"] == ""
    assert main_texts(pages.limit(0), model).count() == 0
