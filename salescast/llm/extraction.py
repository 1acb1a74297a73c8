"""The main text of web pages, found by a conditional random field over the blocks of the page.

A page is cut into leaf blocks: stretches of text without a block element inside. Each is main text or not. Its score
comes from the elements around it (their tags and the words in their class, id and role) and from the shape of its
text; further weights tie neighbouring blocks together, so that a short paragraph between long ones stays. The weights
are trained on labelled pages; the best labelling of a whole page is found with the Viterbi algorithm.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch

# Elements that run within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What stands in these elements is never shown as text.
HIDDEN = frozenset("script style title template noscript iframe object svg".split())
# An element of the key ends open elements of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HASH_BITS = 14
PARTS = 6


class Block(NamedTuple):
    """`path` has an entry per open element, outermost first: its tag and the words of its names."""

    text: str
    path: tuple[tuple[str, ...], ...]
    linked: int


class _Blocks(HTMLParser):
    """Collects the blocks of a page, however badly its elements are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, ...]] = []
        self.texts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.found.append(Block(text, tuple(self.open), min(self.linked, len(text))))
        self.texts, self.linked = [], 0

    def pop(self, tags: set[str] | frozenset[str], within: set[str] = frozenset()) -> None:
        """Close the innermost open element of `tags`, and what is open in it, unless one of `within` lies between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            self.pop({"p"})
            self.pop(CLOSES.get(tag, set()), {"ul", "ol", "dl", "table", "select"})
        elif tag == "br":
            self.texts.append(" ")
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.open.append((tag, *(word.lower() for word in NAME_WORD.findall(names))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.pop({tag})

    def handle_data(self, data: str) -> None:
        tags = [names[0] for names in self.open]
        if HIDDEN.isdisjoint(tags):
            self.texts.append(data)
            self.linked += len(data) * ("a" in tags)


def blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order. Character references are decoded and white space is single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.found


def _hashed(features: Iterator[str] | Sequence[str]) -> list[int]:
    return [zlib.crc32(f.encode()) >> 32 - HASH_BITS for f in features]


def _path_features(path: tuple[tuple[str, ...], ...]) -> list[int]:
    """Tags and names of all elements around a block, and once more of the innermost ones that are not inline."""
    around = [names for names in path if names[0] not in INLINE]
    found = {f"tag {names[0]}" for names in path} | {f"name {word}" for names in path for word in names[1:]}
    for place, names in zip(("own", "next"), reversed(around)):
        found |= {f"{place} tag {names[0]}"} | {f"{place} name {word}" for word in names[1:]}
    named = next((names for names in reversed(around) if len(names) > 1), ())
    return _hashed(sorted(found | {f"nearest name {word}" for word in named[1:]}))


def _shape(block: Block) -> str:
    """Length, share of link text and ending of a block, in a few steps each."""
    length = min(9, len(block.text).bit_length())
    return f"{length} {4 * block.linked // len(block.text)} {block.text[-1] in '.!?:;…»”\"'}"


def _shape_features(shape: str) -> list[int]:
    length, linked, ends = shape.split()
    return _hashed([f"length {length}", f"linked {linked}", f"ends {ends}", f"shape {shape}", "any"])


@dataclass
class BlockModel:
    """Weights of the features for main text, and of each pair of neighbouring labels (0 other, 1 main text)."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << HASH_BITS))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def marginals(scores: Sequence[float], pairs: np.ndarray) -> tuple[list[float], np.ndarray]:
    """Probability of each block to be main text, and expected counts of neighbouring labels."""
    (oo, om), (mo, mm) = np.exp(pairs).tolist()
    odds = [(1 / (1 + math.exp(s)), 1 / (1 + math.exp(-s))) for s in np.clip(scores, -500, 500).tolist()]
    ahead, (a, b) = [odds[0]], odds[0]
    for other, main in odds[1:]:
        a, b = (a * oo + b * mo) * other, (a * om + b * mm) * main
        a, b = a / (a + b), b / (a + b)
        ahead.append((a, b))
    chances, counts, c, d = [0.0] * len(odds), np.zeros((2, 2)), 1.0, 1.0
    for i in range(len(odds) - 1, -1, -1):
        a, b = ahead[i]
        chances[i] = b * d / (a * c + b * d)
        if i:
            other, main = odds[i][0] * c, odds[i][1] * d
            a, b = ahead[i - 1]
            joint = np.array([[a * oo * other, a * om * main], [b * mo * other, b * mm * main]])
            counts += joint / joint.sum()
            c, d = oo * other + om * main, mo * other + mm * main
            c, d = c / (c + d), d / (c + d)
    return chances, counts


def viterbi(scores: Sequence[float], pairs: np.ndarray) -> list[bool]:
    """The most likely labelling of the blocks of a page as a whole."""
    (oo, om), (mo, mm) = pairs.tolist()
    other, main, came = 0.0, 0.0, []
    for i, score in enumerate(map(float, scores)):
        if i:
            came.append((other + oo < main + mo, other + om < main + mm))
            other, main = max(other + oo, main + mo), max(other + om, main + mm)
        main += score
    labels = [main > other]
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return labels[::-1] if scores else []


def labelled_blocks(html: str | None, text: str | None) -> tuple[list[list[int]], list[bool]]:
    """Features of the blocks of a page, and which of them make up its main `text` (blocks joined by line breaks)."""
    found = blocks(html)
    main = [False] * len(found)
    matcher = SequenceMatcher(None, [b.text for b in found], (text or "").split("\n"), autojunk=False)
    for at, _, size in matcher.get_matching_blocks():
        main[at : at + size] = [True] * size
    return [_path_features(b.path) + _shape_features(_shape(b)) for b in found], main


def _steps(model: BlockModel, pages: Sequence[tuple[list[list[int]], list[bool]]], rate: float) -> None:
    """One pass of gradient steps over labelled pages; `model` is changed in place."""
    for features, main in pages:
        scores = [model.weights[f].sum() for f in features]
        chances, expected = marginals(scores, model.pairs)
        for f, label, chance in zip(features, main, chances):
            model.weights[f] += rate * (label - chance)
        observed = np.zeros((2, 2))
        np.add.at(observed, (np.array(main[:-1], int), np.array(main[1:], int)), 1)
        model.pairs += rate * (observed - expected) / len(main)


def fit(labelled: DataFrame, max_pages: int = 1000, rounds: int = 6, passes: int = 3, rate: float = 0.1) -> BlockModel:
    """Train on labelled pages (html, and its main text in `text`, one line per block).

    At most `max_pages` pages are used, chosen by a hash, so reruns agree. In each round every task takes gradient steps
    over its share of them, and the mean of the tasks' weights starts the next round. Pages without text blocks do not
    count; without any page the model finds no main text.
    """
    key = F.xxhash64("html", "text")
    chosen = labelled.select("html", "text", key.alias("key")).orderBy("key", "html", "text").limit(max_pages)
    sample = Scratch(labelled.sparkSession, "extraction").write(chosen.withColumn("part", F.pmod("key", F.lit(PARTS))))
    dealt = sample.repartition(PARTS, "part").sortWithinPartitions("part", "key", "html")
    model = BlockModel()
    for turn in range(rounds):

        def train(batches: Iterator[pa.RecordBatch], start: BlockModel = model, rate: float = rate / (1 + turn)) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(batch.column("html").to_pylist(), batch.column("text").to_pylist()))
            pages = [page for page in (labelled_blocks(*row) for row in rows) if page[0]]
            own = BlockModel(start.weights.copy(), start.pairs.copy())
            for _ in range(passes):
                _steps(own, pages, rate)
            values = np.r_[own.weights, own.pairs.ravel()] * len(pages)
            columns = [pa.array([len(pages)], pa.int64()), pa.array([values.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["pages", "weights"])

        parts = sorted(dealt.mapInArrow(train, "pages long, weights binary").where("pages > 0").collect())
        if not parts:
            break
        mean = np.sum([np.frombuffer(p["weights"]) for p in parts], axis=0) / sum(p["pages"] for p in parts)
        model = BlockModel(mean[:-4], mean[-4:].reshape(2, 2))
    return model


def extractor(model: BlockModel) -> Callable[[Column], Column]:
    """A column function from whole pages to their main text: blocks in page order, joined by line breaks.

    The text is empty where the page is null, empty or has no main text.
    """

    def texts(pages: pa.Array) -> pa.Array:
        of_path: dict[tuple, float] = {}
        of_shape: dict[str, float] = {}

        def score(block: Block) -> float:
            shape = _shape(block)
            if block.path not in of_path:
                if len(of_path) > 100_000:
                    of_path.clear()
                of_path[block.path] = float(model.weights[_path_features(block.path)].sum())
            if shape not in of_shape:
                of_shape[shape] = float(model.weights[_shape_features(shape)].sum())
            return of_path[block.path] + of_shape[shape]

        def main(html: str | None) -> str:
            found = blocks(html)
            labels = viterbi([score(b) for b in found], model.pairs)
            return "\n".join(b.text for b, keep in zip(found, labels) if keep)

        return pa.array((main(page.as_py()) for page in pages), pa.string())

    return F.arrow_udf(texts, "string")


def main_texts(pages: DataFrame, model: BlockModel) -> DataFrame:
    """`page_id, url, text, n_chars` of every row of `pages` (page_id, url, html), repeated rows included."""
    found = pages.select("page_id", "url", extractor(model)(F.col("html").cast("string")).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
