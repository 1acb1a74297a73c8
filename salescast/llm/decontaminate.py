"""Find documents that contain benchmark items, word for word or paraphrased.

A document holds an item if a stretch of it has enough of the item's words in the item's order. Every such stretch
is found: an item that may lose k words keeps all but k of any words picked from it, so only places where enough of
its rarest words meet, or its whole answer stands, are compared with it by their longest common subsequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.scratch import table
from salescast.llm.words import WORD, texts_of, tokens

SLOT_BITS = 20
#: Rare words of an item that must meet where it is looked for. Results are the same for any number.
MEETING = 4
SPOTS_AT_ONCE = 1 << 16
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids, words as vocabulary positions, and a hash table of the vocabulary."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray

    @cached_property
    def _slots(self) -> tuple[np.ndarray, int]:
        """First vocabulary position in each slot, and the most words that share one."""
        slot = self._slot(self.vocabulary)
        first = np.full(1 << SLOT_BITS, -1, np.int32)
        first[slot[::-1]] = np.arange(len(slot))[::-1]
        return first, int(np.bincount(slot).max(initial=0))

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary position of each word hash, -1 for words that no item has."""
        slots, most = self._slots
        # The vocabulary is sorted, so words that share a slot follow each other from the slot's first.
        first = slots[self._slot(hashes)]
        out = np.where((first >= 0) & (self.vocabulary[first] == hashes), first, -1)
        for step in range(1, most):
            later = np.minimum(first + step, len(self.vocabulary) - 1)
            out = np.where((first >= 0) & (self.vocabulary[later] == hashes), later, out)
        return out

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def item_words(benchmark: DataFrame) -> list[tuple[object, np.ndarray]]:
    """Each item's id and word hashes; items without words are left out."""
    rows = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary")).distinct().collect()
    out = []
    for item_id, text in sorted(((r[0], bytes(r[1])) for r in rows), key=lambda r: (r[0] is None, r)):
        found = tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        words = found.hash[found.kind == WORD]
        if len(words):
            out.append((item_id, words))
    return out


class Subsequences:
    """Longest common subsequences of items with stretches of text, for many pairs at a time.

    An item's words are the bits of a long integer, held in limbs. Each word of text costs one addition, which
    all pairs do together.
    """

    LIMB = 62

    def __init__(self, items: list[np.ndarray], n_words: int):
        self.lengths = np.array([len(words) for words in items])
        self.stride = n_words + 1
        bit = np.concatenate([np.arange(n) for n in self.lengths])
        item = np.repeat(np.arange(len(items)), self.lengths)
        self.keys, key = np.unique(item * self.stride + np.concatenate(items) + 1, return_inverse=True)
        limbs = -(-int(self.lengths.max()) // self.LIMB)
        self.matches = np.zeros((limbs, len(self.keys) + 1), np.uint64)
        self.full = np.zeros((limbs, len(items)), np.uint64)
        value = np.uint64(1) << (bit % self.LIMB).astype(np.uint64)
        np.bitwise_or.at(self.matches, (bit // self.LIMB, key), value)
        np.bitwise_or.at(self.full, (bit // self.LIMB, item), value)

    def common(self, item: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Length of the longest common subsequence of each `item` with `text[low:high]`; -1 is a word no item has."""
        full = self.full[:, item]
        free = full.copy()
        for step in range(int((high - low).max(initial=0))):
            place = np.minimum(low + step, len(text) - 1)
            wanted = item * self.stride + text[place] + 1
            key = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            key = np.where((low + step < high) & (self.keys[key] == wanted), key, len(self.keys))
            carry = np.uint64(0)
            for limb, matches in enumerate(self.matches):
                taken = free[limb] & matches[key]
                total = free[limb] + taken + carry
                carry = total >> np.uint64(self.LIMB)
                free[limb] = (total | (free[limb] - taken)) & full[limb]
        return self.lengths[item] - np.bitwise_count(free).sum(axis=0, dtype=np.int64)


class Search:
    """Finds items in runs of texts.

    Texts are arrays of vocabulary positions, with -1 for words that no item has. A spot is an item with the first
    and the last word at which a stretch that may hold it starts.
    """

    def __init__(self, items: Items, similarity: float, with_answer: float, answer_words: int, least_words: int):
        self.size = len(items.vocabulary)
        self.checks = Subsequences(items.words, self.size)
        self.lengths = self.checks.lengths
        # Ordinary text has some words of a short item by chance, so it is found only word for word.
        short = self.lengths < least_words
        self.stretch = self.lengths + np.where(short, 0, 2 * (self.lengths // 4))
        self.least = np.where(short, self.lengths, self._words_for(similarity))
        self.least_with_answer = np.where(short, self.lengths, self._words_for(with_answer))
        self.words = np.concatenate(items.words)
        self.item = np.repeat(np.arange(len(items.words)), self.lengths)
        self.end = np.cumsum(self.lengths)
        self.answer = np.minimum(answer_words, self.lengths)

    def _words_for(self, share: float) -> np.ndarray:
        return np.maximum(1, np.ceil(share * self.lengths - 1e-9).astype(np.int64))

    def _rarest(self, counts: np.ndarray, among: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Indices in `words` of each item's `most` rarest words, chosen from the indices `among`."""
        order = among[np.lexsort((counts[self.words[among]], self.item[among]))]
        item = self.item[order]
        return order[np.arange(len(order)) - np.searchsorted(item, item) < most[item]]

    def _places(self, text: np.ndarray, word: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and places of `text` where a `word` of the `item` stands, sorted by both."""
        word, item = np.divmod(np.unique(word * len(self.lengths) + item), len(self.lengths))
        starts = np.searchsorted(word, np.arange(self.size + 1))
        at = np.flatnonzero(text >= 0)
        count = np.diff(starts)[text[at]]
        at, count = at[count > 0], count[count > 0]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(at, count)
        found = item[starts[text[at]] + step]
        order = np.argsort(found, kind="stable")
        return found[order], at[order]

    def _alike(self, text: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spots of all stretches that can have the `least` words of an item."""
        spare = self.lengths - self.least
        picked = np.minimum(self.lengths, spare + MEETING)
        rare = self._rarest(counts, np.arange(len(self.words)), picked)
        items, places = self._places(text, self.words[rare], self.item[rare])
        first = np.arange(len(items))
        last = first + (picked - spare)[items] - 1
        first, last = first[last < len(items)], last[last < len(items)]
        item, at, end = items[first], places[first], places[last]
        meet = (items[last] == item) & (owner[end] == owner[at]) & (end - at < self.stretch[item])
        item, at, end = item[meet], at[meet], end[meet]
        return item, end - self.stretch[item] + 1, at

    def _answered(self, text: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spots of all stretches that hold the whole answer of an item."""
        places = np.arange(len(self.words))
        rare = self._rarest(counts, places[places >= (self.end - self.answer)[self.item]], np.ones_like(self.lengths))
        item, at = self._places(text, self.words[rare], self.item[rare])
        start = at - (rare - self.end + self.answer)[item]
        end = start + self.answer[item]
        inside = (start >= 0) & (end <= len(text))
        item, start, end = item[inside], start[inside], end[inside]
        whole = owner[start] == owner[end - 1]
        for step in range(int(self.answer.max())):
            place = np.minimum(start + step, len(text) - 1)
            wanted = self.words[np.minimum(self.end[item] - self.answer[item] + step, len(self.words) - 1)]
            whole &= (step >= self.answer[item]) | (text[place] == wanted)
        item, start, end = item[whole], start[whole], end[whole]
        return item, end - self.stretch[item], start

    def _most_common(self, text: np.ndarray, owner: np.ndarray, first: np.ndarray, least: np.ndarray,
                     spots: tuple[np.ndarray, np.ndarray, np.ndarray]) -> dict[tuple[int, int], int]:
        """Most words in common with one stretch, for each text and item that have `least` at a spot.

        All stretches that start in a range lie in one wider stretch, which bounds what they have in common with
        the item. Ranges are halved while their bound is above the best stretch so far.
        """
        item, low, high = spots
        pairs, pair = np.unique(owner[high] * len(self.lengths) + item, return_inverse=True)
        pair_text, pair_item = np.divmod(pairs, len(self.lengths))
        best = least[pair_item] - 1
        low = np.maximum(low, first[pair_text[pair]])
        todo = [(pair[at : at + SPOTS_AT_ONCE], low[at : at + SPOTS_AT_ONCE], high[at : at + SPOTS_AT_ONCE])
                for at in range(0, len(pair), SPOTS_AT_ONCE)]

        def common(pair: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            end = np.minimum(high + self.stretch[pair_item[pair]], first[pair_text[pair] + 1])
            return self.checks.common(pair_item[pair], text, low, end)

        while todo:
            pair, low, high = todo.pop()
            bound = common(pair, low, high)
            pair, low, high, bound = (x[bound > best[pair]] for x in (pair, low, high, bound))
            if not len(pair):
                continue
            middle = (low + high) // 2
            np.maximum.at(best, pair, common(pair, middle, middle))
            left, right = ((bound > best[pair]) & x for x in (low < middle, middle < high))
            todo.append((np.r_[pair[left], pair[right]], np.r_[low[left], middle[right] + 1], np.r_[middle[left] - 1, high[right]]))
        found = best >= least[pair_item]
        return dict(zip(zip(pair_text[found].tolist(), pair_item[found].tolist()), best[found].tolist()))

    def __call__(self, text: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, bool]]:
        """Similarity, and whether the answer is there, of each text and item found; `first` is where texts start."""
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        counts = np.bincount(text[text >= 0], minlength=self.size)
        alike = self._most_common(text, owner, first, self.least, self._alike(text, owner, counts))
        answered = self._most_common(text, owner, first, self.least_with_answer, self._answered(text, owner, counts))
        return {k: (max(alike.get(k, 0), answered.get(k, 0)) / int(self.lengths[k[1]]), k in answered) for k in alike | answered}


def _search(docs: DataFrame, items: Items, *rules: float) -> DataFrame:
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items, *rules)
        for batch in batches:
            for first_row, data, offsets in texts_of(batch.column(1)):
                tokenised = tokens(data, offsets)
                words = tokenised.kind == WORD
                first = np.r_[0, np.cumsum(np.bincount(tokenised.text[words], minlength=len(offsets) - 1))]
                found = search(items.positions(tokenised.hash[words]), first)
                if found:
                    rows = pa.array([first_row + t for t, _ in found])
                    columns = [batch.column(0).take(rows), pa.array([i for _, i in found], pa.int32())]
                    columns += [pa.array([v[0] for v in found.values()]), pa.array([v[1] for v in found.values()])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item", "similarity", "has_answer"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_partition, f"doc_id {kind}, item int, similarity double, has_answer boolean")


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    with_answer: float = 0.6,
    answer_words: int = 5,
    least_words: int = 7,
) -> DataFrame:
    """Benchmark items found in documents: `doc_id, item_id, similarity, has_answer`, one row per pair.

    `similarity` is the largest share of the item's words that the document has in order within a stretch half as
    long again as the item. A pair counts from `similarity` on, or from `with_answer` on if the item's last
    `answer_words` words, its answer, follow each other in that stretch. Items of under `least_words` words count only
    word for word, without a gap. All such pairs are found. Null texts and items without words match nothing. Repeated
    document rows count once; a null id is kept.

    Each task holds one block of the benchmark, of about BLOCK_BYTES of text, and all documents are searched per block.
    """
    spark = docs.sparkSession
    id_field = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    pairs = spark.createDataFrame([], f"doc_id {id_field}, item_id {item_type}, similarity double, has_answer boolean")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        found = item_words(benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block))
        if not found:
            continue
        ids, hashes = zip(*found)
        vocabulary = np.unique(np.concatenate(hashes))
        items = Items(list(ids), [np.searchsorted(vocabulary, h) for h in hashes], vocabulary)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_type}")
        here = _search(docs, items, similarity, with_answer, answer_words, least_words).join(F.broadcast(names), "item")
        pairs = pairs.union(here.select(pairs.columns))
    best = F.max("similarity").alias("similarity"), F.max("has_answer").alias("has_answer")
    return pairs.groupBy("doc_id", "item_id").agg(*best)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of `benchmark` found in the whole `documents` table."""
    return leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
