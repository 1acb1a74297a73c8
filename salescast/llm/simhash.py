"""Near-duplicate documents by SimHash fingerprints, compared on vertical bit planes.

A document's 64-bit fingerprint has a bit set where more than half of its shingle hashes have it set.
Two fingerprints link when they differ in few bits. Pairs are found exactly: the 64 bits are cut into
`max_distance + 2` bands, and two fingerprints within the distance agree on at least two whole bands,
so they meet in one of the tables keyed by two bands. Inside a table the comparison is bit-sliced.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.scratch import Scratch, table, unused

BITS = 64
_hash = functools.partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 text as an unsigned integer; 0 for null or wordless text.

    A-Z are lower-cased; words are runs without ASCII white space. Repeated shingles count each time; a
    text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(_hash, shingles), dtype="<u8")
    # One byte per bit, eight bytes per lane: up to 255 rows add up in a lane without overflow.
    lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view("<u8").reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """`doc_id, bits` (the fingerprint as a signed long) of every row of `docs`."""

    def of(texts: pa.Array) -> pa.Array:
        prints = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(of, "long")(F.col(text_col).cast("binary")).alias("bits"))


def planes(bits: np.ndarray) -> np.ndarray:
    """Turn fingerprints into 64 bit planes: row b holds bit b of every fingerprint, packed in bytes."""
    spread = np.unpackbits(bits.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(spread.T, axis=1, bitorder="little")


def within_distance(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """For each position, whether two equally long rows of fingerprints differ in at most `max_distance` bits.

    Distances of all positions grow together in carry-save counters: counter digit k is one packed row,
    and adding a plane of differing bits ripples through the digits. Positions that pass the radius are
    marked, and the whole block is given up as soon as every position is.
    """
    differing = planes(left ^ right)
    digits = [np.zeros(differing.shape[1], np.uint8) for _ in range((max_distance + 1).bit_length())]
    over = np.zeros(differing.shape[1], np.uint8)
    beyond = max_distance + 1
    for plane in differing:
        carry = plane
        for k, digit in enumerate(digits):
            digits[k], carry = digit ^ carry, digit & carry
        reached = ~np.zeros_like(over)
        for k, digit in enumerate(digits):
            reached &= digit if beyond >> k & 1 else ~digit
        over |= reached
        if (over == 0xFF).all():
            break
    return np.unpackbits(~over, bitorder="little")[: len(left)].astype(bool)


def links_in_groups(keys: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of `bits` within the distance whose sorted `keys` are equal.

    Every row is compared with the row `step` places below it, for growing steps; rows whose group is no
    longer than the step leave, so the work follows the group sizes.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.repeat(np.r_[starts[1:], len(keys)], np.diff(np.r_[starts, len(keys)]))
    rows, step, found = np.arange(len(keys)), 1, []
    while True:
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        near = rows[within_distance(bits[rows], bits[rows + step], max_distance)]
        found.append((bits[near], bits[near + step]))
        step += 1
    none = np.empty(0, bits.dtype)
    return tuple(np.concatenate([none, *(pair[i] for pair in found)]) for i in (0, 1))


def fingerprint_links(distinct_bits: DataFrame, max_distance: int) -> DataFrame:
    """Pairs `u, v` of distinct fingerprints (column bits) that differ in at most `max_distance` bits."""
    bands = max_distance + 2
    edges = [BITS * i // bands for i in range(bands + 1)]

    def band(i: int) -> F.Column:
        mask = (1 << (edges[i + 1] - edges[i])) - 1
        return F.shiftrightunsigned("bits", edges[i]).bitwiseAND(F.lit(mask).cast("long"))

    keys = [F.xxhash64(F.lit(i * bands + j), band(i), band(j)) for i, j in combinations(range(bands), 2)]
    keyed = distinct_bits.select(F.explode(F.array(*keys)).alias("key"), "bits")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_bits = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
                held_bits = np.concatenate([held_bits, batch.column(1).to_numpy()])
                # The last group may go on in the next batch.
                cut = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0
            else:
                cut = len(held_keys)
            if cut:
                u, v = links_in_groups(held_keys[:cut], held_bits[:cut].view(np.uint64), max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])
                held_keys, held_bits = held_keys[cut:], held_bits[cut:]

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(per_partition, "u long, v long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicate documents: `doc_id, fingerprint, component_id`, one row per row of `docs`.

    `fingerprint` is 16 hex digits; `component_id` is the smallest document id reachable over links of at
    most `max_distance` differing bits. Equal fingerprints are compared once, whatever the number of copies.
    Null and wordless texts have fingerprint zero and link like any other; rows with a null id take part and
    get their group's smallest id, null if the group has none. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, id_col, text_col, shingle_words))
    distinct_bits = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = scratch.write(fingerprint_links(distinct_bits.select("bits"), max_distance))
    roots = connected_components(links, scratch)
    linked = roots.join(distinct_bits, F.col("node") == F.col("bits"))
    component = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    joined = roots.join(component, "root").select(F.col("node").alias("bits"), "linked_id")
    groups = scratch.write(
        distinct_bits.join(joined, "bits", "left").select("bits", F.coalesce("linked_id", "first_id").alias("component_id"))
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """`docs` without near duplicates: of each group the document with the smallest id stays, once.

    Documents without an id come last: one of them stays only if its whole group has no id.
    """
    row = unused(docs, "row")
    digest = F.unhex(F.sha2(docs["text"].cast("binary"), 256))
    keyed = docs.withColumn(row, F.struct(docs["doc_id"].isNull().alias("last"), docs["doc_id"], digest.alias("digest")))
    groups = near_duplicates(keyed, row, shingle_words=shingle_words, max_distance=max_distance).withColumnRenamed("doc_id", row)
    later = groups.where(F.col(row) != F.col("component_id")).select(row)
    repeated = groups.where(F.col(row) == F.col("component_id")).groupBy(row).agg(F.count("*").alias("n")).where("n > 1").select(row)
    once = keyed.join(repeated, row, "left_semi").dropDuplicates([row])
    return keyed.join(later.union(repeated), row, "left_anti").unionByName(once).drop(row)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicates(table(spark, root, "documents"))
