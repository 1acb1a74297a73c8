"""Deal documents into shards of near equal size without parting equal texts: best-fit-decreasing packing.

Equal texts form an indivisible group. The largest groups go first, each into the shard with the least room
that still holds it; a balanced search tree over the shards' room finds that shard. Groups of the same size are
interchangeable, so the packing runs over counts by size: at most sqrt(2 x total bytes) of them exist, whatever
the number of documents.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.numbering import numbered
from salescast.llm.scratch import Scratch, table


class RoomTree:
    """A treap of `(room, shard)` pairs: balanced in expectation, with the smallest pair from a bound on."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._random = random.Random(0)

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(low, [(room, shard), self._random.random(), None, None]), high)

    def remove(self, room: int, shard: int) -> None:
        low, rest = self._split(self._root, (room, shard))
        _, high = self._split(rest, (room, shard + 1))
        self._root = self._merge(low, high)

    def tightest(self, size: int) -> tuple[int, int] | None:
        """The pair with the least room of at least `size`."""
        node, best = self._root, None
        while node is not None:
            if node[0] >= (size, -1):
                node, best = node[2], node[0]
            else:
                node = node[3]
        return best

    def roomiest(self) -> tuple[int, int]:
        node = self._root
        while node[3] is not None:
            node = node[3]
        return node[0]


def best_fit(sizes: list[tuple[int, int]], capacity: int, shards: int | None = None) -> list[tuple[int, int, int, int]]:
    """Pack `(size, count)` groups, largest first: runs `(size, first, end, shard)` over the groups of each size.

    A new shard is opened when no open one has room, which keeps their number small. With `shards` given, that
    many exist from the start and a group that fits nowhere enters the roomiest.
    """
    tree, opened, runs = RoomTree(), shards or 0, []
    for shard in range(opened):
        tree.add(capacity, shard)
    for size, count in sorted(sizes, reverse=True):
        at = 0
        while at < count:
            place = tree.tightest(size)
            if place is None and shards is None:
                tree.add(max(capacity, size), opened)
                opened += 1
                continue
            room, shard = place or tree.roomiest()
            # A shard that took a group has less room than before, so it stays the tightest while it fits.
            taken = min(count - at, max(1, room // size))
            tree.remove(room, shard)
            tree.add(room - taken * size, shard)
            runs.append((size, at, at + taken, shard))
            at += taken
    return runs


def shard(docs: DataFrame, shards: int | None = 8, capacity: int | None = None) -> DataFrame:
    """Give every document a shard and a gapless slot in it: `doc_id, size, text_crc32, shard, slot`.

    `size` is the text's UTF-8 bytes plus one. With `shards`, their sizes come out nearly equal, unless one
    group of equal texts is larger than a shard's share; with `capacity` instead, the fewest shards of that many
    bytes are opened, and a larger group gets its own. Null and empty texts are equal, of size one. Repeated
    rows are documents like others; ids may be null. Reruns give the same result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = F.octet_length(content).cast("long") + 1
    rows = scratch.write(
        docs.select("doc_id", size.alias("size"), F.crc32(content).alias("text_crc32"), F.sha2(content, 256).alias("digest"))
    )
    groups = scratch.write(rows.groupBy("digest").agg(F.sum("size").alias("group_size")))
    sizes = [(r[0], r[1]) for r in groups.groupBy("group_size").count().collect()]
    if capacity is None:
        capacity = -(-sum(s * n for s, n in sizes) // shards)
    else:
        shards = None
    runs = spark.createDataFrame(best_fit(sizes, capacity, shards), "group_size long, first long, end long, shard int")
    ranked = numbered(groups, "group_size", "digest", "rank")
    placed = ranked.join(runs, "group_size").where("rank >= first and rank < end").select("digest", "shard")
    dealt = rows.join(scratch.write(placed), "digest").drop("digest")
    return numbered(dealt, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All `documents` in eight shards of near equal bytes."""
    dealt = shard(table(spark, root, "documents"), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
