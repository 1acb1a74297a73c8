"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]


def _roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest connected node of every node of the edges in one task."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], ["node", "root"])


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every node of `edges` (long columns u, v) to the smallest node it is connected with.

    Returns `node, root`. Self-loops keep their node; edges with a null end are ignored. Each task first joins up its
    own edges, which leaves at most one for each node it has. Rounds of large-star and small-star steps do the rest:
    each links a node's neighbours to the smallest of them, so the graph shrinks to stars in O(log^2) rounds however
    long its chains are. Minima are partial aggregates and the links come from equi-joins, so a node with very many
    neighbours is not gathered anywhere.
    """
    given = edges.where("u is not null and v is not null").select("u", "v")
    found = scratch.write(given.mapInArrow(_roots, "node long, root long"))
    current = found.where("node <> root").select(F.col("node").alias("u"), F.col("root").alias("v")).distinct()
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        current = scratch.write(small.distinct())
        previous, state = state, _digest(current)
        if state == previous or not state[0]:
            break
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    nodes = found.select("node").distinct()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
