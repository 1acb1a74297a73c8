"""Nearest neighbours by inner product: a neighbour graph by NN-descent, searched greedily.

Equal vectors are one node of the graph. The graph starts from leaves of random projection trees, inside which all
vectors are compared, and improves by joining each node with the neighbours of its neighbours. A query walks the
same way from its own node: it keeps a pool of the best nodes seen and expands the best ones not yet expanded.
Each node holds its neighbours' vectors, rounded to bytes, so a walk is scored where it expands a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.numbering import numbered
from salescast.llm.scratch import Scratch, table

CELL = 2048
ENTRY = "struct<distance: float, node: bigint, done: boolean>"


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`vec_id, vector` of the rows that can be compared: finite, not zero, and of the commonest dimension."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    rows = rows.where("vec_id is not null and vector is not null")
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(flat), -1)


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), values)


def _entries(distances: np.ndarray, nodes: np.ndarray) -> pa.StructArray:
    done = np.zeros(len(nodes), bool)
    return pa.StructArray.from_arrays(
        [pa.array(distances.astype(np.float32)), pa.array(nodes.astype(np.int64)), pa.array(done)], ["distance", "node", "done"]
    )


def _merged(rows: DataFrame, size: int) -> DataFrame:
    """`walk, vector, pool` with the nearest `size` entries of each pool in order, each node once."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pools = batch.column(2)
            row = np.repeat(np.arange(len(pools)), pools.value_lengths().to_numpy())
            distance, node, done = (c.to_numpy(zero_copy_only=False) for c in pools.flatten().flatten())
            order = np.lexsort((~done, node, row))
            order = order[np.r_[True, (row[order][1:] != row[order][:-1]) | (node[order][1:] != node[order][:-1])][: len(order)]]
            order = order[np.lexsort((node[order], distance[order], row[order]))]
            starts = np.searchsorted(row[order], np.arange(len(pools)))
            order = order[np.arange(len(order)) - starts[row[order]] < size]
            kept = _lists(np.bincount(row[order], minlength=len(pools)), pools.flatten().take(pa.array(order)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), kept], ["walk", "vector", "pool"])

    return rows.select("walk", "vector", "pool").mapInArrow(merge, f"walk long, vector array<float>, pool array<{ENTRY}>")


def tree_leaves(nodes: DataFrame, n: int, trees: int, seed: int) -> DataFrame:
    """`leaf, node, vector`: every node once per tree, with those on the same side of some random planes."""
    bits = max(0, int(np.ceil(np.log2(max(1, n) / CELL))))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1))
            for tree in range(trees):
                planes = np.random.default_rng([seed, tree]).standard_normal((points.shape[1], bits)).astype(np.float32)
                leaf = (points @ planes > 0) @ (1 << np.arange(bits)) + (tree << bits)
                yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int64)), *batch.columns], ["leaf", "node", "vector"])

    leaves = nodes.select("node", "vector").mapInArrow(assign, "leaf long, node long, vector array<float>")
    # Clustered vectors can crowd a leaf: it is cut at random into parts that fit a task.
    parts = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))
    return leaves.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))


def _compare_leaf(rows: pa.Table, size: int) -> pa.Table:
    points, nodes = _matrix(rows["vector"]), rows["node"].to_numpy()
    keep, distances, near = min(size, len(nodes)), [], []
    for at in range(0, len(nodes), 512):
        block = -(points[at : at + 512] @ points.T)
        best = np.argpartition(block, keep - 1, axis=1)[:, :keep]
        distances.append(np.take_along_axis(block, best, 1).ravel())
        near.append(nodes[best].ravel())
    pool = _lists(np.full(len(nodes), keep), _entries(np.concatenate(distances), np.concatenate(near)))
    return pa.table({"node": pa.array(nodes), "pool": pool})


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as one scale and a signed byte per component: a quarter of its size, and near enough to steer by."""
    for batch in batches:
        points = _matrix(batch.column(1))
        scale = np.maximum(np.abs(points).max(axis=1, keepdims=True) / 127, np.finfo(np.float32).tiny).astype(np.float32)
        packed = np.hstack([scale.view(np.uint8), np.rint(points / scale).astype(np.int8).view(np.uint8)])
        fixed = pa.binary(packed.shape[1])
        code = pa.FixedSizeBinaryArray.from_buffers(fixed, len(packed), [None, pa.py_buffer(packed.tobytes())])
        yield pa.RecordBatch.from_arrays([batch.column(0), code.cast(pa.binary())], ["node", "code"])


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances from each walk to the neighbours beside it, of those that its pool has room for."""
    for batch in batches:
        for at in range(0, len(batch), 1024):
            walk, vector, bound, near = batch.slice(at, 1024).columns
            row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
            node, code = near.flatten().flatten()
            ends = np.frombuffer(code.buffers()[1], np.int32)[code.offset : code.offset + len(code) + 1]
            packed = np.frombuffer(code.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(len(code), -1)
            scale = packed[:, :4].copy().view(np.float32).ravel()
            points = packed[:, 4:].view(np.int8).astype(np.float32)
            distance = -np.einsum("ij,ij->i", _matrix(vector)[row], points) * scale
            wanted = distance <= bound.to_numpy()[row]
            entries = _entries(distance[wanted], node.to_numpy()[wanted])
            found = _lists(np.bincount(row[wanted], minlength=len(near)), entries)
            yield pa.RecordBatch.from_arrays([walk, found], ["walk", "found"])


def step(walks: DataFrame, graph: DataFrame, expand: int, pool: int) -> DataFrame:
    """Move every walk on: score the neighbours of its `expand` nearest nodes not yet expanded, keep the best `pool`.

    A walk sends one row to each node that it expands, whatever the size of the graph.
    """
    next_ = F.slice(F.transform(F.filter("pool", lambda e: ~e["done"]), lambda e: e["node"]), 1, expand)
    asking = walks.select("walk", "vector", "pool", next_.alias("next"))
    last = F.when(F.size("pool") >= pool, F.element_at("pool", -1)["distance"]).otherwise(F.lit(float("inf")).cast("float"))
    asks = asking.select("walk", "vector", last.alias("bound"), F.explode("next").alias("node")).join(graph, "node")
    scored = asks.select("walk", "vector", "bound", "near").mapInArrow(_score, f"walk long, found array<{ENTRY}>")
    found = scored.groupBy("walk").agg(F.flatten(F.collect_list("found")).alias("found"))
    expanded = F.transform("pool", lambda e: F.struct(
        e["distance"].alias("distance"), e["node"].alias("node"), (e["done"] | F.array_contains("next", e["node"])).alias("done")
    ))
    none = F.array().cast(f"array<{ENTRY}>")
    both = asking.join(found, "walk", "left").withColumn("pool", F.concat(expanded, F.coalesce("found", none)))
    return _merged(both, pool)


def links(walks: DataFrame, codes: DataFrame, size: int) -> DataFrame:
    """`node, near`: the nearest nodes of each node and up to `size` of those that have it among theirs, with their codes."""
    edges = walks.select("walk", F.explode(F.slice("pool", 1, size)).alias("e")).select("walk", "e.node", "e.distance")
    edges = edges.where("walk <> node")
    nearest_first = Window.partitionBy("node").orderBy("distance", "walk")
    back = edges.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= size)
    both = edges.select(F.col("walk").alias("node"), F.col("node").alias("to")).union(back.select("node", F.col("walk").alias("to")))
    coded = both.distinct().join(codes.withColumnRenamed("node", "to"), "to")
    return coded.groupBy("node").agg(F.collect_list(F.struct("to", "code")).alias("near"))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    degree: int = 32, trees: int = 8, rounds: int = 2, pool: int = 160, expand: int = 32, seed: int = 3,
) -> DataFrame:
    """The `k` rows with the largest inner product with each query: `query_id, rank, vec_id, score`.

    `queries` is a condition on `vec_id`; a query's own row is no candidate. Results are approximate: `rounds` of
    NN-descent improve a graph of `degree` neighbours per node, and a search ends when the best `pool` nodes it has
    seen are all expanded. Scores are exact, in double precision; ties go to the smaller id. Vectors that are null,
    zero, not finite or of another dimension than most take no part. With `k` candidates or fewer, all are returned.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = _usable(vectors, id_col, vector_col)
    same = [F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(seed), "vector").alias("b")]
    copies = Window.partitionBy("a", "b").orderBy("vec_id")
    members = rows.select("vec_id", "vector", *same).withColumn("copy", F.row_number().over(copies))
    # More copies than a result can hold are never needed; the limit is applied before rows are moved.
    members = scratch.write(members.where(F.col("copy") <= k + 1))
    firsts = members.where("copy = 1").select("a", "b", "vector", F.lit(0).alias("all"), F.col("vec_id").alias("first_id"))
    numbers = scratch.write(numbered(firsts.drop("vector"), "all", "first_id", "node").select("a", "b", "node"))
    exact = scratch.write(firsts.join(numbers, ["a", "b"]).select("node", F.col("vector").alias("exact"), "a", "b"))
    nodes = scratch.write(exact.select("node", F.col("exact").cast("array<float>").alias("vector")))
    codes = scratch.write(nodes.mapInArrow(_encode, "node long, code binary"))
    n = nodes.count()

    leaves = tree_leaves(nodes, n, trees, seed)
    entries = leaves.groupBy("leaf", "part").applyInArrow(
        lambda rows: _compare_leaf(rows, degree + 1), f"node long, pool array<{ENTRY}>"
    )
    started = entries.groupBy("node").agg(F.flatten(F.collect_list("pool")).alias("pool"))
    walks = scratch.write(_merged(nodes.join(started, "node").withColumnRenamed("node", "walk"), degree + 1))
    for _ in range(rounds):
        walks = scratch.write(step(walks, scratch.write(links(walks, codes, degree)), expand=6, pool=degree + 1))
    graph = scratch.write(links(walks, codes, degree))

    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), *same).join(numbers, ["a", "b"])
    asked = scratch.write(asked.select("query_id", "node"))
    fresh = F.transform("pool", lambda e: F.struct(e["distance"].alias("distance"), e["node"].alias("node"), F.lit(False).alias("done")))
    search = walks.join(asked.select(F.col("node").alias("walk")).distinct(), "walk").withColumn("pool", fresh)
    search = scratch.write(search)
    while search.where(F.exists("pool", lambda e: ~e["done"])).limit(1).count():
        before, search = search, scratch.write(step(search, graph, expand, pool))
        scratch.drop(before)

    # More nodes than asked for are compared exactly, as the search steers by rounded vectors.
    near = search.select("walk", F.explode(F.slice("pool", 1, 3 * k + 5)).alias("e")).select("walk", F.col("e.node").alias("node"))
    pairs = near.join(exact.select(F.col("node").alias("walk"), F.col("exact").alias("query")), "walk").join(exact, "node")
    scored = scratch.write(pairs.select("walk", "a", "b", _product(F.col("query"), F.col("exact")).alias("score")))
    found = asked.withColumnRenamed("node", "walk").join(scored, "walk").join(members.select("a", "b", "vec_id"), ["a", "b"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _product(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` to every twentieth one."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
