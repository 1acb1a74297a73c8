"""The prefix tree of conversations: what a server saves that reads each shared beginning once.

Conversations that start with the same turns share a path from the root. Every distinct beginning is a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.contraction import subtree_totals
from salescast.llm.scratch import Scratch
from salescast.llm.turns import WORD, placed, running_totals

# A beginning is told apart by the sums of its turns' digests, each cut into parts that cannot overflow a long.
PARTS = [f"part{i}" for i in range(4)]
PART_HEX = 12
ID_BITS = 12
# Odd depths rank above even ones, those above multiples of four, and so on: each round takes every other node of a chain.
RANK = f"shiftleft(63 - ({{0}} & 63), 56) + (xxhash64({{0}}) & {(1 << 56) - 1})"


def _beginnings(turns: DataFrame) -> DataFrame:
    """`conv_id, depth, n_turns, words` and the PARTS of every non-empty beginning of every conversation, and of the one before."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256)
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", said.alias("said"), words.alias("words"))
    at = F.sha2(F.concat_ws(":", "place", "said").cast("binary"), 256)
    rows = placed(rows, "said").select("conv_id", F.col("place").alias("turn"), "n_turns", "words", at.alias("at"))
    own = {p: F.conv(F.substring("at", 1 + i * PART_HEX, PART_HEX), 16, 10).cast("long") for i, p in enumerate(PARTS)}
    summed = running_totals(rows, own)
    before = [(F.col(p) - own[p]).alias(f"{p}_before") for p in PARTS]
    return summed.select("conv_id", (F.col("turn") + 1).alias("depth"), "n_turns", "words", *PARTS, *before)


def _id_lists(ends: DataFrame) -> DataFrame:
    """`depth`, PARTS and `ends_sha256`: the digest of the ids of the conversations that end there, in order.

    Ids are joined up in bounded lists before the shuffle, and hashed as the lists pass by.
    """
    key = ["depth", *PARTS]
    lists = ends.groupBy(*key, F.shiftright("conv_id", ID_BITS).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    lists = lists.select(*key, "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    kinds = pa.schema([(name, pa.int64()) for name in key] + [("ends_sha256", pa.string())])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in chain(batches, [None]):
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"])) if batch else [(None, "")]:
                if at != current:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = at, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            columns = zip(*done) if done else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    together = lists.repartition(*key).sortWithinPartitions(*key, "range")
    return together.mapInArrow(per_partition, ", ".join(f"{name} long" for name in key) + ", ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    `conversations` may name further ones (conv_id) that have no turns. A node has the conversations that begin with
    its `depth` turns: `n_convs`, of which `conv_id` is the smallest; `parent_conv_id` is the parent's (null at the
    root); `n_children` counts the next longer beginnings; `n_leaves` the childless nodes in its subtree, itself
    included; `saved_tokens` the words of last turns that need not be read again, over its subtree; `ends_sha256`
    digests the ids of the conversations that end here. Null roles and texts are empty, turns without a number come
    first, turns of one number are in a fixed order, and rows without a conv_id are left out. Other columns are
    ignored. Without any conversation there is no node.
    """
    scratch = Scratch(turns.sparkSession, "prefixes")
    begun = scratch.write(_beginnings(turns))
    named = turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ids = named.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    zeros = [F.lit(0).cast("long").alias(c) for c in ("depth", *PARTS)]
    key = ["depth", *PARTS]
    last = begun.where("depth = n_turns").select("conv_id", *key)
    ends = last.union(ids.join(last, "conv_id", "left_anti").select("conv_id", *zeros))

    members = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    befores = [F.min(f"{p}_before").alias(f"{p}_before") for p in PARTS]
    inner = begun.groupBy(*key).agg(*members, F.min("words").alias("words"), *befores)
    nothing = [F.lit(None).cast("long").alias(c) for c in ("words", *(f"{p}_before" for p in PARTS))]
    root = ids.groupBy().agg(*members).where("n_convs > 0").select(*zeros, "n_convs", "conv_id", *nothing)
    children = inner.groupBy((F.col("depth") - 1).alias("depth"), *(F.col(f"{p}_before").alias(p) for p in PARTS))
    children = children.agg(F.count("*").alias("n_children"))
    nodes = inner.union(root.select(inner.columns)).join(children, key, "left").join(_id_lists(ends), key, "left")
    # Ids end in the number of zeros that the depth ends in, which RANK reads.
    zeros_at_end = F.least(F.expr("bit_count((depth & -depth) - 1)"), F.lit(63))
    nodes = scratch.write(nodes.withColumn("node", F.monotonically_increasing_id() * 64 + zeros_at_end))

    # A parent of over a thousandth of all nodes is sent to every task; there are fewer than a thousand of them.
    crowded = F.col("n_children") * 1000 > nodes.count()
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), *(F.col(p).alias(f"{p}_before") for p in PARTS),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), crowded.alias("crowded"),
    )
    link = ["depth", *(f"{p}_before" for p in PARTS)]
    few = F.broadcast(parents.where("crowded"))
    tied = nodes.join(few, link)
    rest = nodes.join(few, link, "left_anti").join(parents.where("not crowded"), link, "left")
    tree = scratch.write(tied.unionByName(rest).drop(*PARTS, *link[1:], "crowded"))

    saved = F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0)).alias("saved_tokens")
    leaf = F.col("n_children").isNull().cast("long").alias("n_leaves")
    totals = subtree_totals(tree.select("node", "parent", leaf, saved), ["n_leaves", "saved_tokens"], scratch, RANK)
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return tree.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
