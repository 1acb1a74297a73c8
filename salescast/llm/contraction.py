"""Totals over every subtree of a forest by parallel tree contraction.

Each round rakes all leaves into their parents and compresses chains: of nodes with a single child, some that do not
touch each other are bypassed, their values going to the parent. A chain loses a third to a half of its nodes a round,
so deep and wide trees alike shrink away in a number of rounds that grows with the logarithm of their size. Then the
rounds are played back: a bypassed node's total is its own value and that of the child it had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.scratch import Scratch


def subtree_totals(nodes: DataFrame, values: Sequence[str], scratch: Scratch, rank: str = "xxhash64({})") -> DataFrame:
    """`node` and the sums of the long columns `values` over its subtree, itself included.

    `nodes` has a long `node`, never null and unique, and its `parent`, null for a root. `rank` is a SQL expression of
    a node: a node with one child is bypassed if it ranks above its parent and its child. A rank that alternates along
    chains halves them each round.
    """
    of = lambda node: F.expr(rank.format(node))
    add = lambda a, b: [(F.col(f"{a}.{v}") + F.coalesce(F.col(f"{b}.{v}"), F.lit(0))).alias(v) for v in values]
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    active = nodes.join(kids, "node", "left").select("node", "parent", F.coalesce("kids", F.lit(0)).alias("kids"), *values)
    rounds = []
    while True:
        leaf = F.col("kids") == 0
        raked = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("leaves"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            *(F.sum(F.when(leaf, F.col(v)).otherwise(0)).alias(v) for v in values),
        )
        left = (F.col("a.kids") - F.coalesce("b.leaves", F.lit(0))).alias("kids")
        after = active.alias("a").join(raked.alias("b"), "node", "left").select(
            "node", "a.parent", left, "b.child", (F.col("a.kids") == 0).alias("leaf"), *add("a", "b")
        )
        bypassed = ~F.col("leaf") & (F.col("kids") == 1) & (of("node") > of("parent")) & (of("node") > of("child"))
        done = scratch.write(after.withColumn("bypassed", F.coalesce(bypassed, F.lit(False))))
        rounds.append(done)
        left_over = done.where("not leaf and not bypassed")
        if left_over.isEmpty():
            break
        out = done.where("bypassed")
        nothing, zeros = F.lit(None).cast("long"), [F.lit(0).cast("long").alias(v) for v in values]
        news = out.select(F.col("parent").alias("node"), nothing.alias("parent"), *values)
        news = news.union(out.select(F.col("child").alias("node"), "parent", *zeros)).groupBy("node")
        news = news.agg(F.max("parent").alias("parent"), *(F.sum(v).alias(v) for v in values))
        active = left_over.alias("a").join(news.alias("b"), "node", "left").select(
            "node", F.coalesce("b.parent", "a.parent").alias("parent"), "a.kids", *add("a", "b")
        )
    totals = None
    for done in reversed(rounds):
        found = done.where("leaf").select("node", *values)
        if totals is not None:
            below = totals.withColumnRenamed("node", "child")
            found = found.union(
                done.where("bypassed").alias("a").join(below.alias("b"), "child").select("a.node", *add("a", "b"))
            )
        found = scratch.write(found)
        totals = found if totals is None else totals.union(found)
    return totals
