"""From raw documents to training shards: each stage works on what the one before kept.

`run` applies the stages in turn. A stage takes `(spark, docs, root)`, where `root` holds the tables `labels` and
`benchmark`, and returns documents with the columns it was given; the last returns the shard of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import decontaminate, mixing, quality, sharding, simhash
from salescast.llm.scratch import Scratch, table, unused


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds poor or toxic."""
    return quality.select(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or paraphrased.

    They are told apart by their text, as ids can be missing.
    """
    digest = F.unhex(F.sha2(docs["text"].cast("binary"), 256))
    found = decontaminate.leaks(docs.select(digest.alias("doc_id"), "text"), table(spark, root, "benchmark"))
    leaking = found.select(F.col("doc_id").alias(unused(docs, "leaking"))).distinct()
    return docs.join(leaking, digest == leaking[0], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask: not at all, once or repeatedly."""
    return mixing.take(docs, F.array(docs["source"]))


def deal_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its place in one of eight shards of near equal size."""
    return sharding.shard(docs, shards=8)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written before the next stage reads it."""
    docs, scratch = table(spark, root, "documents"), Scratch(spark, "corpus")
    for _, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
