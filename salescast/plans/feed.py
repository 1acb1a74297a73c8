"""Jobs over the raw sale feed: scanning, parsing, daily series and feed quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import quality
from salescast.operators.series import daily_rollup
from salescast.sources import feed as feed_ops
from salescast.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def feed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows `sku, day, volume, sale` from the accepted delivered feed lines."""
    return daily_rollup(feed_ops.feed_transactions(_feed(spark, root)))


def scan_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.scan_feed(_feed(spark, root))


def parse_transactions(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.parse_transactions(_feed(spark, root))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    d = feed_daily(spark, root)
    return d.select("sku", F.col("day").alias("sale_date"), "volume")


def daily_sale(spark: SparkSession, root: str) -> DataFrame:
    d = feed_daily(spark, root)
    return d.select("sku", F.col("day").alias("sale_date"), "sale")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reject_summary(_feed(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines(_feed(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(_feed(spark, root), 3)


def feed_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return quality.file_manifest(_feed(spark, root), read_table(spark, root, "ingest_log"))
