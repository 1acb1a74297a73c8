"""Daily series per product and the views of it the model uses.

The daily table has one row per (sku, day) with at least one transaction:
volume counts transactions (refunds included), sale sums their amounts
exactly in decimal. Days without sales have no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.calendar import features

SALE_TYPE = "decimal(28,4)"


def daily_rollup(transactions: DataFrame) -> DataFrame:
    """Roll `sku, day, amount` transactions up to `sku, day, volume, sale`.

    One grouped aggregation computes both measures, so the input is scanned
    and shuffled once; the partial aggregation before the exchange absorbs
    products that hold a large share of all rows.
    """
    return transactions.groupBy("sku", "day").agg(
        F.count(F.lit(1)).alias("volume"),
        F.sum("amount").cast(SALE_TYPE).alias("sale"),
    )


def calendar_series(daily: DataFrame, measure: str) -> DataFrame:
    """Daily rows with their calendar parts: sku, year, month, day, and one measure."""
    return daily.select(
        "sku",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
        measure,
    )


def volume_series(daily: DataFrame) -> DataFrame:
    """sku, year, month, day, volume."""
    return calendar_series(daily, "volume")


def sale_series(daily: DataFrame) -> DataFrame:
    """sku, year, month, day, sale."""
    return calendar_series(daily, "sale")


def filter_sku(daily: DataFrame, sku: str) -> DataFrame:
    """One product's daily rows, matched exactly (case and spaces count)."""
    return daily.where(F.col("sku") == F.lit(sku))


def catalog_semi_join(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily rows of products in the catalog, by exact sku equality."""
    return daily.join(catalog.select("sku"), "sku", "left_semi")


def labeled_points(daily: DataFrame) -> DataFrame:
    """Two training rows per daily row, one per target.

    Columns: sku, target ('volume' or 'sale'), day, label double,
    features array<double> of [year, month, day of month].
    """
    typed = daily.select(
        "sku",
        "day",
        F.col("volume").cast("double").alias("volume"),
        F.col("sale").cast("double").alias("sale"),
    )
    return typed.unpivot(["sku", "day"], ["volume", "sale"], "target", "label").select(
        "sku", "target", "day", "label", F.array(*features(F.col("day"))).alias("features")
    )


def trading_gaps(daily: DataFrame) -> DataFrame:
    """Per sku: how its trading days spread over its history.

    Columns: sku, first_day, last_day, trading_days, idle_days (days in the
    span without a sale), longest_gap (most days between two consecutive
    trading days, 0 with one trading day). The model sees only trading days,
    so a product with many idle days is forecast as if it sold every day.
    The window is partitioned by sku over the daily table, which holds at
    most one row per product and calendar day, so no partition outgrows the
    calendar however many transactions a product has.
    """
    by_day = Window.partitionBy("sku").orderBy("day")
    gaps = daily.select("sku", "day", F.datediff("day", F.lag("day").over(by_day)).alias("gap"))
    g = gaps.groupBy("sku").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("trading_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return g.select(
        "sku", "first_day", "last_day", "trading_days",
        (span - F.col("trading_days")).cast("bigint").alias("idle_days"), "longest_gap",
    )
