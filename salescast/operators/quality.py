"""Data-quality reports over the feed and the export: rejects, duplicates, late data, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.text import normalise_category, normalise_sku
from salescast.sources.feed import LINE_KEY, parsed_delivered_lines


def reject_summary(feed: DataFrame) -> DataFrame:
    """Rejected delivered lines per file and reason: file_name, reject_reason, lines."""
    rej = parsed_delivered_lines(feed).where(F.col("reject_reason").isNotNull())
    return rej.groupBy("file_name", "reject_reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(feed: DataFrame) -> DataFrame:
    """Delivered lines present more than once, with copy counts, arrival span and text check."""
    g = feed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("line_id").alias("distinct_ids"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
        (F.min("raw") == F.max("raw")).alias("same_text"),
    )
    return g.where(F.col("copies") > 1)


def late_arrivals(feed: DataFrame, min_days: int = 3) -> DataFrame:
    """Accepted delivered lines whose first copy arrived `min_days` or more after the sale day."""
    acc = parsed_delivered_lines(feed).where(F.col("reject_reason").isNull())
    late = F.datediff(F.to_date("arrived_at"), F.col("sale_date"))
    return acc.select(
        "file_name", "line_no", "sku", "sale_date", "arrived_at", late.alias("days_late")
    ).where(F.col("days_late") >= min_days)


def latest_status(ingest_log: DataFrame) -> DataFrame:
    """Per file_name, the status of its newest (highest batch_id) log entry."""
    return ingest_log.groupBy("file_name").agg(F.max_by("status", "batch_id").alias("status"))


def file_manifest(feed: DataFrame, ingest_log: DataFrame) -> DataFrame:
    """Per feed file: rows, distinct lines, rejected lines, arrival span and load status.

    The per-line parse, copy counts and arrival span come from one
    aggregation on (file_name, line_no); the per-file totals reduce that, so
    the feed is scanned and shuffled once.
    """
    lines = parsed_delivered_lines(feed)
    per_file = lines.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reject_reason").isNotNull(), F.lit(1))).alias("rejected"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("last_arrived").alias("last_arrived"),
    )
    return (
        per_file.join(latest_status(ingest_log), "file_name", "left")
        .select("file_name", "rows", "lines", "rejected", "first_arrived", "last_arrived", "status")
    )


def sku_case_collisions(txn: DataFrame) -> DataFrame:
    """Normalised codes with two or more verbatim spellings: norm, variants, txns."""
    rows = txn.where(F.col("sku").isNotNull()).select("txn_id", "sku").dropDuplicates(["txn_id"])
    per_sku = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("txns"))
    g = per_sku.groupBy(normalise_sku(F.col("sku")).alias("norm")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("txns").cast("bigint").alias("txns")
    )
    return g.where(F.col("variants") >= 2)


def uncatalogued_skus(txn: DataFrame, products: DataFrame) -> DataFrame:
    """Sold skus not in the catalog: sku, txns, first_sold, last_sold, near_match."""
    rows = txn.where(F.col("sku").isNotNull()).select("txn_id", "sku", "sold_on").dropDuplicates(
        ["txn_id"]
    )
    per_sku = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("txns"),
        F.min("sold_on").alias("first_sold"),
        F.max("sold_on").alias("last_sold"),
    )
    cat = products.select("sku").where(F.col("sku").isNotNull())
    missing = per_sku.join(cat, "sku", "left_anti")
    lowered = cat.select(F.lower("sku").alias("norm")).distinct().withColumn("near", F.lit(True))
    j = missing.join(lowered, normalise_sku(missing["sku"]) == lowered["norm"], "left")
    return j.select(
        "sku", "txns", "first_sold", "last_sold", F.coalesce("near", F.lit(False)).alias("near_match")
    )


def late_txn_records(txn: DataFrame, min_days: int = 3) -> DataFrame:
    """Per sale month: transactions, those recorded `min_days` or more late, greatest delay."""
    rows = txn.where(F.col("sold_on").isNotNull()).select(
        "txn_id", "sold_on", "recorded_at"
    ).dropDuplicates(["txn_id"])
    delay = F.datediff(F.to_date("recorded_at"), F.col("sold_on"))
    return rows.groupBy(F.trunc("sold_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(delay >= min_days, F.lit(1))).alias("late"),
        F.max(delay).cast("int").alias("max_delay"),
    )


def history_profile(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per sku with history: span, trading days, lines, revenue and catalog membership."""
    g = daily.groupBy("sku").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("volume").cast("bigint").alias("lines"),
        F.sum("sale").cast("decimal(28,4)").alias("revenue"),
    )
    flag = catalog.select("sku").distinct().withColumn("in_catalog", F.lit(True))
    return g.join(flag, "sku", "left").select(
        "sku", "first_day", "last_day", "trading_days", "lines", "revenue",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def top_skus_by_revenue(complete_txn: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most revenue: rank, sku, revenue, lines.

    `orderBy(...).limit(k)` plans as a distributed top-k (each partition keeps
    its k best, the driver merges k x partitions rows); the rank is numbered
    over those k rows only.
    """
    per_sku = complete_txn.groupBy("sku").agg(
        F.sum("amount").cast("decimal(28,4)").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    top = per_sku.orderBy(F.col("revenue").desc(), F.col("sku").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("sku").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku", "revenue", "lines")


def category_daily(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Daily volume and revenue per normalised catalog category and day."""
    cats = products.select("sku", normalise_category(F.col("category")).alias("category"))
    j = daily.join(cats, "sku")
    return j.groupBy("category", F.col("day").alias("sold_on")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("sale").cast("decimal(28,4)").alias("sale"),
    )


def approx_active_skus(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per sale day (HyperLogLog++, relative deviation `rsd`)."""
    rows = txn.where(F.col("sku").isNotNull() & F.col("sold_on").isNotNull())
    return rows.groupBy("sold_on").agg(
        F.approx_count_distinct("sku", rsd).alias("active_skus")
    )


def approx_revenue_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sku: n and approximate median and 90th percentile of daily revenue."""
    q = F.percentile_approx(F.col("sale").cast("double"), [0.5, 0.9], accuracy)
    return daily.groupBy("sku").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sku", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")
    )


def heavy_skus(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least `min_share` of all transactions: sku, share.

    Per-sku counts are partially aggregated before the shuffle; the total is a
    scalar subquery over those counts, evaluated once.
    """
    rows = txn.where(F.col("sku").isNotNull()).select("txn_id", "sku").dropDuplicates(["txn_id"])
    per_sku = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("c"))
    total = per_sku.agg(F.sum("c")).scalar()
    return per_sku.select("sku", (F.col("c") / total).alias("share")).where(
        F.col("share") >= min_share
    )


def forecast_versions(writes: DataFrame) -> DataFrame:
    """Number the written forecasts of each product and day from the oldest, with the change since the one before.

    Versions follow each other by written_at, ties by write_id; the last one is current.
    """
    key = Window.partitionBy("sku", "fc_date")
    in_order = key.orderBy("written_at", "write_id")
    change = lambda c: (F.col(c) - F.lag(c).over(in_order)).alias(f"{c}_change")
    version = F.row_number().over(in_order).cast("bigint")
    return writes.select(
        "sku", "fc_date", version.alias("version"), "write_id", "volume", "sale", "written_at",
        change("volume"), change("sale"), F.lead("write_id").over(in_order).isNull().alias("is_current"),
    )
