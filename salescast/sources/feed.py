"""The raw sale feed: scanning, parsing and collapsing repeated deliveries.

A delivered line is identified by (file_name, line_no). The same line can be
present several times: exact copies share a line_id, and a file delivered
again carries new line_ids for the same numbers and text. Each delivered line
counts once; its first copy is the one that arrived first, ties to the
smaller line_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.parsing import checked_line, field, parse_amount, parse_date, split_fields
from salescast.sources.parts import parts

LINE_KEY = ["file_name", "line_no"]


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw headerless CSV files under `path` as feed rows: line_id, file_name, line_no, raw, arrived_at.

    Files in subfolders are read too. Lines end at a line feed, a carriage return or both.
    Files are read in splits, so their size does not matter. Lines are counted
    per split; a line's 1-based number is its place in its split plus the lines
    of the file's earlier splits. line_id is unique within one reading, and
    arrived_at is the file's modification time. A trailing line break adds no
    empty last line.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "block_start").agg(F.min("line_id").alias("first_id"), F.count("*").alias("lines"))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    splits = splits.select("file_name", "block_start", (before + 1 - F.col("first_id")).alias("shift"))
    return lines.join(splits, ["file_name", "block_start"]).select(
        "line_id", "file_name", (F.col("line_id") + F.col("shift")).alias("line_no"), "raw", "arrived_at"
    )


def scan_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with `raw` split into its comma-separated fields.

    Returns line_id, file_name, line_no, raw, fields, n_fields. Copies are kept.
    """
    fields = split_fields("raw")
    return feed.select(
        "line_id",
        "file_name",
        "line_no",
        "raw",
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
    )


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse every feed row into sku, sale_date, amount and reject_reason columns.

    Fields, date and amount are columns of their own first, so that a line is split and read once however many checks
    use them.
    """
    fields = F.col("fields")
    split = feed.select("*", split_fields("raw").alias("fields"))
    read = split.select("*", parse_date(field(fields, 2)).alias("read_date"), parse_amount(field(fields, 3)).alias("read_amount"))
    p = checked_line(fields, F.col("read_date"), F.col("read_amount")).alias("p")
    return read.select(*feed.columns, p).select(*feed.columns, "p.sku", "p.sale_date", "p.amount", "p.reject_reason")


def parse_transactions(feed: DataFrame) -> DataFrame:
    """One parsed row per distinct line_id: typed sale or reject reason.

    Exact copies share their line_id and text, so they parse to equal rows and
    are collapsed after parsing: the raw text is not moved.
    """
    return parse_lines(feed).select(
        "line_id", "file_name", "line_no", "sku", "sale_date", "amount", "reject_reason"
    ).distinct()


def delivered_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line (file_name, line_no), taken from its first copy.

    Columns: file_name, line_no, line_id (smallest among copies), raw and
    arrived_at (earliest) of the first copy, copies (row count) and
    last_arrived (latest arrival of any copy).
    """
    first = F.min(F.struct("arrived_at", "line_id", "raw"))
    return feed.repartition(parts(feed), *LINE_KEY).groupBy(*LINE_KEY).agg(
        first.alias("first"),
        F.min("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.max("arrived_at").alias("last_arrived"),
    ).select(
        *LINE_KEY,
        "line_id",
        F.col("first.raw").alias("raw"),
        F.col("first.arrived_at").alias("arrived_at"),
        "copies",
        "last_arrived",
    )


def parsed_delivered_lines(feed: DataFrame) -> DataFrame:
    """Delivered lines with their parse: file_name, line_no, line_id, raw, arrived_at, copies, last_arrived,
    sku, sale_date, amount, reject_reason."""
    return parse_lines(delivered_lines(feed))


def accepted_lines(feed: DataFrame) -> DataFrame:
    """Accepted delivered lines: file_name, line_no, line_id, sku, sale_date, amount, arrived_at."""
    return (
        parsed_delivered_lines(feed)
        .where(F.col("reject_reason").isNull())
        .select("file_name", "line_no", "line_id", "sku", "sale_date", "amount", "arrived_at")
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Rejected delivered lines with their raw text and first failing reason."""
    return (
        parsed_delivered_lines(feed)
        .where(F.col("reject_reason").isNotNull())
        .select("file_name", "line_no", "line_id", "raw", "arrived_at", "reject_reason")
    )


def feed_transactions(feed: DataFrame) -> DataFrame:
    """Accepted delivered lines as transactions `sku, day, amount` for the daily roll-up."""
    return accepted_lines(feed).select("sku", F.col("sale_date").alias("day"), "amount")


class RejectedLinesError(ValueError):
    """Raised by the strict load when delivered lines fail validation."""


def strict_feed_transactions(feed: DataFrame) -> DataFrame:
    """`feed_transactions`, but raise when any delivered line is rejected.

    For callers that prefer stopping over quarantining. The check is one
    aggregation to at most one row per reject reason; the message gives
    the counts.
    """
    counts = (
        parsed_delivered_lines(feed)
        .where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .count()
        .collect()
    )
    if counts:
        detail = ", ".join(f"{r['reject_reason']}: {r['count']}" for r in sorted(counts))
        raise RejectedLinesError(f"rejected feed lines ({detail})")
    return feed_transactions(feed)
