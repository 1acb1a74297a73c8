"""The typed point-of-sale export.

Each txn_id may be delivered several times as identical copies. A
transaction is complete when sku, sold_on and amount are all present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.sources.parts import parts

TXN_COLUMNS = ["txn_id", "sku", "sold_on", "amount", "recorded_at"]
REQUIRED = ["sku", "sold_on", "amount"]


def dedup_txn(txn: DataFrame) -> DataFrame:
    """One row per txn_id; copies are identical, so any one is kept, nulls included."""
    return txn.select(*TXN_COLUMNS).repartition(parts(txn), "txn_id").distinct()


def complete_txn(txn: DataFrame) -> DataFrame:
    """Deduplicated transactions with sku, sold_on and amount all non-null."""
    cond = F.col("sku").isNotNull() & F.col("sold_on").isNotNull() & F.col("amount").isNotNull()
    return dedup_txn(txn).where(cond)


def incomplete_txn(txn: DataFrame) -> DataFrame:
    """Deduplicated transactions missing a required value, with `null_columns` naming them."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    )
    cond = F.col("sku").isNull() | F.col("sold_on").isNull() | F.col("amount").isNull()
    return dedup_txn(txn).where(cond).withColumn("null_columns", missing)


def txn_transactions(txn: DataFrame) -> DataFrame:
    """Complete transactions as `sku, day, amount` for the daily roll-up."""
    return complete_txn(txn).select("sku", F.col("sold_on").alias("day"), "amount")


def txn_daily(txn: DataFrame) -> DataFrame:
    """Daily rows `sku, day, volume, sale` from the export.

    Copies of a txn_id are identical, so a hash aggregation over the whole rows
    removes them wherever they lie. The roll-up then sums per task before it
    moves anything, so a product-day with very many sales burdens no single task.
    """
    from salescast.operators.series import daily_rollup

    cond = F.col("sku").isNotNull() & F.col("sold_on").isNotNull() & F.col("amount").isNotNull()
    rows = txn.where(cond).select("txn_id", "sku", F.col("sold_on").alias("day"), "amount")
    return daily_rollup(rows.repartition(parts(txn), "txn_id").distinct())
