"""Jobs that set wrong input right: withdrawn feed files and miswritten product codes."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.series import SALE_TYPE
from salescast.plans.runs import load_feed, log_rows, scratch_store
from salescast.sources.tables import read_table
from salescast.sources.txn import complete_txn
from salescast.stores import tables as st
from salescast.stores.versioned import VersionedStore

# Files loaded from here on are withdrawn unless another time is given.
WITHDRAWN_SINCE = dt.datetime(2014, 6, 1)


def loaded_files(ingest_log: DataFrame) -> DataFrame:
    """`file_name, logged_at` of the files whose newest log entry says that they are committed."""
    newest = ingest_log.groupBy("file_name").agg(F.max_by(F.struct("status", "logged_at"), "batch_id").alias("newest"))
    return newest.where("newest.status = 'committed'").select("file_name", "newest.logged_at")


def roll_back(store: VersionedStore, since: dt.datetime) -> DataFrame:
    """Withdraw the feed files loaded at or after `since` from the store, in one version.

    Their rows leave the transactions and the quarantine, and the log calls them withdrawn, so that corrected files of
    the same names count as pending. Nothing changes before the commit; a second run finds no file to withdraw.
    Returns the daily totals that change: `sku, sale_date, volume_before, volume_after, sale_before, sale_after`.
    """
    log = store.append_table("ingest_log")
    v = store.next_version()
    late = loaded_files(log).where(F.col("logged_at") >= st.ts_lit(since)).select("file_name")
    withdrawn = store.write(v, "withdrawn_files", late)
    rows = store.append_table("feed_transactions")
    marked = rows.join(withdrawn.withColumn("gone", F.lit(True)), "file_name", "left").withColumn("gone", F.col("gone").isNotNull())
    left = F.when(~F.col("gone"), F.col("amount"))
    days = marked.groupBy("sku", "sale_date").agg(
        F.count("*").alias("volume_before"), F.count(left).alias("volume_after"),
        F.sum("amount").cast(SALE_TYPE).alias("sale_before"), F.coalesce(F.sum(left), F.lit(0)).cast(SALE_TYPE).alias("sale_after"),
    )
    changed = store.write(v, "corrected_days", days.where("volume_before > volume_after"))
    for table in ("feed_transactions", "feed_quarantine"):
        store.replace(v, table, store.append_table(table).join(withdrawn, "file_name", "left_anti"))
    at = st.save_time(log, column="logged_at")
    store.write(v, "ingest_log", log_rows(withdrawn, "withdrawn", at, st.next_id(log, "batch_id")))
    store.commit(v)
    return changed


def plain_code(sku: Column) -> Column:
    """A product code without surrounding spaces (U+0020 only) and with A-Z in lower case."""
    return F.translate(F.trim(sku), string.ascii_uppercase, string.ascii_lowercase)


def assign_products(store: VersionedStore, txn: DataFrame, products: DataFrame) -> DataFrame:
    """Give each complete transaction to its catalog product, by its exact code or else by its plain one.

    Transactions whose plain code no product or several products have go to the store's table `txn_unassigned`, with
    the reason `unknown` or `ambiguous`. Each distinct code is looked up once. Returns the table `txn_assigned`:
    `txn_id, sku, sold_as, sold_on, amount, repaired`.
    """
    v = store.next_version()
    rows = store.write(v, "txn_complete", complete_txn(txn))
    listed = products.where("sku is not null").select("sku").distinct()
    plain = listed.groupBy(plain_code(F.col("sku")).alias("plain")).agg(F.count("*").alias("products"), F.min("sku").alias("only"))
    codes = rows.select(F.col("sku").alias("sold_as")).distinct().withColumn("plain", plain_code(F.col("sold_as")))
    exact = listed.withColumn("exact", F.col("sku")).withColumnRenamed("sku", "sold_as")
    codes = codes.join(exact, "sold_as", "left").join(plain, "plain", "left")
    sku = F.coalesce("exact", F.when(F.col("products") == 1, F.col("only")))
    reason = F.when(sku.isNull(), F.when(F.col("products") > 1, "ambiguous").otherwise("unknown"))
    codes = store.write(v, "code_products", codes.select("sold_as", sku.alias("product"), reason.alias("reason")))
    judged = rows.withColumnRenamed("sku", "sold_as").join(codes, "sold_as")
    out = ["txn_id", F.col("product").alias("sku"), "sold_as", "sold_on", "amount"]
    repaired = (F.col("product") != F.col("sold_as")).alias("repaired")
    assigned = store.write(v, "txn_assigned", judged.where("reason is null").select(*out, repaired))
    store.write(v, "txn_unassigned", judged.where("reason is not null").select("txn_id", "sold_as", "sold_on", "amount", "reason"))
    store.commit(v)
    store.discard(v, "txn_complete")
    return assigned


def roll_back_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load the files that the ingest log calls committed, and withdraw those loaded since June 2014."""
    store = scratch_store(spark, root, "roll-back-loads")
    committed = loaded_files(read_table(spark, root, "ingest_log")).select("file_name")
    load_feed(store, read_table(spark, root, "feed_lines").join(committed, "file_name", "left_semi"))
    return roll_back(store, WITHDRAWN_SINCE)


def repair_sku_codes(spark: SparkSession, root: str) -> DataFrame:
    """Transactions under the code of their catalog product, those sold under a miswritten code included."""
    store = scratch_store(spark, root, "repair-sku-codes")
    return assign_products(store, read_table(spark, root, "txn_records"), read_table(spark, root, "products"))
