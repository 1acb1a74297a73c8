"""The typed point-of-sale export as a stream, rolled up to daily totals per product.

Complete rows (sku, sold_on and amount set) are kept; repeated deliveries of
a transaction are exact copies, so Spark's streaming de-duplication on txn_id
keeps the first and remembers every id it has seen (state: one key per
transaction, kept in RocksDB). Each micro-batch's new transactions are rolled
up per (sku, sold_on) and written as additive deltas, and the current table
sums them; a late row, whatever its delay, adds to its day. The delta folder
of a batch is overwritten when the batch is replayed after a restart, so
nothing is counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescast.operators.series import SALE_TYPE
from salescast.sources.tables import schema_of
from salescast.sources.txn import REQUIRED
from salescast.streaming.sinks import BatchSink, last_committed_batch, summed
from salescast.streaming.state import prefer_rocksdb

TXN_DAILY_DDL = f"sku string, sold_on date, volume bigint, sale {SALE_TYPE}"


def read_txn_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export rows landing as Parquet files under `path`, read as a stream in landing order."""
    reader = spark.readStream.schema(schema_of("txn_records"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def new_transactions(txn_stream: DataFrame) -> DataFrame:
    """Complete transactions, each txn_id once across the life of the query."""
    complete = txn_stream
    for c in REQUIRED:
        complete = complete.where(F.col(c).isNotNull())
    return complete.dropDuplicates(["txn_id"])


@dataclass(frozen=True)
class TxnStreamSinks:
    root: str

    @property
    def daily_deltas(self) -> BatchSink:
        return BatchSink(f"{self.root}/txn_daily_deltas", StructType.fromDDL(TXN_DAILY_DDL))

    @staticmethod
    def _fold(rows: DataFrame) -> DataFrame:
        return summed(rows, ["sku", "sold_on"], {"volume": "bigint", "sale": SALE_TYPE})

    def daily(self, spark: SparkSession) -> DataFrame:
        """Daily volume and revenue per exact sku and sold_on."""
        return self.daily_deltas.current(spark, self._fold)

    def compact(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Snapshot the daily table up to the query's last committed batch."""
        upto = last_committed_batch(spark, checkpoint)
        if upto is not None:
            self.daily_deltas.compact(spark, self._fold, upto)
        return upto


def write_batch(sinks: TxnStreamSinks, new_rows: DataFrame, batch_id: int) -> None:
    deltas = new_rows.groupBy("sku", "sold_on").agg(
        F.count(F.lit(1)).alias("volume"), F.sum("amount").cast(SALE_TYPE).alias("sale")
    )
    sinks.daily_deltas.write(deltas, batch_id)


def start_txn_stream(
    txn_stream: DataFrame,
    sinks: TxnStreamSinks,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the export roll-up query; `trigger` takes `DataStreamWriter.trigger` keywords."""
    prefer_rocksdb(txn_stream.sparkSession)
    return (
        new_transactions(txn_stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, bid: write_batch(sinks, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
