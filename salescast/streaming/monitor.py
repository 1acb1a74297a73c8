"""Sales beside the forecast in force, kept up to date as both arrive.

Two streaming queries write into one folder: the sales query maintains daily totals (`salescast.streaming.txn`), the
forecast query keeps forecasts written before their day began. Each has its own checkpoint, and a replayed micro-batch
overwrites its own rows, so restarts count nothing twice. The comparison is read from both whenever it is wanted, and
does not depend on which stream is ahead: a later sale or forecast changes its day's row on the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescast.operators.series import SALE_TYPE
from salescast.sources.tables import SCHEMAS, schema_of
from salescast.streaming.sinks import BatchSink, last_committed_batch
from salescast.streaming.txn import TxnStreamSinks

KEY = ["sku", "fc_date"]


def read_forecast_stream(spark: SparkSession, path: str) -> DataFrame:
    """Written forecasts landing as Parquet files under `path`, read as a stream in landing order."""
    return spark.readStream.schema(schema_of("forecast_writes")).parquet(path)


def in_force(writes: DataFrame) -> DataFrame:
    """Of the forecasts of each product and day, the one last written before the day began; ties to the greater write_id."""
    columns = schema_of("forecast_writes").fieldNames()
    newest = F.max_by(F.struct(*columns), F.struct("written_at", "write_id")).alias("newest")
    early = writes.where(F.col("written_at") < F.col("fc_date").cast("timestamp_ntz"))
    return early.groupBy(*KEY).agg(newest).select("newest.*")


class ForecastMonitor:
    """The folder that both queries write to, and the comparison read from it."""

    def __init__(self, root: str) -> None:
        self.sales = TxnStreamSinks(root)
        self.forecasts = BatchSink(f"{root}/forecasts_in_force", StructType.fromDDL(SCHEMAS["forecast_writes"]))

    def start_forecasts(self, writes: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the forecast query; each micro-batch keeps one row per product and day it brings."""
        return (
            writes.writeStream.foreachBatch(lambda rows, batch: self.forecasts.write(in_force(rows), batch))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def compact(self, spark: SparkSession, checkpoint: str) -> None:
        """Snapshot the forecasts in force up to the forecast query's last committed batch."""
        upto = last_committed_batch(spark, checkpoint)
        if upto is not None:
            self.forecasts.compact(spark, in_force, upto)

    def current(self, spark: SparkSession) -> DataFrame:
        """`sku, fc_date, forecast_volume, forecast_sale, volume, sale` per forecast in force; no sales count as zero."""
        forecasts = self.forecasts.current(spark, in_force)
        sold = self.sales.daily(spark).withColumnRenamed("sold_on", "fc_date")
        forecasts = forecasts.select(*KEY, F.col("volume").alias("forecast_volume"), F.col("sale").alias("forecast_sale"))
        return forecasts.join(sold, KEY, "left").select(
            *KEY, "forecast_volume", "forecast_sale", F.coalesce("volume", F.lit(0)).alias("volume"),
            F.coalesce("sale", F.lit(0)).cast(SALE_TYPE).alias("sale"),
        )
