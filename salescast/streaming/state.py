"""Session settings for stateful streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Counting the state's rows looks every key up once more before it is written.
COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a state store itself.

    The jobs keep one state entry per delivered line or transaction, far more
    than fits in executor memory at scale; RocksDB keeps it on local disk and
    checkpoints it incrementally. A query that restarts from a checkpoint keeps
    the provider recorded there. State rows are not counted for the query's
    progress reports unless the session asks for it.
    """
    chosen = spark.conf.getAll
    if PROVIDER_KEY not in chosen:
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    if COUNT_KEY not in chosen:
        spark.conf.set(COUNT_KEY, "false")
