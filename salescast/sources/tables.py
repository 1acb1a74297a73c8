"""Explicit schemas of the tables the jobs read, and a reader that applies them.

Reading with a declared schema keeps a job's column types stable whatever the
files hold, and lets the Parquet scan prune to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "feed_lines": (
        "line_id bigint, file_name string, line_no bigint, raw string, arrived_at timestamp_ntz"
    ),
    "txn_records": (
        "txn_id bigint, sku string, sold_on date, amount decimal(18,4), recorded_at timestamp_ntz"
    ),
    "products": (
        "sku string, title string, category string, listed_on date, delisted_on date"
    ),
    "saved_models": (
        "model_id bigint, sku string, target string, weights array<double>, intercept double, "
        "params struct<iterations:int, step_size:double, reg_type:string, reg_param:double>, "
        "saved_at timestamp_ntz"
    ),
    "saved_scalers": (
        "scaler_id bigint, sku string, n bigint, mean array<double>, std array<double>, "
        "saved_at timestamp_ntz"
    ),
    "forecast_store": (
        "sku string, fc_date date, volume bigint, sale bigint, written_at timestamp_ntz"
    ),
    "forecast_writes": (
        "write_id bigint, sku string, fc_date date, volume bigint, sale bigint, written_at timestamp_ntz"
    ),
    "forecast_requests": (
        "request_id bigint, sku string, start_on date, end_on date, requested_at timestamp_ntz"
    ),
    "ingest_log": (
        "batch_id bigint, file_name string, status string, logged_at timestamp_ntz, lines_read bigint"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of table `name`."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
