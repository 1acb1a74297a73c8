"""Copies of store tables to external systems through Spark's generic writer.

Key-value stores such as Cassandra treat an append of an existing primary
key as an overwrite, so appending the forecast rows keyed by (sku, fc_date)
gives the same upsert as the Parquet forecast store. Pass the connector's
format name and options (for Cassandra: format `org.apache.spark.sql.cassandra`
with options `keyspace` and `table`); the connector jar must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FORECAST_COLUMNS = ["sku", "fc_date", "volume", "sale"]


def export_forecasts(
    forecasts: DataFrame,
    fmt: str,
    options: dict[str, str] | None = None,
    path: str | None = None,
    mode: str = "append",
) -> None:
    """Write `sku, fc_date, volume, sale` rows with the writer of format `fmt`."""
    writer = forecasts.select(*FORECAST_COLUMNS).write.format(fmt).mode(mode).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.save(path)
