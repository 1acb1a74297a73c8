"""Rows for the stores: new model, scaler and log rows, ids, save times and current forecasts.

Ids of new rows continue above the greatest stored id. They come from
`monotonically_increasing_id`, which numbers rows inside each task without a
shuffle or a single-partition window; ids are unique and increasing across
a save, though not dense.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import TARGETS, TrainParams
from salescast.operators.training import params_struct, weights_finite
from salescast.sources.tables import SCHEMAS
from salescast.stores.versioned import VersionedStore

FORECAST_KEY = ["sku", "fc_date"]

# Columns of the ingest tables kept by the feed and export loads.
FEED_TRANSACTIONS = (
    "file_name string, line_no bigint, line_id bigint, sku string, sale_date date, "
    "amount decimal(18,4), arrived_at timestamp_ntz"
)
FEED_QUARANTINE = (
    "file_name string, line_no bigint, line_id bigint, raw string, arrived_at timestamp_ntz, "
    "reject_reason string"
)
TXN_TRANSACTIONS = SCHEMAS["txn_records"]
TXN_QUARANTINE = SCHEMAS["txn_records"] + ", null_columns array<string>"

# One microsecond, the resolution of the stored timestamps.
_TICK = dt.timedelta(microseconds=1)


def max_value(df: DataFrame | None, column: str):
    """The greatest value of `column`, or None for a missing or empty table (one scalar)."""
    if df is None:
        return None
    return df.agg(F.max(column)).first()[0]


def next_id(df: DataFrame | None, column: str) -> int:
    """One above the greatest stored id, or 1."""
    top = max_value(df, column)
    return 1 if top is None else int(top) + 1


def next_save(df: DataFrame | None, id_column: str) -> tuple[int, dt.datetime]:
    """`next_id` and `save_time` of one store table, from a single pass over it."""
    top, last = (None, None) if df is None else df.agg(F.max(id_column), F.max("saved_at")).first()
    now = dt.datetime.now()
    return (top or 0) + 1, now if last is None or last < now else last + _TICK


def with_ids(df: DataFrame, column: str, first: int) -> DataFrame:
    """`df` with a new leading id column numbered from `first` upwards."""
    ident = (F.lit(int(first)) + F.monotonically_increasing_id()).alias(column)
    return df.select(ident, *df.columns)


def save_time(*stores: DataFrame | None, column: str = "saved_at") -> dt.datetime:
    """A save time later than now's clock and than every stored `column` value."""
    now = dt.datetime.now()
    for s in stores:
        top = max_value(s, column)
        if top is not None and top >= now:
            now = top + _TICK
    return now


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def model_rows(
    wide: DataFrame,
    params: TrainParams,
    saved_at: dt.datetime,
    first_id: int,
    skip_sale_after_failed_volume: bool = True,
    fit_intercept: bool = False,
) -> DataFrame:
    """New saved_models rows for both targets of every product in `wide`.

    The intercept is stored if the run forecasts with one; else it is null and
    the forecast is the centred deviation. When the volume fit has non-finite weights, that product's
    sale model is not saved, as the sale fit reuses the volume run's scaler.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.col(f"{t}_weights").alias("weights"),
                (F.col(f"{t}_intercept") if fit_intercept else F.lit(None)).cast("double").alias("intercept"),
            )
            for t in TARGETS
        ]
    )
    if skip_sale_after_failed_volume:
        volume_ok = weights_finite(F.col("volume_weights"))
        entries = F.filter(entries, lambda e: (e["target"] == F.lit("volume")) | volume_ok)
    long = wide.select("sku", F.inline(entries))
    rows = long.select(
        "sku",
        "target",
        "weights",
        "intercept",
        params_struct(params).alias("params"),
        ts_lit(saved_at).alias("saved_at"),
    )
    return with_ids(rows, "model_id", first_id)


def scaler_rows(wide: DataFrame, saved_at: dt.datetime, first_id: int) -> DataFrame:
    """New saved_scalers rows, one per product in `wide`."""
    rows = wide.select("sku", "n", "mean", "std", ts_lit(saved_at).alias("saved_at"))
    return with_ids(rows, "scaler_id", first_id)


def current_forecasts(store: VersionedStore) -> DataFrame | None:
    """The forecast store: the newest forecast of each product and day."""
    return store.upserted_table("forecast_store", FORECAST_KEY, "written_at")


def storable_forecasts(forecasts: DataFrame, written_at: dt.datetime) -> DataFrame:
    """Forecast rows the store accepts: both values present, stamped with the write time."""
    full = F.col("volume").isNotNull() & F.col("sale").isNotNull()
    return forecasts.where(full).select(
        *FORECAST_KEY, *TARGETS, ts_lit(written_at).alias("written_at")
    )
