"""Jobs that write: loads of the feed and the export, training runs that save models
and scalers, and forecast runs that upsert the forecast store.

Every job writes into a `VersionedStore` and publishes all the tables it
changes in one commit, so a run that stops half-way leaves the store as it
was and a rerun behaves like one clean run. Results are returned as read back
from the written tables, which also cuts the lineage between steps: a later
step reads a small written table instead of recomputing the scan, shuffle
and descent before it.

The `(spark, root)` functions run a job against the tables under `root`
(which serve as the base rows of the stores) and write into a new store
folder under the cluster's shared folder; the functions they call take a
store and DataFrames and are what an application uses with its own store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.config import DEFAULT_HORIZON, DEFAULT_PARAMS, FEATURES, TARGETS, TrainParams
from salescast.operators import scoring, series, training
from salescast.operators.quality import forecast_versions, latest_status
from salescast.plans.history import training_status_of
from salescast.sources import feed as feed_ops
from salescast.sources.catalog import sku_catalog
from salescast.sources.tables import read_table, schema_of, table_path
from salescast.sources.txn import REQUIRED, dedup_txn
from salescast.stores import current
from salescast.stores import tables as st
from salescast.stores.location import fresh_store_root
from salescast.stores.versioned import VersionedStore

# Store tables that may have base rows from an earlier system.
BASE_TABLES = ("saved_models", "saved_scalers", "forecast_store", "ingest_log")

# Horizon that freshly saved models are scored over by the forecast sink.
SINK_HORIZON = (dt.date(2015, 1, 1), dt.date(2015, 4, 1))

_STORE_DDL = {
    "feed_transactions": st.FEED_TRANSACTIONS,
    "feed_quarantine": st.FEED_QUARANTINE,
    "txn_transactions": st.TXN_TRANSACTIONS,
    "txn_quarantine": st.TXN_QUARANTINE,
}


def _schemas() -> dict[str, StructType]:
    """Schemas of every store table (parsed when a session exists, not at import)."""
    out = {t: schema_of(t) for t in (*BASE_TABLES, "forecast_writes")}
    out.update({t: StructType.fromDDL(ddl) for t, ddl in _STORE_DDL.items()})
    return out


def _columns(table: str) -> list[str]:
    return _schemas()[table].fieldNames()


def open_store(spark: SparkSession, store_root: str, base_root: str | None = None) -> VersionedStore:
    """The versioned store at `store_root`, with base store tables under `base_root`."""
    bases = {t: table_path(base_root, t) for t in BASE_TABLES} if base_root else {}
    return VersionedStore(spark, store_root, bases, _schemas())


def scratch_store(spark: SparkSession, root: str, name: str) -> VersionedStore:
    """A new store under the shared folder whose base rows are the store tables under `root`."""
    return open_store(spark, fresh_store_root(spark, name), root)


# -- loads -------------------------------------------------------------------------------------


def _only_new(store: VersionedStore, table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not yet in `table`, so that loading again adds nothing."""
    existing = store.append_table(table)
    if existing is None:
        return rows
    return rows.join(existing.select(*keys), keys, "left_anti")


def load_feed(store: VersionedStore, feed: DataFrame) -> DataFrame:
    """Validate the feed and publish accepted lines and the quarantine in one version.

    Each delivered line (file_name, line_no) is kept once. Lines already in
    the store are not added again. Returns the whole transactions table.
    """
    v = store.next_version()
    parsed = store.write(v, "feed_parsed", feed_ops.parsed_delivered_lines(feed))
    ok = F.col("reject_reason").isNull()
    accepted = parsed.where(ok).select(*_columns("feed_transactions"))
    rejected = parsed.where(~ok).select(*_columns("feed_quarantine"))
    keys = feed_ops.LINE_KEY
    store.write(v, "feed_transactions", _only_new(store, "feed_transactions", accepted, keys))
    store.write(v, "feed_quarantine", _only_new(store, "feed_quarantine", rejected, keys))
    store.commit(v)
    store.discard(v, "feed_parsed")
    return store.append_table("feed_transactions")


def load_txn_export(store: VersionedStore, txn: DataFrame) -> DataFrame:
    """Publish complete export transactions and quarantine incomplete ones, each txn_id once.

    Transactions already in the store are not added again. Returns the whole
    transactions table.
    """
    v = store.next_version()
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    rows = store.write(v, "txn_checked", dedup_txn(txn).withColumn("null_columns", missing))
    complete = F.size("null_columns") == 0
    good = rows.where(complete).drop("null_columns")
    bad = rows.where(~complete)
    store.write(v, "txn_transactions", _only_new(store, "txn_transactions", good, ["txn_id"]))
    store.write(v, "txn_quarantine", _only_new(store, "txn_quarantine", bad, ["txn_id"]))
    store.commit(v)
    store.discard(v, "txn_checked")
    return store.append_table("txn_transactions")


def record_forecast_writes(store: VersionedStore, writes: DataFrame) -> DataFrame:
    """Keep every forecast ever written: add the writes not yet in the history, and return all of it.

    Copies of a write_id count once, so recording the same writes again adds nothing.
    """
    v = store.next_version()
    columns = _columns("forecast_writes")
    store.write(v, "forecast_writes", _only_new(store, "forecast_writes", writes.select(*columns).distinct(), ["write_id"]))
    store.commit(v)
    return store.append_table("forecast_writes")


def pending_files(feed: DataFrame, ingest_log: DataFrame | None) -> DataFrame:
    """Feed files with no log entry or whose newest entry is not `committed`."""
    files = feed.select("file_name").distinct()
    if ingest_log is None:
        return files
    done = latest_status(ingest_log).where(F.col("status") == "committed").select("file_name")
    return files.join(done, "file_name", "left_anti")


def log_rows(files: DataFrame, status: str, at: dt.datetime, first_id: int) -> DataFrame:
    """New ingest log entries, one per file, with the lines read if `files` has them."""
    cols = ["file_name", F.lit(status).alias("status"), st.ts_lit(at).alias("logged_at")]
    if "lines_read" in files.columns:
        cols.append(F.col("lines_read").cast("bigint"))
    else:
        cols.append(F.lit(None).cast("bigint").alias("lines_read"))
    return st.with_ids(files.select(*cols), "batch_id", first_id)


def resume_feed_load(store: VersionedStore, feed: DataFrame) -> DataFrame:
    """Load only feed files that are not committed yet, logging each attempt.

    The pending files are logged `started` and published first. Their lines
    are then loaded from scratch (a half-done earlier attempt left no
    committed rows) and published with a `committed` entry carrying the rows
    read per file. If the load fails, the files are logged `failed` and the
    error is raised. Returns the accepted rows this load added.
    """
    pending = pending_files(feed, store.append_table("ingest_log"))
    v = store.next_version()
    start_at = st.save_time(store.append_table("ingest_log"), column="logged_at")
    pending = store.write(v, "pending_files", pending)
    store.write(
        v, "ingest_log",
        log_rows(pending, "started", start_at, st.next_id(store.append_table("ingest_log"), "batch_id")),
    )
    store.commit(v)

    v = store.next_version()
    try:
        rows = feed.join(pending, "file_name", "left_semi")
        parsed = store.write(v, "feed_parsed", feed_ops.parsed_delivered_lines(rows))
        ok = F.col("reject_reason").isNull()
        keys = feed_ops.LINE_KEY
        accepted = parsed.where(ok).select(*_columns("feed_transactions"))
        rejected = parsed.where(~ok).select(*_columns("feed_quarantine"))
        added = store.write(
            v, "feed_transactions", _only_new(store, "feed_transactions", accepted, keys)
        )
        store.write(v, "feed_quarantine", _only_new(store, "feed_quarantine", rejected, keys))
        read = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
        read = pending.join(read, "file_name", "left").fillna(0, ["lines_read"])
        log = store.append_table("ingest_log")
        done_at = st.save_time(log, column="logged_at")
        store.write(v, "ingest_log", log_rows(read, "committed", done_at, st.next_id(log, "batch_id")))
        store.commit(v)
    except Exception:
        failed_v = store.next_version()
        log = store.append_table("ingest_log")
        store.write(
            failed_v, "ingest_log",
            log_rows(pending, "failed", st.save_time(log, column="logged_at"), st.next_id(log, "batch_id")),
        )
        store.commit(failed_v)
        raise
    return added


# -- training and forecast runs ----------------------------------------------------------------


@dataclass
class RunOutput:
    """Tables published by a training run, read back from the store."""

    version: int
    saved_at: dt.datetime
    fits: DataFrame
    models: DataFrame
    scalers: DataFrame
    status: DataFrame | None
    forecasts: DataFrame | None


def training_run(
    store: VersionedStore,
    daily: DataFrame,
    catalog: DataFrame | None = None,
    params: TrainParams = DEFAULT_PARAMS,
    horizon: tuple[dt.date, dt.date] | None = None,
    fit_intercept: bool = False,
    skip_sale_after_failed_volume: bool = True,
    extra_tables: dict[str, DataFrame] | None = None,
) -> RunOutput:
    """Train both models per product, save them with the scalers, and optionally forecast.

    With a catalog, only catalog products are trained and each catalog
    product gets a status (ok, no_history or diverged); a product without
    history does not stop the run. Models and scalers of the run share one
    save time and are published in one version together with the status
    and, with a horizon, the forecasts, which replace those of the same
    products and days in the forecast store; only they are written.
    A failed write raises before the commit, leaving the store unchanged.
    By default a product whose volume fit diverged gets no sale model saved,
    as its sale fit shares the failed run's scaler. `extra_tables` are
    written into the same version (for example a marker of what triggered
    the run).
    """
    rows = series.catalog_semi_join(daily, catalog) if catalog is not None else daily
    saved_models = store.append_table("saved_models")
    saved_scalers = store.append_table("saved_scalers")
    saved_at = st.save_time(saved_models, saved_scalers)
    if horizon is not None:
        saved_at = max(saved_at, st.save_time(store.append_table("forecast_store"), column="written_at"))
    v = store.next_version()
    fits = store.write(v, "fits", training.train_wide(training.feature_moments(rows), params))
    models = store.write(
        v, "saved_models", st.model_rows(
            fits, params, saved_at, st.next_id(saved_models, "model_id"),
            skip_sale_after_failed_volume, fit_intercept,
        ),
    )
    scalers = store.write(
        v, "saved_scalers", st.scaler_rows(fits, saved_at, st.next_id(saved_scalers, "scaler_id"))
    )
    status = None
    if catalog is not None:
        status = store.write(v, "training_status", training_status_of(catalog, fits))
    forecasts = None
    if horizon is not None:
        predicted = scoring.predict(fits, *horizon, fit_intercept=fit_intercept)
        forecasts = store.write(v, "forecasts", predicted.select(*st.FORECAST_KEY, *TARGETS))
        store.write(v, "forecast_store", st.storable_forecasts(forecasts, saved_at))
    for name, df in (extra_tables or {}).items():
        store.write(v, name, df)
    store.commit(v)
    return RunOutput(v, saved_at, fits, models, scalers, status, forecasts)


def forecast_job(
    store: VersionedStore,
    transactions: DataFrame,
    catalog: DataFrame,
    params: TrainParams = DEFAULT_PARAMS,
    horizon: tuple[dt.date, dt.date] = DEFAULT_HORIZON,
) -> RunOutput:
    """Roll loaded `sku, day, amount` transactions up daily and run a catalog forecast run."""
    return training_run(store, series.daily_rollup(transactions), catalog, params, horizon)


def forecast_folder(
    store: VersionedStore,
    folder: str,
    catalog: DataFrame,
    params: TrainParams = DEFAULT_PARAMS,
    horizon: tuple[dt.date, dt.date] = DEFAULT_HORIZON,
) -> RunOutput:
    """The whole job from a folder of headerless CSV files: load their lines, train, forecast and store."""
    loaded = load_feed(store, feed_ops.read_feed_text(store.spark, folder))
    return forecast_job(store, _feed_transactions(loaded), catalog, params, horizon)


def sink_forecasts(store: VersionedStore, horizon: tuple[dt.date, dt.date] = SINK_HORIZON) -> DataFrame:
    """Score the current saved models over `horizon` and upsert the forecast store.

    Products need a current scaler and both current models; the forecast
    adds the model's intercept (0 when it has none). Rows whose volume or
    sale is not a finite bigint are not written. Returns the forecast store
    after the upsert.
    """
    lk = current.model_lookup(store.append_table("saved_models"), store.append_table("saved_scalers"))
    ready = lk.where(
        F.col("scaler_id").isNotNull()
        & F.col("volume_model_id").isNotNull()
        & F.col("sale_model_id").isNotNull()
    )
    written_at = st.save_time(store.append_table("forecast_store"), column="written_at")
    fresh = st.storable_forecasts(scoring.predict(ready, *horizon, fit_intercept=True), written_at)
    v = store.next_version()
    store.write(v, "forecast_store", fresh)
    store.commit(v)
    return st.current_forecasts(store)


# -- registered jobs over the tables under a root ----------------------------------------------


def _feed_transactions(loaded: DataFrame) -> DataFrame:
    return loaded.select("sku", F.col("sale_date").alias("day"), "amount")


def _txn_transactions(loaded: DataFrame) -> DataFrame:
    return loaded.select("sku", F.col("sold_on").alias("day"), "amount")


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole feed under `root` into a new store; the accepted lines."""
    store = scratch_store(spark, root, "ingest-feed")
    return load_feed(store, read_table(spark, root, "feed_lines"))


def ingest_txn_export(spark: SparkSession, root: str) -> DataFrame:
    """Load the typed export under `root` into a new store; the complete transactions."""
    store = scratch_store(spark, root, "ingest-txn")
    return load_txn_export(store, read_table(spark, root, "txn_records"))


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume the feed load recorded in the ingest log under `root`; the rows it adds."""
    store = scratch_store(spark, root, "ingest-resume")
    added = resume_feed_load(store, read_table(spark, root, "feed_lines"))
    return added.select("file_name", "line_no", "line_id", "sku", "sale_date", "amount")


def forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw feed, train every catalog product and forecast the default horizon."""
    store = scratch_store(spark, root, "forecast-run")
    loaded = load_feed(store, read_table(spark, root, "feed_lines"))
    catalog = sku_catalog(read_table(spark, root, "products"))
    return forecast_job(store, _feed_transactions(loaded), catalog).forecasts


def forecast_run_typed(spark: SparkSession, root: str) -> DataFrame:
    """The forecast run fed from the typed export instead of the raw feed."""
    store = scratch_store(spark, root, "forecast-run-typed")
    loaded = load_txn_export(store, read_table(spark, root, "txn_records"))
    catalog = sku_catalog(read_table(spark, root, "products"))
    return forecast_job(store, _txn_transactions(loaded), catalog).forecasts


def retrain_models(spark: SparkSession, root: str) -> DataFrame:
    """Retrain catalog products from the feed and save models and scalers; the fitted weights."""
    store = scratch_store(spark, root, "retrain")
    feed = read_table(spark, root, "feed_lines")
    daily = series.daily_rollup(feed_ops.feed_transactions(feed))
    catalog = sku_catalog(read_table(spark, root, "products"))
    run = training_run(store, daily, catalog)
    return training.models_long(run.fits).select(
        "sku", "target", "n", *[f"w_{c}" for c in FEATURES]
    )


def _export_training_run(spark: SparkSession, root: str, name: str) -> tuple[VersionedStore, RunOutput]:
    from salescast.sources.txn import txn_daily

    store = scratch_store(spark, root, name)
    daily = txn_daily(read_table(spark, root, "txn_records"))
    run = training_run(store, daily, skip_sale_after_failed_volume=False)
    return store, run


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Save models trained on the export for every product; the current model per sku and target."""
    store, run = _export_training_run(spark, root, "model-store")
    cm = current.current_models(store.append_table("saved_models"))
    return cm.select(
        "sku",
        "target",
        *[F.get("weights", j).alias(f"w_{c}") for j, c in enumerate(FEATURES)],
        (F.col("saved_at") == st.ts_lit(run.saved_at)).alias("is_new"),
    )


def scaler_store(spark: SparkSession, root: str) -> DataFrame:
    """Save the scalers of a training run on the export; the current scaler per sku."""
    store, run = _export_training_run(spark, root, "scaler-store")
    cs = current.current_scalers(store.append_table("saved_scalers"))
    return cs.select(
        "sku", "n", "mean", "std", (F.col("saved_at") == st.ts_lit(run.saved_at)).alias("is_new")
    )


def forecast_store_history(spark: SparkSession, root: str) -> DataFrame:
    """Every written forecast per product and day, and how it moved since the one before."""
    store = scratch_store(spark, root, "forecast-history")
    return forecast_versions(record_forecast_writes(store, read_table(spark, root, "forecast_writes")))


def predictions_sink(spark: SparkSession, root: str) -> DataFrame:
    """Upsert first-quarter 2015 forecasts of the current saved models into the forecast store."""
    store = scratch_store(spark, root, "predictions-sink")
    return sink_forecasts(store).select("sku", "fc_date", "volume", "sale", "written_at")
