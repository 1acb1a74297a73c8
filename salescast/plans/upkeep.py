"""Jobs that keep histories, models and forecasts in good order between full forecast runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.config import DEFAULT_HORIZON, DEFAULT_PARAMS, TrainParams
from salescast.functions.numeric import is_finite
from salescast.plans.runs import RunOutput, scratch_store, training_run
from salescast.sources.catalog import sku_catalog
from salescast.sources.tables import read_table
from salescast.sources.txn import complete_txn, txn_daily
from salescast.stores import tables as st
from salescast.stores.versioned import VersionedStore

# A decimal(18,4) in ten-thousandths has 60 bits; the median is found 15 bits at a time.
_DIGIT_BITS = 15
_DIGITS = 4


def lower_medians(values: DataFrame) -> DataFrame:
    """`sku, median`: the smallest `value`, a non-negative bigint below 2^60, that half of a sku's rows do not exceed.

    Each step counts rows per leading digits and keeps the digits that hold the middle row. A product
    has at most 2^15 counts a step, so none gathers its rows in one task. `values` is read once per step.
    """
    found = values.groupBy("sku").agg(F.expr("(count(*) + 1) div 2").alias("place")).withColumn("digits", F.lit(0).cast("bigint"))
    upto = F.sum("rows").over(Window.partitionBy("sku").orderBy("next"))
    for shift in range(_DIGIT_BITS * (_DIGITS - 1), -1, -_DIGIT_BITS):
        counts = values.groupBy("sku", F.shiftright("value", shift).alias("next")).agg(F.count("*").alias("rows"))
        inside = counts.join(found, "sku").where(F.shiftright("next", _DIGIT_BITS) == F.col("digits"))
        middle = inside.withColumn("upto", upto).where("upto >= place and upto - rows < place")
        found = middle.select("sku", F.expr("place - upto + rows").alias("place"), F.col("next").alias("digits"))
    return found.select("sku", F.col("digits").alias("median"))


def split_outliers(store: VersionedStore, txn: DataFrame, factor: int = 100) -> DataFrame:
    """Publish transactions over `factor` times their product's typical size apart from the others.

    The size of an amount is its absolute value; the typical size is the lower median. Outliers go to
    `txn_outliers`, with the typical size, and all others to `txn_clean`. Returns the outliers.
    """
    v = store.next_version()
    rows = store.write(v, "txn_complete", complete_txn(txn))
    sizes = rows.select("sku", (F.abs("amount") * 10000).cast("bigint").alias("value"))
    typical = lower_medians(sizes).select("sku", (F.col("median") / F.lit(10000).cast("decimal(5,0)")).cast("decimal(18,4)").alias("typical_size"))
    judged = store.write(v, "txn_judged", rows.join(typical, "sku"))
    far = F.abs("amount") > F.col("typical_size") * F.lit(factor)
    outliers = store.write(v, "txn_outliers", judged.where(far).select("txn_id", "sku", "sold_on", "amount", "recorded_at", "typical_size"))
    store.write(v, "txn_clean", judged.where(~far).select(*rows.columns))
    store.commit(v)
    store.discard(v, "txn_complete")
    store.discard(v, "txn_judged")
    return outliers


def _all_finite(values: str) -> Column:
    return F.coalesce(F.forall(values, lambda x: F.coalesce(is_finite(x), F.lit(False))), F.lit(False))


def usable_runs(models: DataFrame, scalers: DataFrame) -> DataFrame:
    """Each product's newest run with finite volume and sale models and the scaler saved with it.

    A run starts with a saved volume model; sale models saved before the next run belong to it. `runs_back`
    is the number of newer runs. Ids and `runs_back` are null for a product without a usable run.
    """
    intercept_ok = F.col("intercept").isNull() | is_finite(F.col("intercept"))
    saves = models.select("sku", "target", "model_id", "saved_at", (_all_finite("weights") & intercept_ok).alias("ok"))
    started = F.max(F.when(F.col("target") == "volume", F.struct("saved_at", "model_id")))
    in_run = saves.withColumn("run", started.over(Window.partitionBy("sku").orderBy("saved_at"))["model_id"])
    newest = F.max_by(F.struct("model_id", "ok"), F.struct("saved_at", "model_id"))
    sales = in_run.where("target = 'sale' and run is not null").groupBy("sku", "run").agg(newest.alias("sale"))
    scaler_ok = (_all_finite("mean") & _all_finite("std")).alias("ok")
    fitted = scalers.select("sku", "saved_at", F.struct("scaler_id", scaler_ok).alias("scaler"))
    fitted = fitted.groupBy("sku", "saved_at").agg(F.max("scaler").alias("scaler"))
    newest_first = Window.partitionBy("sku").orderBy(F.desc("saved_at"), F.desc("model_id"))
    runs = saves.where("target = 'volume'").withColumn("runs_back", (F.row_number().over(newest_first) - 1).cast("bigint"))
    runs = runs.withColumnRenamed("model_id", "run").join(sales, ["sku", "run"], "left").join(fitted, ["sku", "saved_at"], "left")
    ids = F.struct(
        "runs_back", F.col("run").alias("volume_model_id"), F.col("sale.model_id").alias("sale_model_id"), F.col("scaler.scaler_id")
    )
    best = F.min(F.when(F.col("ok") & F.col("sale.ok") & F.col("scaler.ok"), ids)).alias("best")
    return runs.groupBy("sku").agg(best).select(
        "sku", "best.volume_model_id", "best.sale_model_id", "best.scaler_id", "best.runs_back"
    )


def restore_models(store: VersionedStore) -> DataFrame | None:
    """Save the newest usable run of each product again where newer runs are not usable; `usable_runs` as before that.

    Saved rows are only added to. Run again, it finds the restored runs newest and saves nothing. None is returned for
    a store without models.
    """
    models, scalers = store.append_table("saved_models"), store.append_table("saved_scalers")
    if models is None or scalers is None:
        return None
    v = store.next_version()
    runs = store.write(v, "usable_runs", usable_runs(models, scalers))
    behind = runs.where("runs_back > 0")
    saved_at = st.save_time(models, scalers)
    wanted = behind.select(F.explode(F.array("volume_model_id", "sale_model_id")).alias("model_id"))
    again = models.join(wanted, "model_id", "left_semi").withColumn("saved_at", st.ts_lit(saved_at))
    store.write(v, "saved_models", st.with_ids(again.drop("model_id"), "model_id", st.next_id(models, "model_id")))
    again = scalers.join(behind, "scaler_id", "left_semi").withColumn("saved_at", st.ts_lit(saved_at))
    store.write(v, "saved_scalers", st.with_ids(again.drop("scaler_id"), "scaler_id", st.next_id(scalers, "scaler_id")))
    store.commit(v)
    return runs


def changed_products(txn: DataFrame, catalog: DataFrame, models: DataFrame | None) -> DataFrame:
    """Catalog skus with a complete transaction recorded after their latest volume model was saved, or without one.

    Without any saved model, these are all that sold.
    """
    complete = txn.where("sku is not null and sold_on is not null and amount is not null")
    recorded = complete.groupBy("sku").agg(F.max("recorded_at").alias("recorded_at"))
    sold = recorded.join(catalog, "sku", "left_semi")
    if models is None:
        return sold.select("sku")
    saved = models.where("target = 'volume'").groupBy("sku").agg(F.max("saved_at").alias("saved_at"))
    sold = sold.join(saved, "sku", "left")
    return sold.where("saved_at is null or recorded_at > saved_at").select("sku")


def refresh_changed(
    store: VersionedStore, txn: DataFrame, catalog: DataFrame,
    params: TrainParams = DEFAULT_PARAMS, horizon: tuple[dt.date, dt.date] = DEFAULT_HORIZON,
) -> RunOutput:
    """Retrain only products with new sales, and bring their stored forecasts up to date, in one version."""
    changed = changed_products(txn, catalog, store.append_table("saved_models"))
    # Daily rows are joined rather than sales, as these would bring all sales of a product into one task.
    return training_run(store, txn_daily(txn).join(changed, "sku", "left_semi"), params=params, horizon=horizon)


def error_by_lead(writes: DataFrame, daily: DataFrame, last_day: Column) -> DataFrame:
    """Forecast error per number of days between writing a forecast and its day, up to `last_day`.

    Of forecasts written for the same product and day on the same day, the last counts. A day without sales counts as zero.
    """
    lead = F.datediff("fc_date", F.to_date("written_at")).alias("lead_days")
    rows = writes.select("*", lead).where((F.col("lead_days") >= 1) & (F.col("fc_date") <= last_day))
    last = F.max_by(F.struct("volume", "sale"), F.struct("written_at", "write_id")).alias("last")
    rows = rows.groupBy("sku", "fc_date", "lead_days").agg(last)
    actual = daily.select("sku", F.col("day").alias("fc_date"), "volume", "sale")
    error = lambda c: (F.col(f"last.{c}") - F.coalesce(c, F.lit(0))).cast("double").alias(f"{c}_error")
    errors = rows.join(actual, ["sku", "fc_date"], "left").select("lead_days", error("volume"), error("sale"))
    return errors.groupBy("lead_days").agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs("volume_error")).alias("mae_volume"),
        F.avg(F.abs("sale_error")).alias("mae_sale"),
        F.avg("volume_error").alias("bias_volume"),
        F.avg("sale_error").alias("bias_sale"),
    )


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions over 100 times their product's typical size, set apart from those ready for training."""
    store = scratch_store(spark, root, "amount-outliers")
    return split_outliers(store, read_table(spark, root, "txn_records")).drop("recorded_at")


def restore_usable_models(spark: SparkSession, root: str) -> DataFrame:
    """Return each product in the model store to its newest usable run."""
    return restore_models(scratch_store(spark, root, "restore-models"))


def refresh_changed_products(spark: SparkSession, root: str) -> DataFrame:
    """Retrain products with new sales; the forecast store afterwards, telling which rows are new."""
    store = scratch_store(spark, root, "refresh-changed")
    run = refresh_changed(store, read_table(spark, root, "txn_records"), sku_catalog(read_table(spark, root, "products")))
    refreshed = (F.col("written_at") == st.ts_lit(run.saved_at)).alias("refreshed")
    return st.current_forecasts(store).select("sku", "fc_date", "volume", "sale", refreshed)


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """How forecast error grows with the lead time, over all forecasts ever written."""
    txn = read_table(spark, root, "txn_records")
    last_day = txn.where("sku is not null and amount is not null").agg(F.max("sold_on")).scalar()
    return error_by_lead(read_table(spark, root, "forecast_writes"), txn_daily(txn), last_day)
