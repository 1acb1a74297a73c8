"""Jobs over the typed sales export: daily series, scalers, models and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.config import DEFAULT_HORIZON, DEFAULT_PARAMS, FEATURES, TrainParams
from salescast.operators import scoring, series, training
from salescast.sources.catalog import sku_catalog as catalog_of
from salescast.sources.tables import read_table
from salescast.sources.txn import dedup_txn, txn_daily

# Product used by the single-product jobs unless another is named.
DEFAULT_SKU = "5a17c3e90b2d"

# Horizon of the short forecasts: January 2015.
JANUARY_2015 = (dt.date(2015, 1, 1), dt.date(2015, 2, 1))

# Settings of the non-default ridge run.
RIDGE_PARAMS = TrainParams(iterations=200, step_size=0.5, reg_type="l2", reg_param=0.1)
LASSO_PARAMS = TrainParams(reg_type="l1")
PLAIN_PARAMS = TrainParams(reg_type="none")


def daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows `sku, day, volume, sale` of the export under `root`."""
    return txn_daily(read_table(spark, root, "txn_records"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_of(read_table(spark, root, "products"))


def _named_daily(df: DataFrame) -> DataFrame:
    return df.select("sku", F.col("day").alias("sold_on"), "volume", "sale")


def txn_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id, columns unchanged."""
    return dedup_txn(read_table(spark, root, "txn_records"))


def txn_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and revenue per exact sku and sale day."""
    return _named_daily(daily(spark, root))


def volume_series(spark: SparkSession, root: str) -> DataFrame:
    return series.volume_series(daily(spark, root))


def sale_series(spark: SparkSession, root: str) -> DataFrame:
    return series.sale_series(daily(spark, root))


def filter_sku(spark: SparkSession, root: str, sku: str = DEFAULT_SKU) -> DataFrame:
    """One product's daily history; the filter is pushed below the shuffle."""
    return _named_daily(series.filter_sku(daily(spark, root), sku))


def labeled_points(spark: SparkSession, root: str) -> DataFrame:
    return series.labeled_points(daily(spark, root)).withColumnRenamed("day", "sold_on")


def sku_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root)


def catalog_semi_join(spark: SparkSession, root: str) -> DataFrame:
    return _named_daily(series.catalog_semi_join(daily(spark, root), catalog(spark, root)))


def scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per sku: n, mean_* and std_* of year, month and day."""
    m = training.feature_moments(daily(spark, root))
    return m.select(
        "sku",
        "n",
        *[F.col(f"mean_{c}") for c in FEATURES],
        *[F.col(f"std_{c}") for c in FEATURES],
    )


def scaler_transform(spark: SparkSession, root: str) -> DataFrame:
    return training.scaler_transform(daily(spark, root)).withColumnRenamed("day", "sold_on")


def trained(
    spark: SparkSession, root: str, params: TrainParams, targets: tuple[str, ...]
) -> DataFrame:
    models = training.train_models(daily(spark, root), params)
    return models.where(F.col("target").isin(*targets)).select(
        "sku", "target", "n", "w_year", "w_month", "w_day"
    )


def train_volume_model(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root, DEFAULT_PARAMS, ("volume",))


def train_sale_model(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root, DEFAULT_PARAMS, ("sale",))


def train_ridge(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root, RIDGE_PARAMS, ("volume", "sale"))


def train_lasso(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root, LASSO_PARAMS, ("volume", "sale"))


def train_unregularized(spark: SparkSession, root: str) -> DataFrame:
    return trained(spark, root, PLAIN_PARAMS, ("volume", "sale"))


def training_status_of(catalog_df: DataFrame, wide: DataFrame) -> DataFrame:
    """Per catalog sku: n (0 without history) and status ok, no_history or diverged."""
    usable = training.weights_finite(F.col("volume_weights")) & training.weights_finite(
        F.col("sale_weights")
    )
    fitted = wide.select("sku", "n", usable.alias("usable"))
    j = catalog_df.join(fitted, "sku", "left")
    status = (
        F.when(F.col("n").isNull(), F.lit("no_history"))
        .when(~F.col("usable"), F.lit("diverged"))
        .otherwise(F.lit("ok"))
    )
    return j.select("sku", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), status.alias("status"))


def training_status(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    d = series.catalog_semi_join(daily(spark, root), cat)
    wide = training.train_wide(training.feature_moments(d), DEFAULT_PARAMS)
    return training_status_of(cat, wide)


def model_mse(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators.evaluation import training_error

    return training_error(daily(spark, root), DEFAULT_PARAMS)


def catalog_forecast(
    spark: SparkSession,
    root: str,
    start: dt.date,
    end: dt.date,
    fit_intercept: bool,
    params: TrainParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Train both models for catalog products with history and forecast [start, end)."""
    d = series.catalog_semi_join(daily(spark, root), catalog(spark, root))
    wide = training.train_wide(training.feature_moments(d), params)
    return scoring.predict(wide, start, end, fit_intercept)


def predict_future(spark: SparkSession, root: str) -> DataFrame:
    """Centred forecasts (no intercept) over the default 364-day horizon."""
    return catalog_forecast(spark, root, *DEFAULT_HORIZON, fit_intercept=False)


def forecast_with_intercept(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the level (mean label added back) for January 2015."""
    return catalog_forecast(spark, root, *JANUARY_2015, fit_intercept=True)


def single_sku_forecast(spark: SparkSession, root: str, sku: str = DEFAULT_SKU) -> DataFrame:
    """Train and forecast one named product for the first quarter of 2015."""
    d = series.filter_sku(daily(spark, root), sku)
    wide = training.train_wide(training.feature_moments(d), DEFAULT_PARAMS)
    out = scoring.predict(wide, dt.date(2015, 1, 1), dt.date(2015, 4, 1), False)
    return out.select("fc_date", "volume", "sale", "raw_volume", "raw_sale")


def forecast_grid(spark: SparkSession, root: str) -> DataFrame:
    return scoring.forecast_grid(catalog(spark, root), *JANUARY_2015)


def sku_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.sku_case_collisions(read_table(spark, root, "txn_records"))


def uncatalogued_skus(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.uncatalogued_skus(
        read_table(spark, root, "txn_records"), read_table(spark, root, "products")
    )


def late_txn_records(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.late_txn_records(read_table(spark, root, "txn_records"), 3)


def sku_history_profile(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.history_profile(daily(spark, root), catalog(spark, root))


def top_skus_by_revenue(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    from salescast.operators import quality
    from salescast.sources.txn import complete_txn

    return quality.top_skus_by_revenue(complete_txn(read_table(spark, root, "txn_records")), k)


def category_daily(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.category_daily(daily(spark, root), read_table(spark, root, "products"))


def approx_active_skus(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.approx_active_skus(read_table(spark, root, "txn_records"))


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.approx_revenue_quantiles(daily(spark, root))


def approx_heavy_skus(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import quality

    return quality.heavy_skus(read_table(spark, root, "txn_records"), 0.01)


# Back-test settings: one cutoff, and three cutoffs with a 90-day test window.
HOLDOUT_CUTOFF = dt.date(2014, 7, 1)
ROLLING_CUTOFFS = (dt.date(2013, 7, 1), dt.date(2014, 1, 1), dt.date(2014, 7, 1))
ROLLING_TEST_DAYS = 90


def holdout_backtest(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import evaluation

    return evaluation.holdout(daily(spark, root), HOLDOUT_CUTOFF, DEFAULT_PARAMS)


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    from salescast.operators import evaluation

    return evaluation.rolling_holdout(
        daily(spark, root), ROLLING_CUTOFFS, DEFAULT_PARAMS, ROLLING_TEST_DAYS
    )


def penalty_selection(spark: SparkSession, root: str) -> DataFrame:
    """Best penalty per sku and target; candidates in tie-break order l2, l1, none."""
    from salescast.operators import evaluation

    candidates = [TrainParams(reg_type="l2"), TrainParams(reg_type="l1"), TrainParams(reg_type="none")]
    return evaluation.select_penalty(daily(spark, root), HOLDOUT_CUTOFF, candidates)


def sales_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per product: span of its history, trading days, idle days and longest gap between sales."""
    return series.trading_gaps(daily(spark, root))
