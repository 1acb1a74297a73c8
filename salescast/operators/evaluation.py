"""Model error: in-sample MSE, out-of-time back-tests and penalty selection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import FEATURES, TARGETS, TrainParams
from salescast.functions.calendar import date_lit, features
from salescast.functions.numeric import safe_inverse
from salescast.operators import scoring, training

_MODEL_PARTS = [f"{t}_{p}" for t in TARGETS for p in ("weights", "intercept")]


def errors(
    wide: DataFrame,
    rows: DataFrame,
    fit_intercept: bool,
    keys: Sequence[str] = ("sku",),
    model_keys: Sequence[str] = (),
) -> DataFrame:
    """Mean squared error of each model on daily `rows`: keys, model_keys, target, n, mse.

    The rows are joined to their models on the keys (a shuffle on both sides;
    the models side may be broadcast when Spark measures it small), scored at
    their day and reduced by one grouped aggregation. `model_keys` tell apart
    several models of one key (each row is scored by all of them).
    """
    keys = list(keys)
    model_keys = list(model_keys)
    joined = rows.select(*keys, "day", "volume", "sale").join(
        wide.select(*keys, *model_keys, "mean", "std", *_MODEL_PARTS), keys
    )
    z = training.standardise(
        features(F.col("day")),
        [F.get("mean", j) for j in range(3)],
        [F.get("std", j) for j in range(3)],
    )
    per_target = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.col(t).cast("double").alias("label"),
                scoring.dot_forecast(
                    F.col(f"{t}_weights"), z, F.col(f"{t}_intercept") if fit_intercept else None
                ).alias("pred"),
            )
            for t in TARGETS
        ]
    )
    long = joined.select(*keys, *model_keys, F.inline(per_target))
    return long.groupBy(*keys, *model_keys, "target").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("label") - F.col("pred"), 2)).alias("mse"),
    )


def error_of(target: str, level: Column | None = None, rows: str = "") -> Column:
    """Mean squared error of a product's model over rows of which only the moments are known.

    The forecast is linear in the features, so its error over rows follows from their means, variances and
    covariances (`training.plain_moments`, with the column prefix `rows`). The row also holds the model and its scaler
    as `training.train_wide` names them. `level` is added to the centred forecast.
    """
    slope = [F.get(f"{target}_weights", j) * safe_inverse(F.get("std", j)) for j in range(3)]
    moment = lambda name: F.col(f"{rows}{name}")
    spread = moment(f"var_{target}")
    off = moment(f"mean_{target}")
    for j, feature in enumerate(FEATURES):
        spread -= 2 * slope[j] * moment(f"cy_{target}_{j}")
        off -= slope[j] * (moment(f"mean_{feature}") - F.get("mean", j))
    for j, k in training.PAIRS:
        spread += (1 if j == k else 2) * slope[j] * slope[k] * moment(f"c_{j}{k}")
    # Rounding can leave a perfect fit a hair below zero.
    return F.greatest(spread, F.lit(0.0)) + F.pow(off if level is None else off - level, 2)


def _per_target(row: Callable[[str], Column]) -> Column:
    """One output row per target, from a struct for each."""
    return F.inline(F.array(*(row(t) for t in TARGETS)))


def training_error(daily: DataFrame, params: TrainParams) -> DataFrame:
    """Error of each product's models on their own training days: sku, target, n, mse.

    Models and errors come from one row of moments per product, so the days are read once.
    """
    moments = training.plain_moments(daily)
    kept = [c for c in moments.columns if c not in ("sku", "n")]
    fitted = training.train_wide(training.scaled_moments(moments, keep=kept), params, keep=kept)
    return fitted.select("sku", "n", _per_target(lambda t: F.struct(F.lit(t).alias("target"), error_of(t).alias("mse")))).select(
        "sku", "target", "n", "mse"
    )


def split_moments(daily: DataFrame, cutoff: dt.date) -> tuple[DataFrame, list[str]]:
    """Training moments of the days before `cutoff`, beside plain ones (also listed) of the days from it, per product.

    Both come from one pass over the days. Products without rows on both sides are left out.
    """
    later = (F.col("day") >= date_lit(cutoff)).alias("later")
    moments = training.plain_moments(daily.select("*", later), ["sku", "later"])
    values = [c for c in moments.columns if c not in ("sku", "later")]
    side = lambda column, later: F.max(F.when(F.col("later") == F.lit(later), F.col(column)))
    both = moments.groupBy("sku").agg(
        *(side(c, False).alias(c) for c in values), *(side(c, True).alias(f"test_{c}") for c in values)
    )
    kept = [f"test_{c}" for c in values]
    return training.scaled_moments(both.where("n > 0 and test_n > 0"), keep=kept), kept


def holdout(daily: DataFrame, cutoff: dt.date, params: TrainParams) -> DataFrame:
    """Train on days before `cutoff`, test on the days from it.

    Returns sku, target, n_train, n_test, mse (centred forecast) and mse_mean
    (mean training label added back), for products with rows on both sides.
    """
    moments, kept = split_moments(daily, cutoff)
    tested = lambda t: F.struct(
        F.lit(t).alias("target"),
        error_of(t, rows="test_").alias("mse"),
        error_of(t, F.col(f"{t}_intercept"), "test_").alias("mse_mean"),
    )
    fitted = training.train_wide(moments, params, keep=kept)
    return fitted.select("sku", F.col("n").alias("n_train"), F.col("test_n").alias("n_test"), _per_target(tested)).select(
        "sku", "target", "n_train", "n_test", "mse", "mse_mean"
    )


def rolling_holdout(
    daily: DataFrame, cutoffs: Sequence[dt.date], params: TrainParams, test_days: int
) -> DataFrame:
    """The hold-out test at several cutoffs in one plan.

    Each daily row is tagged with every cutoff it trains or tests for, and the
    cutoff joins the grouping keys, so all cutoffs share one aggregation, one
    fold per (cutoff, sku) and one scoring pass. Test rows are the
    `test_days` days from the cutoff. Returns cutoff, sku, target, n_train,
    n_test, mse.
    """
    keys = ["cutoff", "sku"]
    tagged = daily.select("*", F.explode(F.array(*[date_lit(c) for c in cutoffs])).alias("cutoff"))
    train = tagged.where(F.col("day") < F.col("cutoff"))
    test = tagged.where(
        (F.col("day") >= F.col("cutoff")) & (F.col("day") < F.date_add("cutoff", test_days))
    )
    wide = training.train_wide(training.feature_moments(train, keys), params, keys)
    models = wide.withColumnRenamed("n", "n_train")
    return errors(models, test, fit_intercept=False, keys=keys, model_keys=["n_train"]).select(
        "cutoff", "sku", "target", "n_train", F.col("n").alias("n_test"), "mse"
    )


def select_penalty(
    daily: DataFrame, cutoff: dt.date, candidates: Sequence[TrainParams]
) -> DataFrame:
    """Per sku and target, the candidate penalty with the lowest out-of-time error.

    Every candidate is trained and tested on one row of moments per product. Ties go to the candidate listed first;
    NaN counts as the worst error. Returns sku, target, best, best_mse.
    """
    names = [p.reg_type for p in candidates]
    moments, kept = split_moments(daily, cutoff)
    fitted = training.train_candidates(moments, candidates, names, "penalty", keep=kept)
    tested = lambda t: F.struct(F.lit(t).alias("target"), error_of(t, rows="test_").alias("mse"))
    per_name = fitted.select("sku", "penalty", _per_target(tested)).groupBy("sku", "target").agg(*(F.max(F.when(F.col("penalty") == name, F.col("mse"))).alias(name) for name in names))
    # NaN sorts above every number in Spark, so it loses the minimum.
    best = F.array_min(F.array(*(F.struct(F.col(name).alias("mse"), F.lit(i).alias("place"), F.lit(name).alias("name")) for i, name in enumerate(names))))
    return per_name.select("sku", "target", best.alias("best")).select(
        "sku", "target", F.col("best.name").alias("best"), F.col("best.mse").alias("best_mse")
    )
