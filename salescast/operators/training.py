"""Per-product feature scaling and linear models, for all products in one plan.

For one product and target with n trading days, features x = (year, month,
day of month) of each day and label y, the model standardises
z_j = (x_j - mean_j) / std_j (std divides by n - 1; z_j = 0 where std_j is 0
or n = 1) and runs full-batch gradient descent from w = 0:

    eta = step_size / sqrt(t)
    g   = (2 / n) * sum_i (z_i . w - y_i) * z_i
    none: w = w - eta * g
    l2:   w = w * (1 - eta * reg_param) - eta * g
    l1:   v = w - eta * g;  w_j = sign(v_j) * max(0, |v_j| - eta * reg_param)

Because z is centred, the gradient depends on the data only through
A_jk = covar_pop(x_j, x_k) f_j f_k and b_j = covar_pop(x_j, y) f_j with
f_j = 1 / std_j (or 0):  g = 2 (A w - b).  One grouped aggregation per
product therefore yields everything the descent needs, and the iterations
run as a fold over that single row. The cost is one pass over the daily rows
plus products x iterations, and the plan does not grow with the iteration
count or the number of products.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.config import DEFAULT_PARAMS, FEATURES, GRADIENT_FACTOR, TARGETS, TrainParams
from salescast.functions.calendar import features
from salescast.functions.numeric import is_finite, safe_inverse

PAIRS = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]


def _x(j: int) -> str:
    return f"x_{FEATURES[j]}"


def _a(j: int, k: int) -> str:
    j, k = min(j, k), max(j, k)
    return f"a_{j}{k}"


def _b(target: str, j: int) -> str:
    return f"b_{target}_{j}"


def scaled_moments(moments: DataFrame, keys: Sequence[str] = ("sku",), keep: Sequence[str] = ()) -> DataFrame:
    """The columns that `feature_moments` returns, from those of `plain_moments`; `keep` names further ones to pass on."""
    f = [safe_inverse(F.col(f"std_{c}")) for c in FEATURES]
    scaled = [(F.col(f"c_{j}{k}") * f[j] * f[k]).alias(_a(j, k)) for j, k in PAIRS]
    scaled += [(F.col(f"cy_{t}_{j}") * f[j]).alias(_b(t, j)) for t in TARGETS for j in range(3)]
    plain = [f"{p}_{c}" for p in ("mean", "std") for c in FEATURES] + [f"mean_{t}" for t in TARGETS]
    return moments.select(*keys, "n", *plain, *scaled, *(c for c in keep if c not in plain))


def feature_moments(daily: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """One row per sku (or per `keys`) with the moments that fix its scaler and both models.

    Columns: sku, n, mean_year/month/day, std_year/month/day (sample
    deviation, 0 when constant or n = 1), a_jk (scaled feature covariances),
    b_<target>_j (scaled feature-label covariances) and mean_<target>.
    """
    return scaled_moments(plain_moments(daily, keys), keys)


def plain_moments(daily: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Count, means, deviations and covariances of the features and labels of daily rows, per `keys`.

    Columns: keys, n, mean_<feature>, std_<feature>, mean_<target>, var_<target>, c_jk (between features) and
    cy_<target>_j (between a label and a feature).
    """
    x = features(F.col("day"))
    keys = list(keys)
    rows = daily.select(
        *keys,
        *[x[j].alias(_x(j)) for j in range(3)],
        *[F.col(t).cast("double").alias(f"y_{t}") for t in TARGETS],
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(_x(j)).alias(f"mean_{FEATURES[j]}") for j in range(3)]
    # A feature that is constant for the product has deviation exactly 0. The
    # streaming variance can leave a rounding residue (around 1e-13) when
    # partial aggregates merge, and its inverse would blow the residue up, so
    # constancy is decided exactly from the feature's range.
    aggs += [
        F.when(F.min(_x(j)) == F.max(_x(j)), F.lit(0.0))
        .otherwise(F.coalesce(F.stddev_samp(_x(j)), F.lit(0.0)))
        .alias(f"std_{FEATURES[j]}")
        for j in range(3)
    ]
    aggs += [F.covar_pop(_x(j), _x(k)).alias(f"c_{j}{k}") for j, k in PAIRS]
    aggs += [
        F.covar_pop(_x(j), f"y_{t}").alias(f"cy_{t}_{j}") for t in TARGETS for j in range(3)
    ]
    aggs += [F.avg(f"y_{t}").alias(f"mean_{t}") for t in TARGETS]
    aggs += [F.var_pop(f"y_{t}").alias(f"var_{t}") for t in TARGETS]
    return rows.groupBy(*keys).agg(*aggs)


def scalers_from_moments(moments: DataFrame) -> DataFrame:
    """sku, n, mean array<double>, std array<double> (order year, month, day)."""
    return moments.select(
        "sku",
        "n",
        F.array(*[F.col(f"mean_{c}") for c in FEATURES]).alias("mean"),
        F.array(*[F.col(f"std_{c}") for c in FEATURES]).alias("std"),
    )


def fit_scalers(daily: DataFrame) -> DataFrame:
    """Each product's feature standardiser fitted on its trading days."""
    return scalers_from_moments(feature_moments(daily))


def standardise(x: Sequence[Column], mean: Sequence[Column], std: Sequence[Column]) -> list[Column]:
    """z_j = (x_j - mean_j) / std_j, or 0 where std_j is 0 (or null)."""
    return [
        F.when(std[j] != 0, (x[j] - mean[j]) / std[j]).otherwise(F.lit(0.0)) for j in range(3)
    ]


def scaler_transform(daily: DataFrame) -> DataFrame:
    """Daily rows with features z_year, z_month, z_day standardised per product; labels untouched.

    A product's scaler is worked out over a window of its days, so the sales behind `daily` are read once. A product
    has at most one row per calendar day, which bounds the window however many sales it has.
    """
    own = Window.partitionBy("sku")
    x = features(F.col("day"))
    constant = [F.min(c).over(own) == F.max(c).over(own) for c in x]
    std = [F.when(constant[j], F.lit(0.0)).otherwise(F.stddev_samp(x[j]).over(own)) for j in range(3)]
    z = standardise(x, [F.avg(c).over(own) for c in x], std)
    return daily.select("sku", "day", *[z[j].alias(f"z_{FEATURES[j]}") for j in range(3)], "volume", "sale")


def descent(target: str, params: TrainParams) -> Column:
    """The gradient-descent fold for one target as a struct(w0, w1, w2) column.

    It reads the a_jk and b_<target>_j columns of a moments row. Each step is taken for a whole batch of products at once.
    """
    iterations, step, reg, reg_type = int(params.iterations), float(params.step_size), float(params.reg_param), params.reg_type

    @F.arrow_udf("w0 double, w1 double, w2 double")
    def fold(*moments: pa.Array) -> pa.Array:
        missing = np.logical_or.reduce([m.is_null().to_numpy(zero_copy_only=False) for m in moments])
        a00, a01, a02, a11, a12, a22, *b = (m.to_numpy(zero_copy_only=False) for m in moments)
        a = [[a00, a01, a02], [a01, a11, a12], [a02, a12, a22]]
        w = [np.zeros(len(a00)) for _ in range(3)]
        with np.errstate(all="ignore"):
            for t in range(1, iterations + 1):
                eta = step / np.sqrt(float(t))
                g = [GRADIENT_FACTOR * (a[j][0] * w[0] + a[j][1] * w[1] + a[j][2] * w[2] - b[j]) for j in range(3)]
                if reg_type == "l2":
                    w = [w[j] * (1.0 - eta * reg) - eta * g[j] for j in range(3)]
                else:
                    w = [w[j] - eta * g[j] for j in range(3)]
                if reg_type == "l1":
                    w = [np.sign(v) * np.maximum(0.0, np.abs(v) - eta * reg) for v in w]
        return pa.StructArray.from_arrays([pa.array(v, mask=missing) for v in w], ["w0", "w1", "w2"])

    return fold(*[_a(j, k) for j, k in PAIRS], *[_b(target, j) for j in range(3)])


def params_struct(params: TrainParams) -> Column:
    """The training settings as the `params` struct stored with each model."""
    return F.struct(
        F.lit(int(params.iterations)).cast("int").alias("iterations"),
        F.lit(float(params.step_size)).alias("step_size"),
        F.lit(params.reg_type).alias("reg_type"),
        F.lit(float(params.reg_param)).alias("reg_param"),
    )


def _wide_columns(keys: Sequence[str]) -> list:
    out = [*keys, "n"]
    out += [
        F.array(*[F.col(f"mean_{c}") for c in FEATURES]).alias("mean"),
        F.array(*[F.col(f"std_{c}") for c in FEATURES]).alias("std"),
    ]
    for t in TARGETS:
        out.append(F.array(*[F.col(f"{t}.w{j}") for j in range(3)]).alias(f"{t}_weights"))
        out.append(F.col(f"mean_{t}").alias(f"{t}_intercept"))
    return out


def train_wide(
    moments: DataFrame,
    params: TrainParams = DEFAULT_PARAMS,
    keys: Sequence[str] = ("sku",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Both models of every product, one row per sku.

    Columns: sku, n, mean, std (the scaler), volume_weights, volume_intercept,
    sale_weights, sale_intercept. The intercept is the mean label; a forecast
    without intercept ignores it. `keep` names columns to pass on.
    """
    fitted = moments.select("*", *[descent(t, params).alias(t) for t in TARGETS])
    return fitted.select(*_wide_columns(keys), *keep)


def train_candidates(
    moments: DataFrame,
    candidates: Sequence[TrainParams],
    names: Sequence[str],
    label: str = "candidate",
    keys: Sequence[str] = ("sku",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """`train_wide` for several settings at once: one row per key and candidate.

    Every candidate's folds run on the same moments row and are unpacked by
    one generator, so the moments are aggregated once for all candidates.
    The `label` column holds the candidate's name.
    """
    per = F.array(
        *[
            F.struct(F.lit(name).alias(label), *[descent(t, p).alias(t) for t in TARGETS])
            for name, p in zip(names, candidates)
        ]
    )
    fitted = moments.select("*", F.inline(per))
    cols = _wide_columns(keys)
    return fitted.select(*cols[: len(keys)], label, *cols[len(keys):], *keep)


def models_long(wide: DataFrame, params: TrainParams | None = None) -> DataFrame:
    """One row per sku and target: sku, target, n, weights, intercept, w_year, w_month, w_day
    (and params when given). A narrow projection, no shuffle."""
    per_target = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.col(f"{t}_weights").alias("weights"),
                F.col(f"{t}_intercept").alias("intercept"),
            )
            for t in TARGETS
        ]
    )
    df = wide.select("sku", "n", F.inline(per_target))
    cols = [
        "sku",
        "target",
        "n",
        "weights",
        "intercept",
        *[F.get("weights", j).alias(f"w_{FEATURES[j]}") for j in range(3)],
    ]
    if params is not None:
        cols.append(params_struct(params).alias("params"))
    return df.select(*cols)


def train_models(daily: DataFrame, params: TrainParams = DEFAULT_PARAMS) -> DataFrame:
    """Train both targets for every product in `daily`; see models_long for columns."""
    return models_long(train_wide(feature_moments(daily), params), params)


def weights_finite(weights: Column) -> Column:
    """True when every weight is finite."""
    return F.forall(weights, lambda w: is_finite(w))
