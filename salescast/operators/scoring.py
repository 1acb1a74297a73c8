"""Forecasting: pair products with horizon days and score their models.

A forecast for day d is raw = z(d) . weights (+ intercept when asked), with
z the product's standardised (year, month, day) of d, truncated toward zero
to a bigint. Non-finite or out-of-range values become null; negative values
are kept. The horizon is generated per product row with `explode(sequence)`,
a narrow generator, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.config import TARGETS
from salescast.functions.calendar import date_lit, day_range, features
from salescast.functions.numeric import truncate_to_long
from salescast.operators.training import standardise


def horizon_days(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Each row of `df` repeated for every day fc_date with start <= fc_date < end."""
    days = day_range(date_lit(start), date_lit(end))
    return df.select("*", F.explode(days).alias("fc_date"))


def forecast_grid(catalog: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every catalog sku paired with every horizon day: sku, fc_date."""
    return horizon_days(catalog.select("sku"), start, end)


def dot_forecast(weights: Column, z: list[Column], intercept: Column | None) -> Column:
    """z . weights, plus the intercept (0 when null) if one is given."""
    raw = F.get(weights, 0) * z[0] + F.get(weights, 1) * z[1] + F.get(weights, 2) * z[2]
    if intercept is not None:
        raw = raw + F.coalesce(intercept, F.lit(0.0))
    return raw


def score_wide(
    wide: DataFrame, day: str = "fc_date", fit_intercept: bool = False, keep: tuple = ()
) -> DataFrame:
    """Score both models of each row at its `day` column.

    `wide` carries mean, std, <target>_weights and <target>_intercept per row
    (one row per product, or per product and day). Returns the `keep`
    columns, sku, the day column, volume, sale, raw_volume, raw_sale.
    """
    z = standardise(
        features(F.col(day)),
        [F.get("mean", j) for j in range(3)],
        [F.get("std", j) for j in range(3)],
    )
    zs = wide.select(
        *keep, "sku", day, *[F.col(f"{t}_weights") for t in TARGETS],
        *[F.col(f"{t}_intercept") for t in TARGETS],
        *[z[j].alias(f"z{j}") for j in range(3)],
    )
    zc = [F.col(f"z{j}") for j in range(3)]
    raws = {
        t: dot_forecast(
            F.col(f"{t}_weights"), zc, F.col(f"{t}_intercept") if fit_intercept else None
        )
        for t in TARGETS
    }
    scored = zs.select(*keep, "sku", day, *[raws[t].alias(f"raw_{t}") for t in TARGETS])
    return scored.select(
        *keep,
        "sku",
        day,
        *[truncate_to_long(F.col(f"raw_{t}")).alias(t) for t in TARGETS],
        *[F.col(f"raw_{t}") for t in TARGETS],
    )


def predict(
    wide: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    fit_intercept: bool = False,
) -> DataFrame:
    """Forecast every product of `wide` over [start, end).

    Returns sku, fc_date, volume, sale, raw_volume, raw_sale.
    """
    return score_wide(horizon_days(wide, start, end), "fc_date", fit_intercept)
