"""What training needs of a product's sales, in a form that grows by addition.

A row per product and month holds the days with sales as bits, the number of sales and the money taken, and both once
more weighted by the day of month. Rows of later sales are merged into it by a bitwise or and by sums, whatever days
they are for. All values are whole numbers or decimals, so the order of loads makes no difference, not even in the last
digit: models trained on merged rows equal those trained on all transactions at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.config import FEATURES, TARGETS
from salescast.operators.series import SALE_TYPE
from salescast.operators.training import PAIRS, scaled_moments

MONTHS_DDL = f"sku string, month date, days int, volume bigint, volume_by_day bigint, sale {SALE_TYPE}, sale_by_day {SALE_TYPE}"
_SUMS = {"volume": "bigint", "volume_by_day": "bigint", "sale": SALE_TYPE, "sale_by_day": SALE_TYPE}

# Years are counted from here, which keeps the sums of products small.
FIRST_YEAR = 2000


def sale_months(transactions: DataFrame) -> DataFrame:
    """Sum `sku, day, amount` transactions up per product and month of sale, in one aggregation."""
    date = F.dayofmonth("day")
    rows = transactions.select("sku", F.trunc("day", "month").alias("month"), date.alias("date"), "amount")
    return rows.groupBy("sku", "month").agg(
        F.bit_or(F.expr("shiftleft(1, date - 1)")).alias("days"),
        F.count("*").alias("volume"),
        F.sum("date").alias("volume_by_day"),
        F.sum("amount").cast(SALE_TYPE).alias("sale"),
        F.sum(F.col("amount") * F.col("date")).cast(SALE_TYPE).alias("sale_by_day"),
    )


def merged(months: DataFrame) -> DataFrame:
    """One row per product and month from the rows of several loads."""
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()]
    return months.groupBy("sku", "month").agg(F.bit_or("days").alias("days"), *sums)


def idle_months(since: DataFrame, end: dt.date) -> DataFrame:
    """Months without any sale for every product of `since` (sku, day), with all days from `day` up to before `end`.

    Taken together with the sums of a product's sales, they make days without sales count as zero.
    """
    last = F.lit(end - dt.timedelta(1))
    month = F.explode(F.sequence(F.trunc("day", "month"), F.trunc(last, "month"), F.expr("interval 1 month")))
    months = since.where(F.col("day") <= last).select("sku", "day", month.alias("month"))
    first = F.greatest("day", "month")
    until = F.least(F.last_day("month"), last)
    days = [f"shiftleft(1L, day({c}))" for c in ("until", "first")]
    zeros = [F.lit(0).cast(kind).alias(c) for c, kind in _SUMS.items()]
    months = months.select("sku", "month", first.alias("first"), until.alias("until"))
    return months.select("sku", "month", F.expr(f"cast({days[0]} - 1 - (({days[1]} div 2) - 1) as int)").alias("days"), *zeros)


def _dates_with(*digits: int) -> str:
    """SQL: how many of the days of month in `days` have all these binary digits set."""
    mask = sum(1 << date - 1 for date in range(1, 32) if all(date >> digit & 1 for digit in digits))
    return f"bit_count(days & {mask})"


# Sums of the days of month, and of their squares, over the bits of `days`.
DATES = " + ".join(f"{1 << i} * {_dates_with(i)}" for i in range(5))
SQUARES = " + ".join(f"{(1 if i == j else 2) << i + j} * {_dates_with(i, j)}" for i in range(5) for j in range(i, 5))


def moments(months: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """The moments that fix each product's scaler and models, as `training.feature_moments` gives them.

    Every day of a product is in one row of `months` only (see `merged`). Numerators of variances and covariances are exact, so a
    feature that never changes has deviation 0.
    """
    rows = months.selectExpr(
        *keys, *TARGETS, *(f"{t}_by_day" for t in TARGETS), "cast(bit_count(days) as bigint) n",
        f"cast(year(month) - {FIRST_YEAR} as bigint) y", "cast(month(month) as bigint) m",
        f"cast({DATES} as bigint) d", f"cast({SQUARES} as bigint) dd",
    )
    sums = {"n": "n", "x0": "y * n", "x1": "m * n", "x2": "d"}
    sums |= {"x00": "y * y * n", "x01": "y * m * n", "x02": "y * d", "x11": "m * m * n", "x12": "m * d", "x22": "dd"}
    for t in TARGETS:
        sums |= {f"y_{t}": t, f"y_{t}_0": f"y * {t}", f"y_{t}_1": f"m * {t}", f"y_{t}_2": f"{t}_by_day"}
    summed = rows.groupBy(*keys).agg(*(F.expr(f"sum({value})").alias(name) for name, value in sums.items()))

    # Over all products of a category, products of two sums outgrow a bigint.
    wide = lambda c: c if "sale" in c else f"cast({c} as decimal(20, 0))"
    spread = lambda a, b, both: f"cast({wide('n')} * {wide(both)} - {wide(a)} * {wide(b)} as double)"
    out = [f"cast(x{j} as double) / n + {FIRST_YEAR if j == 0 else 0} mean_{c}" for j, c in enumerate(FEATURES)]
    out += [
        f"if(n > 1, sqrt({spread(f'x{j}', f'x{j}', f'x{j}{j}')} / n / (n - 1)), 0.0D) std_{c}" for j, c in enumerate(FEATURES)
    ]
    out += [f"{spread(f'x{j}', f'x{k}', f'x{j}{k}')} / n / n c_{j}{k}" for j, k in PAIRS]
    out += [f"{spread(f'x{j}', f'y_{t}', f'y_{t}_{j}')} / n / n cy_{t}_{j}" for t in TARGETS for j in range(3)]
    out += [f"cast(y_{t} as double) / n mean_{t}" for t in TARGETS]
    return scaled_moments(summed.selectExpr(*keys, "n", *out), keys)
