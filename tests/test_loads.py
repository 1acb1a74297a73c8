"""Training load by load against training on the whole history at once."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import brute
import numpy as np
import pytest

from salescast.operators import sale_months, series, training
from salescast.plans.loads import add_load
from salescast.plans.runs import open_store

SCHEMA = "sku string, day date, amount decimal(18,4)"


def _sales(seed, n, first=dt.date(2013, 11, 20), days=150):
    """Made-up sales of three products, several on some days; one product sells in a single month."""
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), first + dt.timedelta(rng.randrange(days)), Decimal(rng.randint(-300, 9000)) / 100) for _ in range(n)]
    return rows + [("c", dt.date(2014, 2, d), Decimal(d)) for d in range(1, 5)]


def test_month_sums_give_the_moments_of_daily_rows(spark):
    sales = spark.createDataFrame(_sales(1, 300) + [("one", dt.date(2014, 5, 31), Decimal(3))], SCHEMA).repartition(4)
    expected = {r.sku: r for r in training.feature_moments(series.daily_rollup(sales)).collect()}
    found = sale_months.moments(sale_months.sale_months(sales)).collect()
    assert len(found) == len(expected) == 4
    for row in found:
        for name, value in row.asDict().items() - {("sku", row.sku)}:
            assert value == pytest.approx(expected[row.sku][name], rel=1e-9, abs=1e-9), name


def test_loads_equal_one_training_on_everything(spark, scratch_dir):
    store = open_store(spark, f"{scratch_dir}/store")
    # The second load brings late sales for days that the first one had, and a new day for product a only.
    first, late = _sales(2, 200), [("a", d, a) for _, d, a in _sales(3, 20)] + [("a", dt.date(2014, 6, 1), Decimal("7.5"))]
    add_load(store, "1", spark.createDataFrame(first, SCHEMA))
    fits = {r.sku: r for r in add_load(store, "2", spark.createDataFrame(late, SCHEMA)).collect()}
    assert set(fits) == {"a"}
    both = spark.createDataFrame(first + late, SCHEMA).repartition(3)
    whole = training.train_wide(sale_months.moments(sale_months.sale_months(both))).where("sku = 'a'").first()
    # Exact sums: not even the last digit depends on the order of loads.
    assert whole.asDict() == {k: v for k, v in fits["a"].asDict().items() if k != "load"}
    days: dict[dt.date, list[Decimal]] = {}
    for sku, day, amount in first + late:
        if sku == "a":
            days.setdefault(day, []).append(amount)
    for target, label in (("volume", len), ("sale", sum)):
        _, _, weights = brute.fit(sorted(days), [float(label(days[d])) for d in sorted(days)])
        np.testing.assert_allclose(whole[f"{target}_weights"], weights, rtol=1e-7, atol=1e-9)
