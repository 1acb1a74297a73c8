"""No task holds more of a table than its share, and products are trained in batches."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.config import TrainParams
from salescast.operators import training
from salescast.plans import planning, runs, upkeep
from salescast.sources import feed, parts, txn
from salescast.sources.tables import SCHEMAS
from salescast.stores import tables as st


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


@pytest.fixture()
def sales(spark):
    """Made-up sales, nine in ten of them of one product."""
    sku = F.when(F.col("id") % 10 == 0, F.concat(F.lit("s"), F.col("id") % 7)).otherwise("hot")
    day = F.date_add(F.lit(dt.date(2014, 1, 1)), (F.col("id") % 300).cast("int"))
    return spark.range(2000).select(
        F.col("id").alias("txn_id"), sku.alias("sku"), day.alias("sold_on"), F.lit(2).cast("decimal(18,4)").alias("amount"),
        F.lit(dt.datetime(2015, 1, 1)).cast("timestamp_ntz").alias("recorded_at"),
    )


def test_number_of_parts_follows_the_rows(spark, monkeypatch):
    monkeypatch.setattr(parts, "MOST_ROWS", 100)
    assert parts.parts(spark.range(1001)) == 11
    assert parts.parts(spark.range(0)) == 1


def test_rows_are_dealt_by_number_before_grouping(spark, sales, scratch_dir):
    lines = spark.createDataFrame([], SCHEMAS["feed_lines"])
    store = runs.open_store(spark, scratch_dir)
    v = store.next_version()
    store.write(v, "forecast_store", spark.createDataFrame([("a", dt.date(2015, 1, 1), 1, 2, dt.datetime(2015, 1, 1))], SCHEMAS["forecast_store"]))
    store.commit(v)
    for df in (txn.dedup_txn(sales), txn.txn_daily(sales), feed.delivered_lines(lines), st.current_forecasts(store)):
        below = _plan(df).rsplit("REPARTITION_BY_NUM", 1)
        assert len(below) == 2 and "Aggregate" not in below[1]


def test_a_hot_products_sales_are_summed_before_the_catalog_join(spark, sales, no_broadcast, scratch_dir, monkeypatch):
    catalog = sales.select("sku").distinct()
    seen = []
    monkeypatch.setattr(upkeep, "training_run", lambda store, daily, **_: seen.append(daily))
    upkeep.refresh_changed(runs.open_store(spark, scratch_dir), sales, catalog)
    assert "count(1)" in _plan(seen[0]).split("LeftSemi", 1)[1].split("SortMergeJoin", 1)[0]
    demand = planning.monthly_demand(txn.txn_transactions(sales), catalog)
    assert "count(1)" in _plan(demand).split("LeftSemi", 1)[1]


@pytest.mark.parametrize("reg_type", ["none", "l1", "l2"])
def test_products_are_trained_in_batches(spark, reg_type):
    params = TrainParams(iterations=30, step_size=0.3, reg_type=reg_type, reg_param=0.2)
    a, b = np.array([[1.0, 0.2, 0.1], [0.2, 0.9, 0.0], [0.1, 0.0, 0.8]]), np.array([3.0, -2.0, 0.01])
    w = np.zeros(3)
    for t in range(1, 31):
        eta = 0.3 / t**0.5
        new = w - eta * 2 * (a @ w - b)
        if reg_type == "l1":
            new = np.sign(new) * np.maximum(0, abs(new) - eta * 0.2)
        w = new - w * eta * 0.2 if reg_type == "l2" else new
    values = {f"a_{j}{k}": float(a[j, k]) for j, k in training.PAIRS} | {f"b_sale_{j}": float(b[j]) for j in range(3)}
    rows = [tuple(values.values()), (None, *list(values.values())[1:]), (float("inf"), *list(values.values())[1:])]
    fitted = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in values)).select(training.descent("sale", params).alias("w"))
    assert "ArrowEvalPython" in _plan(fitted)
    good, missing, diverged = (r["w"] for r in fitted.collect())
    assert list(good) == pytest.approx(list(w), abs=1e-12)
    assert list(missing) == [None] * 3 and np.isnan(diverged[0])
