"""A small sales history worked out by hand, from raw lines to forecasts.

The sales are made up. Product A varies in all calendar features, B only in the day, C sold once, D never did, and Z is
not in the catalog. Expected weights come from running the recurrence of the gradient descent separately.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.config import TrainParams
from salescast.functions.calendar import day_range
from salescast.functions.numeric import truncate_to_long
from salescast.operators import scoring, training
from salescast.plans import feed, history, runs, upkeep
from salescast.sources.tables import SCHEMAS
from salescast.stores import tables as st

SALES = """A,2013-01-05,10.00 A,2013-01-05,5.50 A,2013-06-20,20.00 A,2014-02-10,12.25 A,2014-02-10,12.25 A,2014-02-10,6.00
A,2014-11-15,10.00 A,2014-11-15,10.00 A,2014-11-15,15.00 A,2014-11-15,7.75 B,2014-03-01,100.00 B,2014-03-02,100.00
B,2014-03-02,100.00 B,2014-03-03,100.00 B,2014-03-03,100.00 B,2014-03-03,100.00 C,2014-07-04,9.50 Z,2014-07-04,1.00""".split()
DAILY = {
    ("A", dt.date(2013, 1, 5)): (2, 15.5), ("A", dt.date(2013, 6, 20)): (1, 20), ("A", dt.date(2014, 2, 10)): (3, 30.5),
    ("A", dt.date(2014, 11, 15)): (4, 42.75), ("B", dt.date(2014, 3, 1)): (1, 100), ("B", dt.date(2014, 3, 2)): (2, 200),
    ("B", dt.date(2014, 3, 3)): (3, 300), ("C", dt.date(2014, 7, 4)): (1, 9.5), ("Z", dt.date(2014, 7, 4)): (1, 1),
}
WEIGHTS = {
    ("A", "volume"): (0.841274, 0.808129, -0.803484), ("A", "sale"): (8.331452, 6.589884, -1.158867),
    ("B", "volume"): (0, 0, 0.992556), ("B", "sale"): (0, 0, 99.255583), ("C", "volume"): (0, 0, 0), ("C", "sale"): (0, 0, 0),
}
near = lambda value: pytest.approx(value, abs=1e-6)
AT = dt.datetime(2014, 12, 31, 12)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """The history as feed lines, export and catalog, with models saved from it and an older save of A and B."""
    folder = str(tmp_path_factory.mktemp("worked"))
    write = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    parts = [line.split(",") for line in SALES]
    write([(i, "feed-1.csv", i, line, AT) for i, line in enumerate([*SALES, "A,2014-13-45,1.00"])], "feed_lines")
    txn = [(i, sku, dt.date.fromisoformat(day), Decimal(amount), AT) for i, (sku, day, amount) in enumerate(parts)]
    write([*txn, txn[0], (90, None, AT.date(), Decimal(1), AT), (91, "A", None, Decimal(1), AT), (92, "A", AT.date(), None, AT)], "txn_records")
    write([(sku, None, None, AT.date(), None) for sku in "ABCD"], "products")
    params = (100, 1.0, "l2", 0.01)
    scalers = {"A": ([2013.5, 5.0, 12.5], [0.57735027, 4.54606057, 6.45497224]), "B": ([2014.0, 3.0, 2.0], [0.0, 0.0, 1.0])}
    models = [
        (10 * age + i, sku, target, [float(w) + age for w in WEIGHTS[sku, target]], None, params, AT - dt.timedelta(age))
        for age in (1, 0) for i, (sku, target) in enumerate([("A", "volume"), ("A", "sale"), ("B", "volume")])
    ]
    write(models, "saved_models")
    write([(i, sku, 4, *scalers[sku], AT) for i, sku in enumerate(scalers)], "saved_scalers")
    return folder


def rows(df, *keys):
    """Rows by their key columns; a value alone if one column is left."""
    out = {}
    for r in df.collect():
        values = tuple(v for c, v in r.asDict().items() if c not in keys)
        key = tuple(r[k] for k in keys)
        assert key not in out
        out[key if len(key) > 1 else key[0]] = values
    return out


def test_catalog_and_daily_series(spark, root):
    assert {r.sku for r in history.sku_catalog(spark, root).collect()} == set("ABCD")
    assert rows(history.txn_daily_rollup(spark, root), "sku", "sold_on") == DAILY
    assert rows(feed.daily_volume(spark, root), "sku", "sale_date") == {key: (volume,) for key, (volume, _) in DAILY.items()}
    assert rows(feed.daily_sale(spark, root), "sku", "sale_date") == {key: (sale,) for key, (_, sale) in DAILY.items()}
    parts = {(sku, d.year, d.month, d.day): values for (sku, d), values in DAILY.items()}
    assert rows(history.volume_series(spark, root), "sku", "year", "month", "day") == {k: (v,) for k, (v, _) in parts.items()}
    assert rows(history.sale_series(spark, root), "sku", "year", "month", "day") == {k: (s,) for k, (_, s) in parts.items()}
    assert rows(history.filter_sku(spark, root, "B"), "sku", "sold_on") == {k: v for k, v in DAILY.items() if k[0] == "B"}
    assert rows(history.catalog_semi_join(spark, root), "sku", "sold_on") == {k: v for k, v in DAILY.items() if k[0] != "Z"}


def test_labeled_points(spark, root):
    found = rows(history.labeled_points(spark, root), "sku", "target", "sold_on")
    assert len(found) == 2 * len(DAILY)
    assert found["A", "volume", dt.date(2014, 2, 10)] == (3.0, [2014.0, 2.0, 10.0])
    assert found["A", "sale", dt.date(2014, 2, 10)] == (30.5, [2014.0, 2.0, 10.0])


def test_scaler_and_standardised_days(spark, root):
    scalers = rows(history.scaler_fit(spark, root), "sku")
    assert scalers["A"] == (4, 2013.5, 5, 12.5, near(0.577350), near(4.546061), near(6.454972))
    assert scalers["B"] == (3, 2014, 3, 2, 0, 0, 1) and scalers["C"] == (1, 2014, 7, 4, 0, 0, 0)
    days = rows(history.scaler_transform(spark, root), "sku", "sold_on")
    assert days["B", dt.date(2014, 3, 1)] == (0, 0, -1, 1, 100) and days["C", dt.date(2014, 7, 4)] == (0, 0, 0, 1, 9.5)
    assert days["A", dt.date(2013, 1, 5)][:3] == (near(-0.866025), near(-0.879883), near(-1.161895))


def test_weights_errors_and_status(spark, root):
    models = history.train_volume_model(spark, root).union(history.train_sale_model(spark, root)).where("sku <> 'Z'")
    assert {k: v[1:] for k, v in rows(models, "sku", "target").items()} == {k: tuple(map(near, w)) for k, w in WEIGHTS.items()}
    errors = {("A", "volume"): 6.250145, ("A", "sale"): 739.164112, ("B", "volume"): 4.000037, ("B", "sale"): 40000.369438, ("C", "volume"): 1, ("C", "sale"): 90.25}
    found = rows(history.model_mse(spark, root).where("sku <> 'Z'"), "sku", "target")
    assert {k: v[1] for k, v in found.items()} == {k: near(e) for k, e in errors.items()}
    assert rows(history.training_status(spark, root), "sku") == {"A": (4, "ok"), "B": (3, "ok"), "C": (1, "ok"), "D": (0, "no_history")}
    wild = training.train_wide(training.feature_moments(history.daily(spark, root)), TrainParams(step_size=1e5))
    status = rows(history.training_status_of(history.catalog(spark, root), wild), "sku")
    assert {sku: s for sku, (_, s) in status.items()} == {"A": "diverged", "B": "diverged", "C": "ok", "D": "no_history"}


@pytest.mark.parametrize("steps,weights", [(1, (1.732051, 0.879883, -0.387298)), (2, (0.751860, 0.142610, -0.883694))])
def test_first_steps_of_the_descent(spark, root, steps, weights):
    models = training.train_models(history.daily(spark, root), TrainParams(iterations=steps))
    assert tuple(models.where("sku = 'A' and target = 'volume'").first()["weights"]) == tuple(map(near, weights))


def test_forecasts(spark, root):
    future = history.predict_future(spark, root)
    assert rows(future.groupBy("sku").agg(F.count("*"), F.min("fc_date"), F.max("fc_date")), "sku") == {
        sku: (364, dt.date(2015, 1, 1), dt.date(2015, 12, 30)) for sku in "ABC"
    }
    found = rows(future.where("fc_date < '2015-01-04'"), "sku", "fc_date")
    first = [dt.date(2015, 1, d) for d in (1, 2, 3)]
    assert [found["A", d] for d in first] == [
        (2, 17, near(2.906100), near(17.912028)), (2, 17, near(2.781625), near(17.732497)), (2, 17, near(2.657149), near(17.552966))
    ]
    assert [found["B", d][:2] for d in first] == [(0, -99), (0, 0), (0, 99)]
    level = rows(history.forecast_with_intercept(spark, root).where("fc_date < '2015-01-04'"), "sku", "fc_date")
    assert [level["A", d][:2] for d in first] == [(5, 45), (5, 44), (5, 44)] and level["C", first[0]] == (1, 9, 1, 9.5)


def test_horizon_and_truncation(spark, root):
    grid = rows(scoring.forecast_grid(history.sku_catalog(spark, root), "2016-02-28", "2016-03-01"), "sku", "fc_date")
    assert set(grid) == {(sku, d) for sku in "ABCD" for d in (dt.date(2016, 2, 28), dt.date(2016, 2, 29))}
    days = lambda a, b: spark.range(1).select(day_range(F.lit(dt.date.fromisoformat(a)), F.lit(dt.date.fromisoformat(b)))).first()[0]
    assert len(days("2015-01-01", "2015-12-31")) == 364 and days("2015-01-02", "2015-01-02") == days("2015-01-03", "2015-01-02") == []
    values = spark.createDataFrame([(i, v) for i, v in enumerate([1.9, -1.9, -0.5, float("nan"), 1e30])], "i int, v double")
    assert [r[0] for r in values.orderBy("i").select(truncate_to_long(F.col("v"))).collect()] == [1, -1, 0, None, None]


def test_nightly_refresh_of_an_empty_store(spark, root, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store")
    assert upkeep.restore_models(store) is None
    txn, catalog = history.read_table(spark, root, "txn_records"), history.catalog(spark, root)
    horizon = (dt.date(2015, 1, 1), dt.date(2015, 1, 4))
    upkeep.refresh_changed(store, txn, catalog, horizon=horizon)
    before = sorted(map(tuple, st.current_forecasts(store).collect()))
    assert len(before) == 9
    # Nothing new was recorded since, so a second run trains and writes nothing.
    again = upkeep.refresh_changed(store, txn, catalog, horizon=horizon)
    assert again.fits.isEmpty() and sorted(map(tuple, st.current_forecasts(store).collect())) == before
    assert {r.runs_back for r in upkeep.restore_models(store).collect()} == {0}
    saved = store.append_table("saved_models").count()
    upkeep.restore_models(store)
    assert store.append_table("saved_models").count() == saved
