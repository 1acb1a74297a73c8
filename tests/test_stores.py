"""Versioned store commits and the store-writing runs: atomic publish, repeatable upserts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescast.operators.quality import forecast_versions, latest_status
from salescast.plans import corrections, runs
from salescast.sources.tables import read_table
from salescast.stores import tables as st
from salescast.stores.versioned import VersionedStore


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    v1 = store.next_version()
    store.write(v1, "things", rows)
    assert store.append_table("things") is None
    store.commit(v1)
    assert store.append_table("things").count() == 2
    v2 = store.next_version()
    assert v2 > v1
    store.write(v2, "things", rows.limit(1))
    # a run that stops before its commit leaves the table as it was
    assert store.append_table("things").count() == 2
    v3 = store.next_version()
    assert v3 > v2
    store.write(v3, "things", rows)
    store.commit(v3)
    assert store.append_table("things").count() == 4
    assert store.snapshot_table("things").count() == 2


def test_feed_load_twice_adds_nothing(spark, small_dir, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store", small_dir)
    feed = read_table(spark, small_dir, "feed_lines")
    first = runs.load_feed(store, feed).count()
    again = runs.load_feed(store, feed).count()
    assert first == again > 0


def test_forecast_sink_repeats_to_the_same_values(spark, small_dir, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store", small_dir)
    old = read_table(spark, small_dir, "forecast_store")
    first = runs.sink_forecasts(store)
    values = sorted((r["sku"], r["fc_date"], r["volume"], r["sale"]) for r in first.collect())
    again = runs.sink_forecasts(store)
    assert sorted((r["sku"], r["fc_date"], r["volume"], r["sale"]) for r in again.collect()) == values
    # rows of other products and days are carried over unchanged
    fresh_keys = {(r["sku"], r["fc_date"]) for r in first.join(old, ["sku", "fc_date", "written_at"], "left_anti").collect()}
    untouched = old.collect()
    kept = {(r["sku"], r["fc_date"]): r for r in first.collect()}
    for r in untouched:
        if (r["sku"], r["fc_date"]) not in fresh_keys:
            assert kept[(r["sku"], r["fc_date"])] == r


def test_committed_tables_are_found_without_a_success_file(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    version = store.next_version()
    store.write(version, "things", spark.range(3).toDF("id"))
    store.write(version, "work", spark.range(3).toDF("id"))
    os.remove(f"{scratch_dir}/store/v={version}/things/_SUCCESS")
    store.commit(version)
    store.discard(version, "work")
    assert store.append_table("things").count() == 3
    assert store.append_table("work") is None


def test_saved_intercept_gives_the_forecasts_of_the_run(spark, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store")
    days = [("a", dt.date(2014, 3, d), 2, 100.0 * d) for d in range(1, 4)]
    daily = spark.createDataFrame(days, "sku string, day date, volume bigint, sale double")
    horizon = (dt.date(2014, 3, 1), dt.date(2014, 3, 4))
    run = runs.training_run(store, daily, horizon=horizon, fit_intercept=True)
    expected = sorted((r["fc_date"], r["volume"], r["sale"]) for r in run.forecasts.collect())
    assert expected[1][2] == 200
    again = runs.sink_forecasts(store, horizon)
    assert sorted((r["fc_date"], r["volume"], r["sale"]) for r in again.collect()) == expected


def test_a_run_writes_only_its_own_forecasts(spark, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store")
    rows = [(sku, dt.date(2014, 3, d), d, 10.0 * d) for sku in ("a", "b") for d in range(1, 6)]
    daily = spark.createDataFrame(rows, "sku string, day date, volume bigint, sale double")
    horizon = (dt.date(2014, 4, 1), dt.date(2014, 4, 11))
    runs.training_run(store, daily, horizon=horizon)
    before = {tuple(r) for r in st.current_forecasts(store).collect()}
    run = runs.training_run(store, daily.where("sku = 'a' and volume > 2"), horizon=horizon)
    written = spark.read.parquet(store.table_path(run.version, "forecast_store"))
    assert {r.sku for r in written.collect()} == {"a"}
    after = {tuple(r) for r in st.current_forecasts(store).collect()}
    assert len(before) == len(after) == 20
    assert {r for r in after if r[0] == "b"} == {r for r in before if r[0] == "b"}
    assert all(r[4] == run.saved_at for r in after if r[0] == "a")
    store.compact("forecast_store", st.FORECAST_KEY, "written_at")
    assert {tuple(r) for r in st.current_forecasts(store).collect()} == after
    runs.training_run(store, daily.where("sku = 'b'"), horizon=horizon)
    last = st.current_forecasts(store)
    assert last.count() == 20 and {tuple(r) for r in last.where("sku = 'a'").collect()} == {r for r in after if r[0] == "a"}


def test_forecast_history_by_hand(spark, scratch_dir):
    at = [dt.datetime(2015, 1, d) for d in (1, 2, 3)]
    day = dt.date(2015, 2, 1)
    rows = [(3, "a", day, 9, 90, at[1]), (1, "a", day, 5, 50, at[0]), (2, "a", day, 7, 40, at[1]), (1, "a", day, 5, 50, at[0])]
    schema = "write_id bigint, sku string, fc_date date, volume bigint, sale bigint, written_at timestamp_ntz"
    store = runs.open_store(spark, f"{scratch_dir}/store")
    runs.record_forecast_writes(store, spark.createDataFrame(rows, schema))
    history = runs.record_forecast_writes(store, spark.createDataFrame([*rows, (4, "a", day, 9, 90, at[2])], schema))
    found = forecast_versions(history).orderBy("version").collect()
    assert [(r["write_id"], r["volume_change"], r["sale_change"], r["is_current"]) for r in found] == [
        (1, None, None, False), (2, 2, -10, False), (3, 2, 50, False), (4, 0, 0, True)
    ]


def test_a_failed_load_is_logged_and_can_be_repeated(spark, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store")
    at = dt.datetime(2014, 1, 3)
    lines = [(1, "f1", 1, "a,2014-01-01,2.5", at), (2, "f1", 2, "a,2014-01-02,x", at), (3, "f2", 1, "b,2014-01-02,1", at)]
    feed = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no bigint, raw string, arrived_at timestamp_ntz")
    # The made-up second line cannot be read at the first attempt.
    broken = feed.withColumn("raw", F.when(F.col("line_id") == 2, F.raise_error(F.lit("unreadable"))).otherwise(F.col("raw")))
    with pytest.raises(Exception, match="unreadable"):
        runs.resume_feed_load(store, broken).collect()
    status = lambda: {r.file_name: r.status for r in latest_status(store.append_table("ingest_log")).collect()}
    assert status() == {"f1": "failed", "f2": "failed"} and store.append_table("feed_transactions") is None
    added = runs.resume_feed_load(store, feed)
    assert {(r.file_name, r.line_no, r.sku) for r in added.collect()} == {("f1", 1, "a"), ("f2", 1, "b")}
    assert status() == {"f1": "committed", "f2": "committed"}
    assert runs.resume_feed_load(store, feed).count() == 0


def test_withdrawn_files_can_be_loaded_again(spark, scratch_dir):
    store = runs.open_store(spark, f"{scratch_dir}/store")
    at = dt.datetime(2014, 1, 3)
    row = lambda i, name, raw: (i, name, 1, raw, at)
    frame = lambda rows: spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, raw string, arrived_at timestamp_ntz")
    runs.resume_feed_load(store, frame([row(1, "f1", "a,2014-01-01,2.5")]))
    since = dt.datetime.now()
    wrong = [row(1, "f1", "a,2014-01-01,2.5"), row(2, "f2", "a,2014-01-01,900"), row(3, "f3", "nonsense")]
    runs.resume_feed_load(store, frame(wrong))
    changed = corrections.roll_back(store, since).collect()
    assert [tuple(r) for r in changed] == [("a", dt.date(2014, 1, 1), 2, 1, Decimal("902.5"), Decimal("2.5"))]
    assert [r.file_name for r in store.append_table("feed_transactions").collect()] == ["f1"]
    assert store.append_table("feed_quarantine").isEmpty()
    assert corrections.roll_back(store, since).isEmpty()
    runs.resume_feed_load(store, frame([*wrong[:1], row(4, "f2", "a,2014-01-01,9"), wrong[2]]))
    assert sorted(r.amount for r in store.append_table("feed_transactions").collect()) == [Decimal("2.5"), Decimal("9")]
