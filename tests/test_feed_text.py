"""Reading raw CSV drop files into numbered feed lines."""

from __future__ import annotations

import os

import datetime as dt

from salescast.plans import runs
from salescast.sources.feed import read_feed_text, scan_feed
from salescast.stores import tables as st


def test_files_become_numbered_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    # made-up store drops: one with a header and CRLF line ends, one without a final line break
    with open(os.path.join(folder, "feed-1.csv"), "w", newline="") as f:
        f.write("sku,date,amount\r\naaa,2014-01-02,1.5\r\n,2014-01-02,1\r\n")
    with open(os.path.join(folder, "feed-2.csv"), "w") as f:
        f.write("bbb,2014-1-3,-2\n\nccc,2014-01-04,3,extra")
    rows = read_feed_text(spark, folder)
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["raw"]) for r in rows.collect())
    assert got == [
        ("feed-1.csv", 1, "sku,date,amount"),
        ("feed-1.csv", 2, "aaa,2014-01-02,1.5"),
        ("feed-1.csv", 3, ",2014-01-02,1"),
        ("feed-2.csv", 1, "bbb,2014-1-3,-2"),
        ("feed-2.csv", 2, ""),
        ("feed-2.csv", 3, "ccc,2014-01-04,3,extra"),
    ]
    assert rows.where("arrived_at IS NULL").count() == 0
    fields = {r["raw"]: r["n_fields"] for r in scan_feed(rows).collect()}
    assert fields["ccc,2014-01-04,3,extra"] == 4
    assert fields[""] == 1


def test_line_numbers_hold_across_splits_and_last_empty_lines_stay(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.csv")
    lines = [f"p{i % 7},2014-01-{1 + i % 28:02d},{i}" for i in range(20_000)] + ["", ""]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_feed_text(spark, path)
        assert rows.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["raw"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == dict(enumerate(lines, 1))


def test_subfolders_and_all_line_ends_are_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(os.path.join(folder, "year=2014", "05"))
    with open(os.path.join(folder, "year=2014", "05", "feed.csv"), "w", newline="") as f:
        f.write("a\rb\r\nc\n\nd\n\n")
    got = read_feed_text(spark, folder).orderBy("line_no").collect()
    assert [(r["line_no"], r["raw"]) for r in got] == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d"), (6, "")]


def test_csv_folder_to_stored_forecasts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    # made-up sales of one product that grow by the day of the month, and one bad line
    with open(os.path.join(folder, "feed.csv"), "w") as f:
        f.write("".join(f"aaa,2014-01-{d:02d},{d * 10}\n" for d in range(1, 29)) + "aaa,never,1\n")
    store = runs.open_store(spark, f"{scratch_dir}/store")
    catalog = spark.createDataFrame([("aaa",), ("bbb",)], "sku string")
    horizon = (dt.date(2014, 2, 1), dt.date(2014, 2, 11))
    run = runs.forecast_folder(store, folder, catalog, horizon=horizon)
    sales = [r["sale"] for r in run.forecasts.orderBy("fc_date").collect()]
    assert len(sales) == 10 and sales == sorted(sales) and sales[0] < 0
    assert {r["sku"]: r["status"] for r in run.status.collect()} == {"aaa": "ok", "bbb": "no_history"}
    assert st.current_forecasts(store).count() == 10
