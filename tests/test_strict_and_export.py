"""The strict feed load and the generic forecast export."""

from __future__ import annotations

import datetime as dt

import pytest

from salescast.sources.feed import RejectedLinesError, strict_feed_transactions
from salescast.sources.tables import schema_of
from salescast.stores.export import export_forecasts

T = dt.datetime(2014, 1, 3)


def test_strict_load_raises_on_a_header(spark):
    # made-up lines: a header line and one valid sale
    feed = spark.createDataFrame(
        [(1, "f.csv", 1, "sku,date,amount", T), (2, "f.csv", 2, "aaa,2014-01-02,1", T)],
        schema_of("feed_lines"),
    )
    with pytest.raises(RejectedLinesError, match="bad_date: 1"):
        strict_feed_transactions(feed)
    assert strict_feed_transactions(feed.where("line_no = 2")).count() == 1


def test_export_writes_forecast_columns(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("aaa", dt.date(2015, 1, 1), 3, -2, T)],
        "sku string, fc_date date, volume bigint, sale bigint, written_at timestamp_ntz",
    )
    export_forecasts(rows, "json", path=f"{scratch_dir}/out")
    back = spark.read.schema("sku string, fc_date date, volume bigint, sale bigint").json(f"{scratch_dir}/out")
    assert [tuple(r) for r in back.collect()] == [("aaa", dt.date(2015, 1, 1), 3, -2)]
