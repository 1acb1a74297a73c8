"""Line validation on hand-made lines, including the odd shapes the feed carries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salescast.functions.parsing import parsed_line
from salescast.sources.feed import parse_lines

# Made-up feed lines covering each rule; (raw, sku, sale_date, amount, reason).
LINES = [
    ("a1b2c3d4e5f6,2014-01-05,12.5", "a1b2c3d4e5f6", dt.date(2014, 1, 5), Decimal("12.5"), None),
    ("a1b2c3d4e5f6,2014-1-5,12", "a1b2c3d4e5f6", dt.date(2014, 1, 5), Decimal("12"), None),
    ("a1b2c3d4e5f6,2014-01-05, -3.1250 ", "a1b2c3d4e5f6", dt.date(2014, 1, 5), Decimal("-3.125"), None),
    ("a1b2c3d4e5f6,2014-01-05,+7,extra,fields", "a1b2c3d4e5f6", dt.date(2014, 1, 5), Decimal("7"), None),
    ('"A1B2C3D4E5F6",2014-01-05,1', '"A1B2C3D4E5F6"', dt.date(2014, 1, 5), Decimal("1"), None),
    (" a1 ,2014-01-05,1", " a1 ", dt.date(2014, 1, 5), Decimal("1"), None),
    ("", None, None, None, "too_few_fields"),
    ("   ", None, None, None, "too_few_fields"),
    ("a1b2c3d4e5f6", None, None, None, "too_few_fields"),
    ("a1b2c3d4e5f6,2014-01-05", None, None, None, "too_few_fields"),
    (",2014-01-05,1", None, None, None, "empty_sku"),
    (",,", None, None, None, "empty_sku"),
    ("sku,2014-02-30,1", None, None, None, "bad_date"),
    ("sku,2014-13-01,1", None, None, None, "bad_date"),
    ("sku,14-01-05,1", None, None, None, "bad_date"),
    ("sku,2014–01–05,1", None, None, None, "bad_date"),
    ("sku,2014-01-05 10:00:00,1", None, None, None, "bad_date"),
    ("sku,2014-001-05,1", None, None, None, "bad_date"),
    ("sku,2014-01-05,", None, None, None, "bad_amount"),
    ("sku,2014-01-05,abc", None, None, None, "bad_amount"),
    ("sku,2014-01-05,NaN", None, None, None, "bad_amount"),
    ("sku,2014-01-05,Infinity", None, None, None, "bad_amount"),
    ("sku,2014-01-05,1.23456", None, None, None, "bad_amount"),
    ("sku,2014-01-05,1 000", None, None, None, "bad_amount"),
    ("sku,2014-01-05,1.", None, None, None, "bad_amount"),
    ("sku,2014-01-05,.5", None, None, None, "bad_amount"),
    ("sku,2014-01-05,\u00a07.5\u2003", "sku", dt.date(2014, 1, 5), Decimal("7.5"), None),
    ("sku,0000-01-01,1", None, None, None, "bad_date"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(r[0],) for r in LINES], "raw string")
    return {row["raw"]: row["p"] for row in df.select("raw", parsed_line("raw").alias("p")).collect()}


@pytest.mark.parametrize("raw,sku,day,amount,reason", LINES, ids=[repr(r[0]) for r in LINES])
def test_line(parsed, raw, sku, day, amount, reason):
    p = parsed[raw]
    assert p["reject_reason"] == reason
    assert p["sku"] == sku
    assert p["sale_date"] == day
    assert (p["amount"] is None and amount is None) or p["amount"] == amount


def test_lines_are_split_and_read_once(spark):
    lines = spark.createDataFrame([("a,2014-1-5,1.5",)], "raw string")
    plan = parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert plan.count("as date)") == 1


def test_line_breaks_count_as_space_around_amounts_only(spark):
    lines = spark.createDataFrame([("a,2014-1-5,1.5\n",), ("a,2014-1-5\n,1.5",)], "raw string")
    rows = {r["raw"]: (r["amount"], r["reject_reason"]) for r in parse_lines(lines).collect()}
    assert rows == {"a,2014-1-5,1.5\n": (Decimal("1.5"), None), "a,2014-1-5\n,1.5": (None, "bad_date")}
