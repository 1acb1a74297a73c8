"""The streaming jobs on made-up arrivals, with restarts, against the batch versions of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest
from compare import diff_rows
from salescast.operators.series import daily_rollup
from salescast.sources.tables import schema_of
from salescast.sources.txn import txn_daily
from salescast.streaming.txn import TxnStreamSinks, read_txn_stream, start_txn_stream

T0 = dt.datetime(2014, 3, 1, 8, 0)


def _at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up feed deliveries in three arrival slices. Slice 2 re-delivers f1
# (new line_ids, later arrival), repeats a line exactly and brings a line
# for a day months back; slice 3 repeats f2 again and adds bad lines.
SLICES = [
    [
        (1, "in/f1.csv", 1, "aaa,2014-02-27,10.5", _at(0)),
        (2, "in/f1.csv", 2, "bbb,2014-2-28,-3", _at(0)),
        (3, "in/f1.csv", 3, "aaa,2014-02-28,1.0000", _at(0)),
        (4, "in/f1.csv", 4, "sku,date,amount", _at(0)),
        (5, "in/f2.csv", 1, "aaa,2014-02-28,2", _at(1)),
        (5, "in/f2.csv", 1, "aaa,2014-02-28,2", _at(1)),
    ],
    [
        (11, "in/f1.csv", 1, "aaa,2014-02-27,10.5", _at(30)),
        (12, "in/f1.csv", 2, "bbb,2014-2-28,-3", _at(30)),
        (6, "in/f3.csv", 1, "ccc,2013-11-02,7.25", _at(31)),
        (7, "in/f3.csv", 2, ",2014-01-01,1", _at(31)),
        (8, "in/f3.csv", 3, "ccc,2014-02-30,1", _at(31)),
    ],
    [
        (13, "in/f2.csv", 1, "aaa,2014-02-28,2", _at(60)),
        (9, "in/f4.csv", 1, "ddd,2014-03-01,NaN", _at(61)),
        (10, "in/f4.csv", 2, "", _at(61)),
        (14, "in/f4.csv", 3, "aaa,2014-02-27,0.5", _at(61)),
    ],
]


def test_txn_stream_counts_each_transaction_once(spark, scratch_dir):
    schema = schema_of("txn_records")
    d = dt.date(2014, 5, 1)
    # made-up export rows: copies across slices, nulls, and a late row
    slices = [
        [(1, "aaa", d, D(5), _at(0)), (2, "aaa", d, D(-1), _at(0)), (2, "aaa", d, D(-1), _at(0)),
         (3, None, d, D(4), _at(0)), (4, "AAA ", d, D(2), _at(1))],
        [(2, "aaa", d, D(-1), _at(0)), (5, "bbb", None, D(1), _at(50)), (6, "aaa", d, D(10), _at(900))],
    ]
    sinks = TxnStreamSinks(f"{scratch_dir}/out")
    for rows in slices:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/landing")
        start_txn_stream(
            read_txn_stream(spark, f"{scratch_dir}/landing"), sinks, f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    got = {(r["sku"], r["sold_on"]): (r["volume"], float(r["sale"])) for r in sinks.daily(spark).collect()}
    assert got == {("aaa", d): (3, 14.0), ("AAA ", d): (1, 2.0)}
    allrows = spark.createDataFrame([r for s in slices for r in s], schema)
    assert not diff_rows(sinks.daily(spark).collect(), txn_daily(allrows).collect())
