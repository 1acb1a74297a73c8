"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import duck_rows
from salescast.plans import history

COMPLETE = """(SELECT DISTINCT ON (txn_id) * FROM txn_records
               WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL)"""


@pytest.fixture(params=["small", "odd"])
def root(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_active_skus_within_five_percent(spark, root):
    got = {r["sold_on"]: r["active_skus"] for r in history.approx_active_skus(spark, root).collect()}
    _, exact = duck_rows(root, """SELECT sold_on, count(DISTINCT sku) FROM txn_records
                                  WHERE sku IS NOT NULL AND sold_on IS NOT NULL GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_revenue_quantiles_within_rank_error(spark, root):
    got = {r["sku"]: r for r in history.approx_revenue_quantiles(spark, root).collect()}
    _, daily = duck_rows(root, f"SELECT sku, sum(amount)::DOUBLE FROM {COMPLETE} GROUP BY sku, sold_on")
    per_sku: dict[str, list[float]] = {}
    for sku, sale in daily:
        per_sku.setdefault(sku, []).append(sale)
    assert set(got) == set(per_sku)
    for sku, sales in per_sku.items():
        sales.sort()
        n = len(sales)
        row = got[sku]
        assert row["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            allowed = sales[max(0, rank - 1 - slack): rank + slack]
            assert any(abs(row[col] - v) <= 1e-9 * max(1.0, abs(v)) for v in allowed), (sku, col)


def test_heavy_skus_hold_every_hot_key(spark, root):
    got = {r["sku"]: r["share"] for r in history.approx_heavy_skus(spark, root).collect()}
    _, counts = duck_rows(root, """SELECT sku, count(*) FROM (SELECT DISTINCT ON (txn_id) * FROM txn_records
                                   WHERE sku IS NOT NULL) GROUP BY sku""")
    total = sum(c for _, c in counts)
    for sku, c in counts:
        share = c / total
        if share >= 0.01:
            assert sku in got
        if share < 0.009:
            assert sku not in got
        if sku in got:
            assert abs(got[sku] - share) <= 0.001
