"""The distributed training, back-tests and penalty choice against numpy, product by product."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

import brute
from salescast.config import TrainParams
from salescast.operators import evaluation, training


def _daily_rows():
    """Made-up daily rows: a long series, a short one, one day only, and one month only."""
    rnd = random.Random(7)
    rows = []
    start = dt.date(2013, 1, 1)
    for i in range(0, 700, 3):
        d = start + dt.timedelta(days=i)
        rows.append(("long", d, rnd.randint(1, 40), Decimal(rnd.randint(-500, 90000)) / 100))
    for i in range(5):
        d = start + dt.timedelta(days=40 * i)
        rows.append(("short", d, rnd.randint(1, 3), Decimal("10.5") * (i + 1)))
    rows.append(("single", dt.date(2014, 5, 17), 2, Decimal("-4.0000")))
    for i in range(10):
        rows.append(("march", dt.date(2014, 3, 1 + 2 * i), i + 1, Decimal(i * 3)))
    return rows


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(
        _daily_rows(), "sku string, day date, volume bigint, sale decimal(28,4)"
    ).cache()


def _series():
    out = {}
    for sku, d, v, s in _daily_rows():
        out.setdefault(sku, []).append((d, float(v), float(s)))
    return out


@pytest.mark.parametrize("params", [
    TrainParams(),
    TrainParams(reg_type="l1"),
    TrainParams(reg_type="none"),
    TrainParams(iterations=200, step_size=0.5, reg_type="l2", reg_param=0.1),
])
def test_weights_match_numpy(daily, params):
    got = {(r["sku"], r["target"]): r for r in training.train_models(daily, params).collect()}
    for sku, rows in _series().items():
        days = [r[0] for r in rows]
        for j, target in enumerate(("volume", "sale")):
            mean, std, w = brute.fit(
                days, [r[1 + j] for r in rows], iterations=params.iterations,
                step=params.step_size, reg_type=params.reg_type, reg=params.reg_param,
            )
            row = got[(sku, target)]
            assert row["n"] == len(rows)
            np.testing.assert_allclose(row["weights"], w, rtol=1e-7, atol=1e-9)


def test_scalers_match_numpy(daily):
    got = {r["sku"]: r for r in training.fit_scalers(daily).collect()}
    for sku, rows in _series().items():
        mean, std = brute.scaler(brute.features([r[0] for r in rows]))
        np.testing.assert_allclose(got[sku]["mean"], mean, rtol=1e-12)
        np.testing.assert_allclose(got[sku]["std"], std, rtol=1e-9, atol=1e-12)


def test_rolling_holdout_matches_numpy(daily):
    cutoffs = [dt.date(2013, 7, 1), dt.date(2014, 1, 1), dt.date(2014, 7, 1)]
    got = {
        (r["cutoff"], r["sku"], r["target"]): r
        for r in evaluation.rolling_holdout(daily, cutoffs, TrainParams(), 90).collect()
    }
    expected = 0
    for cutoff in cutoffs:
        end = cutoff + dt.timedelta(days=90)
        for sku, rows in _series().items():
            train = [r for r in rows if r[0] < cutoff]
            test = [r for r in rows if cutoff <= r[0] < end]
            if not train or not test:
                assert (cutoff, sku, "volume") not in got
                continue
            for j, target in enumerate(("volume", "sale")):
                mse = brute.test_mse(
                    [r[0] for r in train], [r[1 + j] for r in train],
                    [r[0] for r in test], [r[1 + j] for r in test],
                )
                row = got[(cutoff, sku, target)]
                assert (row["n_train"], row["n_test"]) == (len(train), len(test))
                assert row["mse"] == pytest.approx(mse, rel=1e-7)
                expected += 1
    assert len(got) == expected


def test_penalty_selection_matches_numpy(daily):
    cutoff = dt.date(2014, 7, 1)
    candidates = [TrainParams(reg_type="l2"), TrainParams(reg_type="l1"), TrainParams(reg_type="none")]
    got = {(r["sku"], r["target"]): r for r in evaluation.select_penalty(daily, cutoff, candidates).collect()}
    for sku, rows in _series().items():
        train = [r for r in rows if r[0] < cutoff]
        test = [r for r in rows if r[0] >= cutoff]
        if not train or not test:
            assert (sku, "volume") not in got
            continue
        for j, target in enumerate(("volume", "sale")):
            errs = [
                brute.test_mse(
                    [r[0] for r in train], [r[1 + j] for r in train],
                    [r[0] for r in test], [r[1 + j] for r in test], reg_type=p.reg_type,
                )
                for p in candidates
            ]
            keyed = [(np.inf if np.isnan(e) else e, i) for i, e in enumerate(errs)]
            best = min(keyed)[1]
            row = got[(sku, target)]
            assert row["best"] == candidates[best].reg_type
            assert row["best_mse"] == pytest.approx(errs[best], rel=1e-7)


def test_constant_feature_has_zero_deviation_across_partitions(spark):
    # made-up history: one product selling every day of 2014, spread over many partitions
    days = [dt.date(2014, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    rows = [("one_year", d, 1 + (i % 7), Decimal(i % 13)) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "sku string, day date, volume bigint, sale decimal(28,4)").repartition(8)
    scaler = training.fit_scalers(df).collect()[0]
    assert scaler["std"][0] == 0.0
    model = {r["target"]: r for r in training.train_models(df).collect()}
    assert model["volume"]["weights"][0] == 0.0
    assert model["sale"]["weights"][0] == 0.0
