"""Reference SQL (DuckDB dialect) for the loads and training runs, used by the tests.

Each statement gives what a job publishes on a new store whose base rows are
the given tables: the loaded rows, the fitted weights, the forecasts, or the
current store rows after an append.
"""

from __future__ import annotations

from salescast.plans.feed_sql import ACCEPTED
from salescast.plans.history_sql import CATALOG, DAILY, descent, moments
from salescast.plans.stored_sql import CURRENT

# Accepted delivered feed lines rolled up per exact sku and sale day, under
# the column names the moment CTEs read.
FEED_DAILY = ACCEPTED.replace("WITH ", "WITH RECURSIVE ", 1) + """,
daily AS (SELECT sku, sale_date AS sold_on, count(*)::BIGINT AS volume,
                 sum(amount)::DECIMAL(28,4) AS sale
          FROM accepted GROUP BY sku, sale_date)"""

EXPORT_DAILY = f"WITH RECURSIVE {DAILY}"


def _z(j: int) -> str:
    part = ["year", "month", "day"][j]
    return f"(CASE WHEN s{j} > 0 THEN ({part}(fc_date)::DOUBLE - m{j}) / s{j} ELSE 0 END)"


def _trunc(x: str) -> str:
    return f"CASE WHEN isfinite({x}) AND abs({x}) < 9.2e18 THEN trunc({x})::BIGINT END"


def catalog_forecast(daily_prefix: str, start: str = "2015-01-01", end: str = "2015-12-31") -> str:
    """Centred forecasts of catalog products with history over [start, end)."""
    raw = " + ".join(f"w{j} * {_z(j)}" for j in range(3))
    return f"""{daily_prefix}, {CATALOG},
cdaily AS (SELECT * FROM daily WHERE sku IN (SELECT sku FROM catalog)),
{moments('cdaily')}, {descent()},
days AS (SELECT d::DATE AS fc_date FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) r(d)),
raws AS (
    SELECT sku, fc_date,
           max(CASE WHEN target = 'volume' THEN {raw} END) AS raw_volume,
           max(CASE WHEN target = 'sale' THEN {raw} END) AS raw_sale
    FROM fit CROSS JOIN days GROUP BY sku, fc_date)
SELECT sku, fc_date, {_trunc('raw_volume')} AS volume, {_trunc('raw_sale')} AS sale FROM raws"""


INGEST_FEED = f"""{ACCEPTED}
SELECT file_name, line_no, line_id, sku, sale_date, amount, arrived_at FROM accepted"""

INGEST_TXN_EXPORT = """
SELECT DISTINCT ON (txn_id) txn_id, sku, sold_on, amount, recorded_at FROM txn_records
WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL"""

INGEST_RESUME = f"""{ACCEPTED},
latest AS (SELECT file_name, arg_max(status, batch_id) AS status FROM ingest_log GROUP BY file_name)
SELECT file_name, line_no, line_id, sku, sale_date, amount FROM accepted
WHERE file_name NOT IN (SELECT file_name FROM latest WHERE status = 'committed')"""

FORECAST_RUN = catalog_forecast(FEED_DAILY)

FORECAST_RUN_TYPED = catalog_forecast(EXPORT_DAILY)

RETRAIN_MODELS = f"""{FEED_DAILY}, {CATALOG},
cdaily AS (SELECT * FROM daily WHERE sku IN (SELECT sku FROM catalog)),
{moments('cdaily')}, {descent()}
SELECT sku, target, n, w0 AS w_year, w1 AS w_month, w2 AS w_day FROM fit"""

MODEL_STORE = f"""{EXPORT_DAILY}, {moments()}, {descent()}, {CURRENT}
SELECT sku, target, w0 AS w_year, w1 AS w_month, w2 AS w_day, true AS is_new FROM fit
UNION ALL
SELECT sku, target, weights[1], weights[2], weights[3], false
FROM cm ANTI JOIN fit USING (sku, target)"""

SCALER_STORE = f"""{EXPORT_DAILY}, {moments()}, {CURRENT},
new AS (SELECT sku, n, [m0, m1, m2] AS mean, [s0, s1, s2] AS std FROM mom)
SELECT sku, n, mean, std, true AS is_new FROM new
UNION ALL
SELECT sku, n, mean, std, false FROM cs ANTI JOIN new USING (sku)"""


def _zs(j: int) -> str:
    part = ["year", "month", "day"][j]
    return (
        f"(CASE WHEN std[{j + 1}] != 0 THEN ({part}(fc_date)::DOUBLE - mean[{j + 1}]) / std[{j + 1}] "
        "ELSE 0 END)"
    )


def _stored_raw(t: str) -> str:
    dot = " + ".join(f"{t}_weights[{j + 1}] * {_zs(j)}" for j in range(3))
    return f"({dot} + coalesce({t}_intercept, 0))"


# The forecast store after the sink's upsert, without the write time (which
# is the clock at the write).
PREDICTIONS_SINK_VALUES = f"""WITH {CURRENT},
ready AS (SELECT * FROM lk WHERE scaler_id IS NOT NULL AND volume_model_id IS NOT NULL
          AND sale_model_id IS NOT NULL),
g AS (SELECT *, d::DATE AS fc_date FROM ready
      CROSS JOIN range(DATE '2015-01-01', DATE '2015-04-01', INTERVAL 1 DAY) r(d)),
s AS (SELECT sku, fc_date, {_trunc(_stored_raw('volume'))} AS volume,
             {_trunc(_stored_raw('sale'))} AS sale FROM g),
fresh AS (SELECT * FROM s WHERE volume IS NOT NULL AND sale IS NOT NULL)
SELECT sku, fc_date, volume, sale FROM fresh
UNION ALL
SELECT sku, fc_date, volume, sale FROM forecast_store ANTI JOIN fresh USING (sku, fc_date)"""

FORECAST_STORE_HISTORY = """
SELECT sku, fc_date, row_number() OVER o AS version, write_id, volume, sale, written_at,
       volume - lag(volume) OVER o AS volume_change, sale - lag(sale) OVER o AS sale_change,
       lead(write_id) OVER o IS NULL AS is_current
FROM (SELECT DISTINCT * FROM forecast_writes)
WINDOW o AS (PARTITION BY sku, fc_date ORDER BY written_at, write_id)"""

ORACLES = {
    "forecast_store_history": FORECAST_STORE_HISTORY,
    "ingest_feed": INGEST_FEED,
    "ingest_txn_export": INGEST_TXN_EXPORT,
    "ingest_resume": INGEST_RESUME,
    "forecast_run": FORECAST_RUN,
    "forecast_run_typed": FORECAST_RUN_TYPED,
    "retrain_models": RETRAIN_MODELS,
    "model_store": MODEL_STORE,
    "scaler_store": SCALER_STORE,
}
