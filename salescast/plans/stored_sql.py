"""Reference SQL (DuckDB dialect) for the jobs over the stores, used by the tests."""

from __future__ import annotations

# Current model per (sku, target) and current scaler per sku: newest saved_at,
# ties to the greater id.
CURRENT = """
cm AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY sku, target ORDER BY saved_at DESC, model_id DESC) AS rn
         FROM saved_models) WHERE rn = 1),
cs AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY sku ORDER BY saved_at DESC, scaler_id DESC) AS rn
         FROM saved_scalers) WHERE rn = 1),
lk AS (
    SELECT coalesce(v.sku, s.sku, c.sku) AS sku,
           v.model_id AS volume_model_id, v.weights AS volume_weights, v.intercept AS volume_intercept,
           v.saved_at AS volume_at,
           s.model_id AS sale_model_id, s.weights AS sale_weights, s.intercept AS sale_intercept,
           s.saved_at AS sale_at,
           c.scaler_id, c.mean, c.std, c.saved_at AS scaler_at
    FROM (SELECT * FROM cm WHERE target = 'volume') v
    FULL JOIN (SELECT * FROM cm WHERE target = 'sale') s ON v.sku = s.sku
    FULL JOIN cs c ON coalesce(v.sku, s.sku) = c.sku)"""


def _z(j: int, day: str) -> str:
    part = ["year", "month", "day"][j]
    return (
        f"(CASE WHEN std[{j + 1}] != 0 THEN ({part}({day})::DOUBLE - mean[{j + 1}]) / std[{j + 1}] "
        "ELSE 0 END)"
    )


def _raw(t: str, day: str) -> str:
    dot = " + ".join(f"{t}_weights[{j + 1}] * {_z(j, day)}" for j in range(3))
    return f"({dot} + coalesce({t}_intercept, 0))"


def _trunc(x: str) -> str:
    return f"CASE WHEN isfinite({x}) AND abs({x}) < 9.2e18 THEN trunc({x})::BIGINT END"


MODEL_LOOKUP = f"""WITH {CURRENT}
SELECT sku, volume_model_id, volume_weights, volume_intercept, sale_model_id, sale_weights,
       sale_intercept, scaler_id, mean, std FROM lk"""

MODEL_WEIGHTS = f"""WITH {CURRENT}
SELECT sku, target, (i - 1)::INT AS position, ['year', 'month', 'day'][i] AS feature,
       weights[i] AS weight, intercept, model_id
FROM cm CROSS JOIN range(1, 4) r(i) WHERE i <= len(weights)"""

SCORE_STORED_MODELS = f"""WITH {CURRENT},
ok AS (SELECT * FROM lk WHERE scaler_id IS NOT NULL
       AND (volume_model_id IS NOT NULL OR sale_model_id IS NOT NULL)),
g AS (SELECT *, d::DATE AS fc_date FROM ok
      CROSS JOIN range(DATE '2015-01-01', DATE '2015-04-01', INTERVAL 1 DAY) r(d)),
s AS (SELECT sku, fc_date, {_raw('volume', 'fc_date')} AS raw_volume,
             {_raw('sale', 'fc_date')} AS raw_sale FROM g)
SELECT sku, fc_date, {_trunc('raw_volume')} AS volume, {_trunc('raw_sale')} AS sale, raw_volume, raw_sale
FROM s"""

SCORE_REQUESTS = f"""WITH {CURRENT},
ok AS (SELECT * FROM lk WHERE scaler_id IS NOT NULL
       AND (volume_model_id IS NOT NULL OR sale_model_id IS NOT NULL)),
g AS (SELECT q.request_id, ok.*, d::DATE AS fc_date
      FROM forecast_requests q JOIN ok ON q.sku = ok.sku,
      range(q.start_on, q.end_on, INTERVAL 1 DAY) r(d)),
s AS (SELECT request_id, sku, fc_date, {_raw('volume', 'fc_date')} AS raw_volume,
             {_raw('sale', 'fc_date')} AS raw_sale FROM g)
SELECT request_id, sku, fc_date, {_trunc('raw_volume')} AS volume, {_trunc('raw_sale')} AS sale FROM s"""

DIVERGED_MODELS = f"""WITH {CURRENT},
b AS (SELECT sku, target, model_id, saved_at,
             len(list_filter(weights, lambda x: NOT isfinite(x)))::INT AS bad FROM cm)
SELECT * FROM b WHERE bad > 0"""

STALE_FORECASTS = f"""WITH {CURRENT}
SELECT f.sku, f.fc_date, f.written_at, cm.saved_at AS model_saved_at
FROM forecast_store f JOIN cm ON f.sku = cm.sku AND cm.target = 'volume'
WHERE cm.saved_at > f.written_at"""

STORE_CONSISTENCY = f"""WITH {CURRENT}
SELECT sku, volume_at, sale_at, scaler_at,
       coalesce(volume_at IS NOT NULL AND scaler_at IS NOT NULL AND volume_at = scaler_at, false) AS paired
FROM lk"""

MODEL_DRIFT = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sku, target ORDER BY saved_at DESC, model_id DESC) AS rn
           FROM saved_models)
SELECT a.sku, a.target, a.model_id AS latest_id, b.model_id AS previous_id,
       CASE WHEN len(list_filter(a.weights || b.weights, lambda x: NOT isfinite(x))) > 0 THEN 'NaN'::DOUBLE
            ELSE sqrt(list_sum(list_transform(range(1, len(a.weights) + 1),
                                              lambda i: (a.weights[i] - b.weights[i]) ^ 2))) END AS drift,
       coalesce(a.params = b.params, false) AS same_params
FROM r a JOIN r b ON a.sku = b.sku AND a.target = b.target AND a.rn = 1 AND b.rn = 2"""

REQUEST_VALIDATION = f"""WITH {CURRENT}
SELECT request_id, sku, greatest(end_on - start_on, 0)::INT AS days,
       CASE WHEN end_on <= start_on THEN 'empty_range'
            WHEN sku NOT IN (SELECT sku FROM products) AND lower(sku) IN (SELECT lower(sku) FROM products)
                 THEN 'case_mismatch'
            WHEN sku NOT IN (SELECT sku FROM products) THEN 'unknown_sku'
            WHEN sku NOT IN (SELECT sku FROM lk WHERE scaler_id IS NOT NULL
                             AND (volume_model_id IS NOT NULL OR sale_model_id IS NOT NULL)) THEN 'no_model'
       END AS problem
FROM forecast_requests"""

FORECAST_MONTHLY_TOTALS = """
SELECT sku, date_trunc('month', fc_date)::DATE AS month, count(*)::BIGINT AS days,
       sum(volume)::BIGINT AS volume, sum(sale)::BIGINT AS sale
FROM forecast_store GROUP BY 1, 2"""

FORECAST_COVERAGE = """
WITH c AS (SELECT DISTINCT sku FROM products),
f AS (SELECT sku, count(DISTINCT fc_date) AS covered FROM forecast_store
      WHERE fc_date >= DATE '2015-01-01' AND fc_date < DATE '2015-02-01' GROUP BY sku)
SELECT c.sku, coalesce(covered, 0)::BIGINT AS covered, (31 - coalesce(covered, 0))::BIGINT AS missing
FROM c LEFT JOIN f USING (sku)"""

FORECAST_BY_CATEGORY = r"""
SELECT lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category, f.fc_date,
       count(*)::BIGINT AS products, sum(f.volume)::BIGINT AS volume, sum(f.sale)::BIGINT AS sale
FROM forecast_store f JOIN products p USING (sku) GROUP BY 1, 2"""

FORECAST_ACCURACY = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM txn_records
           WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL),
d AS (SELECT sku, sold_on, count(*) AS volume, sum(amount) AS sale FROM t GROUP BY 1, 2),
j AS (SELECT f.sku, f.volume::DOUBLE - coalesce(d.volume, 0)::DOUBLE AS ev,
             f.sale::DOUBLE - coalesce(d.sale, 0)::DOUBLE AS es
      FROM forecast_store f LEFT JOIN d ON f.sku = d.sku AND f.fc_date = d.sold_on
      WHERE f.fc_date <= (SELECT max(sold_on) FROM d))
SELECT sku, count(*)::BIGINT AS days, avg(abs(ev)) AS mae_volume, avg(abs(es)) AS mae_sale,
       avg(ev) AS bias_volume, avg(es) AS bias_sale
FROM j GROUP BY sku"""

NEGATIVE_FORECASTS = """
SELECT sku, count(*) AS days,
       count(*) FILTER (WHERE volume < 0) AS negative_volume_days,
       count(*) FILTER (WHERE sale < 0) AS negative_sale_days,
       min(volume) AS min_volume, min(sale) AS min_sale
FROM forecast_store GROUP BY sku
HAVING count(*) FILTER (WHERE volume < 0) > 0 OR count(*) FILTER (WHERE sale < 0) > 0"""

ORACLES = {
}
