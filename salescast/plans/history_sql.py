"""Reference SQL (DuckDB dialect) for the jobs over the typed export, used by the tests.

The gradient descent is written as a recursive CTE over per-product moments,
so it states the same recurrence independently of the Spark fold.
"""

from __future__ import annotations

# Complete transactions, each txn_id once, rolled up per exact sku and day.
DAILY = """
txn AS (SELECT DISTINCT ON (txn_id) * FROM txn_records
        WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL),
daily AS (SELECT sku, sold_on, count(*)::BIGINT AS volume, sum(amount)::DECIMAL(28,4) AS sale
          FROM txn GROUP BY sku, sold_on)"""

CATALOG = "catalog AS (SELECT DISTINCT sku FROM products WHERE sku IS NOT NULL)"


def moments(source: str = "daily", keys: str = "sku") -> str:
    """CTEs `feat`, `mom` and `long_mom` (one row per keys and target) over `source`."""
    return f"""
feat AS (SELECT {keys}, year(sold_on)::DOUBLE AS x0, month(sold_on)::DOUBLE AS x1,
                day(sold_on)::DOUBLE AS x2, volume::DOUBLE AS yv, sale::DOUBLE AS ys
         FROM {source}),
mom AS (
    SELECT {keys}, count(*)::BIGINT AS n,
           avg(x0) AS m0, avg(x1) AS m1, avg(x2) AS m2,
           coalesce(stddev_samp(x0), 0) AS s0, coalesce(stddev_samp(x1), 0) AS s1,
           coalesce(stddev_samp(x2), 0) AS s2,
           covar_pop(x0, x0) AS c00, covar_pop(x0, x1) AS c01, covar_pop(x0, x2) AS c02,
           covar_pop(x1, x1) AS c11, covar_pop(x1, x2) AS c12, covar_pop(x2, x2) AS c22,
           covar_pop(x0, yv) AS v0, covar_pop(x1, yv) AS v1, covar_pop(x2, yv) AS v2,
           covar_pop(x0, ys) AS q0, covar_pop(x1, ys) AS q1, covar_pop(x2, ys) AS q2,
           avg(yv) AS mean_volume, avg(ys) AS mean_sale
    FROM feat GROUP BY {keys}),
inv AS (
    SELECT *, CASE WHEN s0 > 0 THEN 1 / s0 ELSE 0 END AS f0,
              CASE WHEN s1 > 0 THEN 1 / s1 ELSE 0 END AS f1,
              CASE WHEN s2 > 0 THEN 1 / s2 ELSE 0 END AS f2
    FROM mom),
long_mom AS (
    SELECT {keys}, t.target, n, m0, m1, m2, s0, s1, s2,
           c00*f0*f0 AS a00, c01*f0*f1 AS a01, c02*f0*f2 AS a02,
           c11*f1*f1 AS a11, c12*f1*f2 AS a12, c22*f2*f2 AS a22,
           CASE t.target WHEN 'volume' THEN v0 ELSE q0 END * f0 AS b0,
           CASE t.target WHEN 'volume' THEN v1 ELSE q1 END * f1 AS b1,
           CASE t.target WHEN 'volume' THEN v2 ELSE q2 END * f2 AS b2,
           CASE t.target WHEN 'volume' THEN mean_volume ELSE mean_sale END AS intercept
    FROM inv CROSS JOIN (VALUES ('volume'), ('sale')) AS t(target))"""


def descent(iterations: int = 100, step: float = 1.0, reg_type: str = "l2", reg: float = 0.01,
            keys: str = "sku", name: str = "fit") -> str:
    """Recursive CTE `{name}`: final weights w0, w1, w2 per keys and target from `long_mom`."""
    join = " AND ".join(f"r.{k.strip()} = m.{k.strip()}" for k in keys.split(",")) + " AND r.target = m.target"

    a = {(0, 0): "a00", (0, 1): "a01", (0, 2): "a02", (1, 1): "a11", (1, 2): "a12", (2, 2): "a22"}

    def av(j, k):
        return "m." + a[(min(j, k), max(j, k))]

    grads = [
        f"(2.0 * ({av(j, 0)} * r.w0 + {av(j, 1)} * r.w1 + {av(j, 2)} * r.w2 - m.b{j}))"
        for j in range(3)
    ]
    eta = f"({step} / sqrt(r.t + 1))"
    if reg_type == "none":
        upd = [f"r.w{j} - {eta} * {grads[j]}" for j in range(3)]
    elif reg_type == "l2":
        upd = [f"r.w{j} * (1 - {eta} * {reg}) - {eta} * {grads[j]}" for j in range(3)]
    else:
        upd = [
            f"sign(r.w{j} - {eta} * {grads[j]}) * greatest(0, abs(r.w{j} - {eta} * {grads[j]}) - {eta} * {reg})"
            for j in range(3)
        ]
    key_list = ", ".join(f"r.{k.strip()}" for k in keys.split(","))
    return f"""
{name}_it({keys}, target, t, w0, w1, w2) AS (
    SELECT {keys}, target, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM long_mom
    UNION ALL
    SELECT {key_list}, r.target, r.t + 1, {upd[0]}, {upd[1]}, {upd[2]}
    FROM {name}_it r JOIN long_mom m ON {join}
    WHERE r.t < {iterations}),
{name} AS (SELECT m.*, r.w0, r.w1, r.w2 FROM {name}_it r JOIN long_mom m ON {join}
           WHERE r.t = {iterations})"""


def _trained(iterations=100, step=1.0, reg_type="l2", reg=0.01, targets=("volume", "sale")) -> str:
    tlist = ", ".join(f"'{t}'" for t in targets)
    return f"""WITH RECURSIVE {DAILY}, {moments()}, {descent(iterations, step, reg_type, reg)}
SELECT sku, target, n, w0 AS w_year, w1 AS w_month, w2 AS w_day FROM fit WHERE target IN ({tlist})"""


def _z(j: int, day: str) -> str:
    part = ["year", "month", "day"][j]
    return f"(CASE WHEN s{j} > 0 THEN ({part}({day})::DOUBLE - m{j}) / s{j} ELSE 0 END)"


def _raw(day: str, intercept: bool) -> str:
    r = " + ".join(f"w{j} * {_z(j, day)}" for j in range(3))
    return f"({r}{' + intercept' if intercept else ''})"


def _trunc(x: str) -> str:
    return f"CASE WHEN isfinite({x}) AND abs({x}) < 9.2e18 THEN trunc({x})::BIGINT END"


def forecast(start: str, end: str, intercept: bool, source: str = "cdaily") -> str:
    """Forecast rows sku, fc_date, volume, sale, raw_volume, raw_sale from `fit`."""
    return f"""WITH RECURSIVE {DAILY}, {CATALOG},
cdaily AS (SELECT * FROM daily WHERE sku IN (SELECT sku FROM catalog)),
sdaily AS (SELECT * FROM daily WHERE sku = '5a17c3e90b2d'),
{moments(source)}, {descent()},
days AS (SELECT d::DATE AS fc_date FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) r(d)),
raws AS (
    SELECT sku, fc_date,
           max(CASE WHEN target = 'volume' THEN {_raw('fc_date', intercept)} END) AS raw_volume,
           max(CASE WHEN target = 'sale' THEN {_raw('fc_date', intercept)} END) AS raw_sale
    FROM fit CROSS JOIN days GROUP BY sku, fc_date)
SELECT sku, fc_date, {_trunc('raw_volume')} AS volume, {_trunc('raw_sale')} AS sale, raw_volume, raw_sale
FROM raws"""


TXN_DEDUP = """SELECT DISTINCT ON (txn_id) txn_id, sku, sold_on, amount, recorded_at FROM txn_records"""

TXN_DAILY_ROLLUP = f"WITH {DAILY} SELECT * FROM daily"

VOLUME_SERIES = f"""WITH {DAILY}
SELECT sku, year(sold_on)::INT AS year, month(sold_on)::INT AS month, day(sold_on)::INT AS day, volume
FROM daily"""

SALE_SERIES = f"""WITH {DAILY}
SELECT sku, year(sold_on)::INT AS year, month(sold_on)::INT AS month, day(sold_on)::INT AS day, sale
FROM daily"""

FILTER_SKU = f"WITH {DAILY} SELECT * FROM daily WHERE sku = '5a17c3e90b2d'"

LABELED_POINTS = f"""WITH {DAILY}
SELECT sku, t.target, sold_on,
       CASE t.target WHEN 'volume' THEN volume::DOUBLE ELSE sale::DOUBLE END AS label,
       [year(sold_on)::DOUBLE, month(sold_on)::DOUBLE, day(sold_on)::DOUBLE] AS features
FROM daily CROSS JOIN (VALUES ('volume'), ('sale')) AS t(target)"""

SKU_CATALOG = "SELECT DISTINCT sku FROM products"

CATALOG_SEMI_JOIN = f"WITH {DAILY} SELECT * FROM daily WHERE sku IN (SELECT sku FROM products)"

SCALER_FIT = f"""WITH {DAILY}, {moments()}
SELECT sku, n, m0 AS mean_year, m1 AS mean_month, m2 AS mean_day,
       s0 AS std_year, s1 AS std_month, s2 AS std_day FROM mom"""

SCALER_TRANSFORM = f"""WITH {DAILY}, {moments()}
SELECT d.sku, d.sold_on, {_z(0, 'd.sold_on')} AS z_year, {_z(1, 'd.sold_on')} AS z_month,
       {_z(2, 'd.sold_on')} AS z_day, d.volume, d.sale
FROM daily d JOIN mom USING (sku)"""

TRAINING_STATUS = f"""WITH RECURSIVE {DAILY}, {CATALOG},
cdaily AS (SELECT * FROM daily WHERE sku IN (SELECT sku FROM catalog)),
{moments('cdaily')}, {descent()},
bad AS (SELECT sku, bool_or(NOT (isfinite(w0) AND isfinite(w1) AND isfinite(w2))) AS diverged
        FROM fit GROUP BY sku),
ns AS (SELECT sku, count(*) AS n FROM cdaily GROUP BY sku)
SELECT c.sku, coalesce(ns.n, 0)::BIGINT AS n,
       CASE WHEN ns.n IS NULL THEN 'no_history' WHEN bad.diverged THEN 'diverged' ELSE 'ok' END AS status
FROM catalog c LEFT JOIN ns USING (sku) LEFT JOIN bad USING (sku)"""

MODEL_MSE = f"""WITH RECURSIVE {DAILY}, {moments()}, {descent()}
SELECT f.sku, f.target, count(*)::BIGINT AS n,
       avg(power(CASE f.target WHEN 'volume' THEN d.volume::DOUBLE ELSE d.sale::DOUBLE END
                 - {_raw('d.sold_on', False)}, 2)) AS mse
FROM fit f JOIN daily d USING (sku) GROUP BY f.sku, f.target"""

SINGLE_SKU_FORECAST = (
    "SELECT fc_date, volume, sale, raw_volume, raw_sale FROM ("
    + forecast("2015-01-01", "2015-04-01", False, "sdaily")
    + ")"
)

FORECAST_GRID = """
SELECT DISTINCT p.sku, d::DATE AS fc_date
FROM products p CROSS JOIN range(DATE '2015-01-01', DATE '2015-02-01', INTERVAL 1 DAY) r(d)"""


def _holdout_sql() -> str:
    return f"""WITH RECURSIVE {DAILY},
train AS (SELECT * FROM daily WHERE sold_on < DATE '2014-07-01'),
test AS (SELECT * FROM daily WHERE sold_on >= DATE '2014-07-01'),
{moments('train')}, {descent()}
SELECT f.sku, f.target, f.n AS n_train, count(*)::BIGINT AS n_test,
       avg(power(CASE f.target WHEN 'volume' THEN t.volume::DOUBLE ELSE t.sale::DOUBLE END
                 - {_raw('t.sold_on', False)}, 2)) AS mse,
       avg(power(CASE f.target WHEN 'volume' THEN t.volume::DOUBLE ELSE t.sale::DOUBLE END
                 - {_raw('t.sold_on', True)}, 2)) AS mse_mean
FROM fit f JOIN test t USING (sku) GROUP BY f.sku, f.target, f.n"""


SKU_CASE_COLLISIONS = r"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM txn_records WHERE sku IS NOT NULL)
SELECT lower(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS norm, count(DISTINCT sku)::BIGINT AS variants,
       count(*)::BIGINT AS txns
FROM t GROUP BY norm HAVING count(DISTINCT sku) >= 2"""

UNCATALOGUED_SKUS = r"""
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM txn_records WHERE sku IS NOT NULL),
g AS (SELECT sku, count(*)::BIGINT AS txns, min(sold_on) AS first_sold, max(sold_on) AS last_sold
      FROM t GROUP BY sku)
SELECT sku, txns, first_sold, last_sold,
       lower(regexp_replace(sku, '^\s+|\s+$', '', 'g')) IN (SELECT lower(sku) FROM products) AS near_match
FROM g WHERE sku NOT IN (SELECT sku FROM products)"""

LATE_TXN_RECORDS = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM txn_records WHERE sold_on IS NOT NULL)
SELECT date_trunc('month', sold_on)::DATE AS month, count(*)::BIGINT AS txns,
       count(*) FILTER (WHERE recorded_at::DATE - sold_on >= 3)::BIGINT AS late,
       max(recorded_at::DATE - sold_on)::INT AS max_delay
FROM t GROUP BY month"""

SKU_HISTORY_PROFILE = f"""WITH {DAILY}
SELECT sku, min(sold_on) AS first_day, max(sold_on) AS last_day, count(*)::BIGINT AS trading_days,
       sum(volume)::BIGINT AS lines, sum(sale)::DECIMAL(28,4) AS revenue,
       sku IN (SELECT sku FROM products) AS in_catalog
FROM daily GROUP BY sku"""

TOP_SKUS_BY_REVENUE = f"""WITH {DAILY},
g AS (SELECT sku, sum(amount)::DECIMAL(28,4) AS revenue, count(*)::BIGINT AS lines FROM txn GROUP BY sku)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC, sku ASC)::INT AS rank, sku, revenue, lines
    FROM g) WHERE rank <= 20"""

CATEGORY_DAILY = rf"""WITH {DAILY}
SELECT lower(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) AS category, d.sold_on,
       count(*)::BIGINT AS products, sum(d.volume)::BIGINT AS volume, sum(d.sale)::DECIMAL(28,4) AS sale
FROM daily d JOIN products p USING (sku) GROUP BY 1, 2"""

SALES_GAPS = f"""WITH {DAILY},
g AS (SELECT sku, sold_on, sold_on - lag(sold_on) OVER (PARTITION BY sku ORDER BY sold_on) AS gap FROM daily)
SELECT sku, min(sold_on) AS first_day, max(sold_on) AS last_day, count(*)::BIGINT AS trading_days,
       (max(sold_on) - min(sold_on) + 1 - count(*))::BIGINT AS idle_days,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM g GROUP BY sku"""

ORACLES = {
    "txn_dedup": TXN_DEDUP,
    "txn_daily_rollup": TXN_DAILY_ROLLUP,
    "volume_series": VOLUME_SERIES,
    "sale_series": SALE_SERIES,
    "filter_sku": FILTER_SKU,
    "labeled_points": LABELED_POINTS,
    "sku_catalog": SKU_CATALOG,
    "catalog_semi_join": CATALOG_SEMI_JOIN,
    "scaler_fit": SCALER_FIT,
    "scaler_transform": SCALER_TRANSFORM,
    "train_volume_model": _trained(targets=("volume",)),
    "train_sale_model": _trained(targets=("sale",)),
    "train_ridge": _trained(200, 0.5, "l2", 0.1),
    "train_lasso": _trained(reg_type="l1"),
    "train_unregularized": _trained(reg_type="none"),
    "training_status": TRAINING_STATUS,
    "model_mse": MODEL_MSE,
    "predict_future": forecast("2015-01-01", "2015-12-31", False),
    "forecast_with_intercept": forecast("2015-01-01", "2015-02-01", True),
    "single_sku_forecast": SINGLE_SKU_FORECAST,
    "forecast_grid": FORECAST_GRID,
    "holdout_backtest": _holdout_sql(),
    "sku_case_collisions": SKU_CASE_COLLISIONS,
    "uncatalogued_skus": UNCATALOGUED_SKUS,
    "late_txn_records": LATE_TXN_RECORDS,
    "sku_history_profile": SKU_HISTORY_PROFILE,
    "top_skus_by_revenue": TOP_SKUS_BY_REVENUE,
    "category_daily": CATEGORY_DAILY,
    "sales_gaps": SALES_GAPS,
}
