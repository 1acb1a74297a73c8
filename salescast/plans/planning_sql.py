"""Reference SQL (DuckDB dialect) for the planning jobs, used by the tests."""

from __future__ import annotations

from salescast.plans.history_sql import DAILY, descent, moments

_Z = [f"(CASE WHEN s{j} > 0 THEN ({part}(d)::DOUBLE - m{j}) / s{j} ELSE 0 END)" for j, part in enumerate(("year", "month", "day"))]
_SEASONS = " + ".join(f"w{j} * {z}" for j, z in enumerate(_Z))
_HORIZON = "(SELECT d::DATE AS d FROM range(DATE '2015-01-01', DATE '2015-12-31', INTERVAL 1 DAY) r(d))"

DEMAND_PLAN = f"""WITH RECURSIVE {DAILY},
past AS (SELECT * FROM daily WHERE sold_on < DATE '2015-01-01' AND sku IN (SELECT sku FROM products)),
calendar AS (
    SELECT sku, unnest(generate_series(min(sold_on), DATE '2014-12-31', INTERVAL 1 DAY))::DATE AS sold_on FROM past GROUP BY sku),
filled AS (SELECT sku, sold_on, coalesce(volume, 0) AS volume, coalesce(sale, 0) AS sale FROM calendar LEFT JOIN past USING (sku, sold_on)),
{moments("filled")}, {descent()},
days AS (SELECT sku, target, d, intercept + CASE WHEN n < 365 THEN 0 ELSE {_SEASONS} END AS y FROM fit CROSS JOIN {_HORIZON})
SELECT sku, date_trunc('month', d)::DATE AS month, sum(y) FILTER (target = 'volume') AS volume, sum(y) FILTER (target = 'sale') AS sale
FROM days GROUP BY ALL"""

_CATEGORY = r"lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))"
_WHOLE = "CASE WHEN abs({0} - round({0})) <= 1e-6 THEN round({0}) ELSE trunc({0}) END::BIGINT AS {1}"

NEW_PRODUCT_FORECASTS = f"""WITH RECURSIVE {DAILY},
listed AS (SELECT sku, coalesce({_CATEGORY}, '-none-') AS category FROM products),
known AS (SELECT category, sold_on, volume, sale FROM daily JOIN listed USING (sku)),
{moments("known", "category")}, {descent(keys="category")},
days AS (SELECT sku, target, d, intercept + {_SEASONS} AS y
         FROM fit JOIN listed USING (category) CROSS JOIN {_HORIZON} WHERE sku NOT IN (SELECT sku FROM daily)),
raw AS (SELECT sku, d AS fc_date, max(y) FILTER (target = 'volume') AS raw_volume, max(y) FILTER (target = 'sale') AS raw_sale FROM days GROUP BY ALL)
SELECT sku, fc_date, {_WHOLE.format("raw_volume", "volume")}, {_WHOLE.format("raw_sale", "sale")}, raw_volume, raw_sale FROM raw"""

FORECAST_RANGES = f"""WITH {DAILY},
last AS (SELECT DISTINCT ON (sku, fc_date) * FROM forecast_writes
         WHERE fc_date < DATE '2015-01-01' AND written_at < fc_date ORDER BY sku, fc_date, written_at DESC, write_id DESC),
errors AS (SELECT l.sku, coalesce(d.volume, 0) - l.volume AS v, coalesce(d.sale, 0) - l.sale AS s
           FROM last l LEFT JOIN daily d ON d.sku = l.sku AND d.sold_on = l.fc_date),
sorted AS (SELECT sku, count(*) AS n, (count(*) + 19) // 20 AS r, list_sort(list(v)) AS v, list_sort(list(s)) AS s FROM errors GROUP BY sku)
SELECT f.sku, fc_date, coalesce(n, 0) AS n, volume, volume + v[r] AS volume_low, volume + v[n - r + 1] AS volume_high,
       sale, (sale + s[r])::DECIMAL(28,4) AS sale_low, (sale + s[n - r + 1])::DECIMAL(28,4) AS sale_high
FROM forecast_store f LEFT JOIN sorted USING (sku) WHERE fc_date >= DATE '2015-01-01'"""

ORACLES = {"demand_plan": DEMAND_PLAN, "new_product_forecasts": NEW_PRODUCT_FORECASTS, "forecast_ranges": FORECAST_RANGES}
