"""Reference SQL (DuckDB dialect) for the upkeep jobs, used by the tests."""

from __future__ import annotations

from salescast.plans.history_sql import DAILY
from salescast.plans.runs_sql import catalog_forecast

COMPLETE = """complete AS (SELECT DISTINCT txn_id, sku, sold_on, amount, recorded_at FROM txn_records
    WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL)"""

AMOUNT_OUTLIERS = f"""WITH {COMPLETE},
typical AS (SELECT sku, quantile_disc(abs(amount), 0.5) AS typical_size FROM complete GROUP BY sku)
SELECT txn_id, sku, sold_on, amount, typical_size FROM complete JOIN typical USING (sku)
WHERE abs(amount) > 100 * typical_size"""

RESTORE_USABLE_MODELS = """
WITH runs AS (
    SELECT *, lead(saved_at) OVER o AS next_at, count(*) OVER (PARTITION BY sku) - row_number() OVER o AS runs_back
    FROM saved_models WHERE target = 'volume' WINDOW o AS (PARTITION BY sku ORDER BY saved_at, model_id)),
paired AS (
    SELECT r.*, (SELECT max((s.saved_at, s.model_id)) FROM saved_models s
                 WHERE s.sku = r.sku AND s.target = 'sale' AND s.saved_at >= r.saved_at
                   AND (r.next_at IS NULL OR s.saved_at < r.next_at))[2] AS sale_id,
           (SELECT max(c.scaler_id) FROM saved_scalers c WHERE c.sku = r.sku AND c.saved_at = r.saved_at) AS fit_id
    FROM runs r),
usable AS (
    SELECT p.sku, p.model_id, p.sale_id, p.fit_id, p.runs_back
    FROM paired p JOIN saved_models s ON s.model_id = p.sale_id JOIN saved_scalers c ON c.scaler_id = p.fit_id
    WHERE len(list_filter(p.weights || s.weights || c.mean || c.std || [coalesce(p.intercept, 0), coalesce(s.intercept, 0)],
                          lambda x: x IS NULL OR NOT isfinite(x))) = 0
    QUALIFY row_number() OVER (PARTITION BY p.sku ORDER BY p.runs_back) = 1)
SELECT sku, u.model_id AS volume_model_id, sale_id AS sale_model_id, fit_id AS scaler_id, u.runs_back
FROM (SELECT DISTINCT sku FROM runs) LEFT JOIN usable u USING (sku)"""

REFRESH_CHANGED_PRODUCTS = f"""
WITH {COMPLETE},
changed AS (
    SELECT sku FROM complete LEFT JOIN (SELECT sku, max(saved_at) AS model_at FROM saved_models WHERE target = 'volume' GROUP BY sku)
    USING (sku) GROUP BY sku HAVING bool_or(model_at IS NULL OR recorded_at > model_at)),
fresh AS (SELECT * FROM ({catalog_forecast(f"WITH RECURSIVE {DAILY}")})
          WHERE sku IN (SELECT sku FROM changed) AND volume IS NOT NULL AND sale IS NOT NULL)
SELECT sku, fc_date, volume, sale, true AS refreshed FROM fresh
UNION ALL
SELECT sku, fc_date, volume, sale, false FROM forecast_store ANTI JOIN fresh USING (sku, fc_date)"""

FORECAST_ERROR_BY_LEAD = f"""WITH {DAILY},
counted AS (
    SELECT *, (fc_date - written_at::DATE)::INT AS lead_days FROM forecast_writes
    WHERE fc_date - written_at::DATE >= 1 AND fc_date <= (SELECT max(sold_on) FROM daily)
    QUALIFY row_number() OVER (PARTITION BY sku, fc_date, written_at::DATE ORDER BY written_at DESC, write_id DESC) = 1),
errors AS (
    SELECT lead_days, (c.volume - coalesce(d.volume, 0))::DOUBLE AS ev, (c.sale - coalesce(d.sale, 0))::DOUBLE AS es
    FROM counted c LEFT JOIN daily d ON d.sku = c.sku AND d.sold_on = c.fc_date)
SELECT lead_days, count(*) AS forecasts, avg(abs(ev)) AS mae_volume, avg(abs(es)) AS mae_sale,
       avg(ev) AS bias_volume, avg(es) AS bias_sale
FROM errors GROUP BY lead_days"""

ORACLES = {
    "amount_outliers": AMOUNT_OUTLIERS,
    "restore_usable_models": RESTORE_USABLE_MODELS,
    "refresh_changed_products": REFRESH_CHANGED_PRODUCTS,
    "forecast_error_by_lead": FORECAST_ERROR_BY_LEAD,
}
