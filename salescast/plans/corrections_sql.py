"""Reference SQL (DuckDB dialect) for the correction jobs, used by the tests."""

from __future__ import annotations

from salescast.plans.feed_sql import ACCEPTED

ROLL_BACK_LOADS = f"""{ACCEPTED},
newest AS (SELECT DISTINCT ON (file_name) * FROM ingest_log ORDER BY file_name, batch_id DESC),
rows AS (SELECT a.*, logged_at >= TIMESTAMP '2014-06-01' AS gone FROM accepted a JOIN newest USING (file_name) WHERE status = 'committed')
SELECT sku, sale_date, count(*) AS volume_before, count(*) FILTER (NOT gone) AS volume_after,
       sum(amount)::DECIMAL(28,4) AS sale_before, coalesce(sum(amount) FILTER (NOT gone), 0)::DECIMAL(28,4) AS sale_after
FROM rows GROUP BY sku, sale_date HAVING bool_or(gone)"""

_PLAIN = "translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPAIR_SKU_CODES = f"""WITH txn AS (
    SELECT DISTINCT txn_id, sku, sold_on, amount FROM txn_records WHERE sku IS NOT NULL AND sold_on IS NOT NULL AND amount IS NOT NULL),
single AS (SELECT {_PLAIN.format("sku")} AS plain, min(sku) AS only_sku FROM products GROUP BY plain HAVING count(*) = 1),
owned AS (
    SELECT txn_id, coalesce(p.sku, only_sku) AS sku, t.sku AS sold_as, sold_on, amount
    FROM txn t LEFT JOIN products p ON p.sku = t.sku LEFT JOIN single s ON s.plain = {_PLAIN.format("t.sku")})
SELECT *, sku <> sold_as AS repaired FROM owned WHERE sku IS NOT NULL"""

ORACLES = {"roll_back_loads": ROLL_BACK_LOADS, "repair_sku_codes": REPAIR_SKU_CODES}
