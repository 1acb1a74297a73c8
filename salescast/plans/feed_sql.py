"""Reference SQL (DuckDB dialect) for the feed jobs, used by the tests.

Tables are read as views named after them. The shared pieces below state the
line rules once: the first copy of each delivered line, and the parse.
"""

# First copy of each delivered line (file_name, line_no): least arrived_at,
# then least line_id; min_line_id is the smallest line_id among its copies.
FIRST_COPY = """
first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *,
               row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at, line_id) AS rn,
               min(line_id) OVER (PARTITION BY file_name, line_no) AS min_line_id,
               count(*) OVER (PARTITION BY file_name, line_no) AS copies
        FROM feed_lines)
    WHERE rn = 1)"""


def parsed(source: str) -> str:
    """CTE `parsed`: rows of `source` with sku, sale_date, amount and reject_reason."""
    return f"""
split_rows AS (SELECT *, string_split(raw, ',') AS f FROM {source}),
typed AS (
    SELECT *,
        CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
             THEN try_cast(printf('%s-%02d-%02d', split_part(f[2], '-', 1),
                                  split_part(f[2], '-', 2)::INT, split_part(f[2], '-', 3)::INT) AS DATE)
        END AS d,
        regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS a_text
    FROM split_rows),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(a_text, '[+-]?[0-9]+(\\.[0-9]{{1,4}})?')
             THEN try_cast(a_text AS DECIMAL(18,4)) END AS a
    FROM typed),
parsed AS (
    SELECT *,
        CASE WHEN len(f) < 3 THEN 'too_few_fields'
             WHEN f[1] = '' THEN 'empty_sku'
             WHEN d IS NULL THEN 'bad_date'
             WHEN a IS NULL THEN 'bad_amount' END AS reject_reason
    FROM checked)"""


ACCEPTED = f"""WITH {FIRST_COPY}, {parsed('first_copy')},
accepted AS (
    SELECT file_name, line_no, min_line_id AS line_id, f[1] AS sku, d AS sale_date, a AS amount,
           arrived_at
    FROM parsed WHERE reject_reason IS NULL)"""

SCAN_FEED = """
SELECT line_id, file_name, line_no, raw, string_split(raw, ',') AS fields,
       len(string_split(raw, ','))::INT AS n_fields
FROM feed_lines"""

PARSE_TRANSACTIONS = f"""WITH ids AS (SELECT DISTINCT ON (line_id) * FROM feed_lines), {parsed('ids')}
SELECT line_id, file_name, line_no,
       CASE WHEN reject_reason IS NULL THEN f[1] END AS sku,
       CASE WHEN reject_reason IS NULL THEN d END AS sale_date,
       CASE WHEN reject_reason IS NULL THEN a END AS amount,
       reject_reason
FROM parsed"""

DAILY_VOLUME = f"""{ACCEPTED}
SELECT sku, sale_date, count(*)::BIGINT AS volume FROM accepted GROUP BY sku, sale_date"""

DAILY_SALE = f"""{ACCEPTED}
SELECT sku, sale_date, sum(amount)::DECIMAL(28,4) AS sale FROM accepted GROUP BY sku, sale_date"""

REJECT_SUMMARY = f"""WITH {FIRST_COPY}, {parsed('first_copy')}
SELECT file_name, reject_reason, count(*)::BIGINT AS lines
FROM parsed WHERE reject_reason IS NOT NULL GROUP BY file_name, reject_reason"""

DUPLICATE_LINES = """
SELECT file_name, line_no, count(*)::BIGINT AS copies, count(DISTINCT line_id)::BIGINT AS distinct_ids,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived,
       count(DISTINCT raw) = 1 AS same_text
FROM feed_lines GROUP BY file_name, line_no HAVING count(*) > 1"""

LATE_ARRIVALS = f"""{ACCEPTED}
SELECT file_name, line_no, sku, sale_date, arrived_at,
       (arrived_at::DATE - sale_date)::INT AS days_late
FROM accepted WHERE arrived_at::DATE - sale_date >= 3"""

FEED_FILE_MANIFEST = f"""WITH {FIRST_COPY}, {parsed('first_copy')},
per_file AS (
    SELECT file_name, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines,
           count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS rejected
    FROM parsed GROUP BY file_name),
span AS (SELECT file_name, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
         FROM feed_lines GROUP BY file_name),
status AS (SELECT file_name, arg_max(status, batch_id) AS status FROM ingest_log GROUP BY file_name)
SELECT p.file_name, rows, lines, rejected, first_arrived, last_arrived, s.status
FROM per_file p JOIN span USING (file_name) LEFT JOIN status s USING (file_name)"""

ORACLES = {
    "scan_feed": SCAN_FEED,
    "parse_transactions": PARSE_TRANSACTIONS,
    "daily_volume": DAILY_VOLUME,
    "daily_sale": DAILY_SALE,
    "reject_summary": REJECT_SUMMARY,
    "duplicate_lines": DUPLICATE_LINES,
    "late_arrivals": LATE_ARRIVALS,
    "feed_file_manifest": FEED_FILE_MANIFEST,
}
