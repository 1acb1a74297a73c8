"""Helpers that compare a Spark result with rows from DuckDB as unordered multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "feed_lines", "txn_records", "products", "saved_models", "saved_scalers",
    "forecast_store", "forecast_requests", "forecast_writes", "ingest_log",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{round(v, 4):+.4e}")
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    return (1, str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    return a == b


def diff_rows(spark_rows, duck, tol: float = 1e-6, key_cols: int | None = None) -> list[str]:
    """Differences between two row lists, matched after sorting on the leading columns."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in duck]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    k = key_cols or (len(a[0]) if a else 0)

    def order(r):
        return tuple(_key(x) for x in r[:k]) + tuple(_key(x) for x in r[k:])

    a.sort(key=order)
    b.sort(key=order)
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            problems.append(f"spark={x} duckdb={y}")
            if len(problems) > 10:
                break
    return problems
