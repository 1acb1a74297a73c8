"""Numeric helpers: finiteness checks and truncation of forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(x: Column) -> Column:
    """True when x is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def truncate_to_long(x: Column) -> Column:
    """x truncated toward zero to bigint; null when not finite or out of range."""
    return F.when(is_finite(x), x.try_cast("bigint"))


def safe_inverse(x: Column) -> Column:
    """1 / x for a positive deviation, else 0 (constant or single-row feature)."""
    return F.when(x > 0, F.lit(1.0) / x).otherwise(F.lit(0.0))
