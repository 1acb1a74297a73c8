"""Calendar helpers: model features of a date and day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def features(day: Column) -> list[Column]:
    """Year, month and day of month of `day` as doubles, the model's features."""
    return [
        F.year(day).cast("double"),
        F.month(day).cast("double"),
        F.dayofmonth(day).cast("double"),
    ]


def day_range(start: Column, end: Column) -> Column:
    """Array of the days d with start <= d < end; empty when start >= end.

    `sequence` would count down for a reversed range, so the guard matters.
    """
    return F.when(
        start < end, F.sequence(start, F.date_sub(end, 1), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal from a date or an ISO string."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from `earlier` to `later`."""
    return F.datediff(later, earlier)
