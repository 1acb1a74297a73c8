"""Validation and parsing of raw `sku,date,amount` sale lines as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.functions.text import strip_spaces

# A date is a four-digit year, a 1-2 digit month and a 1-2 digit day joined by
# ASCII hyphens, from year 1 on; the parse below then rejects impossible calendar days.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# An amount is an optionally signed plain decimal with at most four decimals.
AMOUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,4})?\z"
AMOUNT_TYPE = "decimal(18,4)"

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("too_few_fields", "empty_sku", "bad_date", "bad_amount")


def split_fields(raw: Column | str) -> Column:
    """Split on every comma, keeping empty fields at both ends (no quoting)."""
    return F.split(_col(raw), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line, or null when the line is shorter."""
    return F.get(fields, position - 1)


def parse_date(text: Column) -> Column:
    """The calendar date written in `text`, or null when it is not a real date."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """The decimal amount written in `text`, trimmed, or null when it is not one.

    Hardly any text needs trimming, which takes longer than the rest, so it is first read as it is.
    """
    plain = lambda t: F.when(t.rlike(AMOUNT_TEXT), t.try_cast(AMOUNT_TYPE))
    return F.coalesce(plain(text), plain(strip_spaces(text)))


def parsed_line(raw: Column | str) -> Column:
    """A struct `sku, sale_date, amount, reject_reason` for one raw line; see `checked_line`."""
    fields = split_fields(raw)
    return checked_line(fields, parse_date(field(fields, 2)), parse_amount(field(fields, 3)))


def checked_line(fields: Column, sale_date: Column, amount: Column) -> Column:
    """A struct `sku, sale_date, amount, reject_reason` from a line's fields and the values read from them.

    The values are set only for accepted lines; the reason is the first check
    that fails, or null for an accepted line.
    """
    sku = field(fields, 1)
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(sku == "", F.lit("empty_sku"))
        .when(sale_date.isNull(), F.lit("bad_date"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, sku).alias("sku"),
        F.when(ok, sale_date).alias("sale_date"),
        F.when(ok, amount).alias("amount"),
        reason.alias("reject_reason"),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
