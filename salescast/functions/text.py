"""Text normalisation of product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space, Unicode spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(s: Column) -> Column:
    """`s` without surrounding white space."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def normalise_sku(s: Column) -> Column:
    """A product code trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_spaces(s))


def normalise_category(s: Column) -> Column:
    """A category trimmed and lower-cased; null stays null."""
    return F.lower(strip_spaces(s))
