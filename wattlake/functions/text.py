"""Text cleaning expressions for published lookups and free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_MARK = "-"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def mark_blank(c: Column, mark: str = BLANK_MARK) -> Column:
    """Stripped text, with NULL, empty and all-space cells replaced by a mark."""
    v = strip(c)
    return F.when(v.isNull() | (v == ""), F.lit(mark)).otherwise(v)
