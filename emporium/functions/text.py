"""Text rules shared by the cleansing steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Carriage return, line feed and tab: runs of these are flattened to one space.
LINE_BREAKS = r"[\r\n\t]+"


def trim_spaces(col: Column) -> Column:
    """Drop leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col)


def flatten_line_breaks(col: Column) -> Column:
    """Each run of CR, LF or tab becomes one space, with no trim after; null becomes ''."""
    return F.coalesce(F.regexp_replace(col, LINE_BREAKS, " "), F.lit(""))


def present(col: Column) -> Column:
    """True when a key is neither null nor the empty string."""
    return col.isNotNull() & (col != F.lit(""))


def first_upper(col: Column) -> Column:
    """First character upper-cased, the rest unchanged ('credit_card' -> 'Credit_card')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))
