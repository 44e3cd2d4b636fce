"""Exact money arithmetic and half-up rounding.

Money arrives as doubles with two decimals. Summing doubles drifts, so amounts are
cast to ``decimal(18,2)`` (exact for two-decimal values), summed as decimals and
only turned back into doubles at the end. Means are rounded with integer
arithmetic on cents, so no intermediate rounding can move a value across a
half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Whole numbers of cents; wide enough for any sum Spark produces from decimal(18,2).
CENTS = "decimal(38,0)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """A two-decimal amount as an exact decimal."""
    return _col(col).cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Exact decimal sum of two-decimal amounts (aggregate; null when there are no values)."""
    return F.sum(money(col))


def sum_2dp(col: Column | str) -> Column:
    """Sum of two-decimal amounts, exact, returned as a double (aggregate)."""
    return exact_sum(col).cast("double")


def mean_2dp_of(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 decimals, exactly.

    ``total`` is an exact decimal with at most two decimals (or a whole number)
    and ``n`` a count. The result is null when ``n`` is 0 or ``total`` is null.
    Rounding is ``(2|c| + n) div 2n`` on whole cents ``c``, so it never depends on
    a rounded intermediate.
    """
    cents = (total * F.lit(100)).cast(CENTS)
    n_dec = n.cast(CENTS)
    q = F.call_function("div", F.abs(cents) * F.lit(2) + n_dec, n_dec * F.lit(2))
    signed = F.when(cents < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast(CENTS) / F.lit(100)).cast(MONEY).cast("double"))


def mean_2dp(col: Column | str) -> Column:
    """Mean of the non-null two-decimal values, exact then rounded half up (aggregate)."""
    c = _col(col)
    return mean_2dp_of(F.sum(money(c)), F.count(c))


def int_mean_2dp(col: Column | str) -> Column:
    """Mean of the non-null integers, rounded half up to 2 decimals (aggregate)."""
    c = _col(col)
    return mean_2dp_of(F.sum(c.cast("long")).cast(CENTS), F.count(c))


def percent_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for counts, rounded half up to 2 decimals; null if whole is 0."""
    return mean_2dp_of(part.cast(CENTS) * F.lit(100), whole)
