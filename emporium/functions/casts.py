"""Casting raw columns to their contract types.

A value that is not valid text for the target type becomes null instead of failing
the job, as ANSI casts would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, TimestampType

from emporium.functions.time import parse_utc_timestamp


def parse_int(text: Column) -> Column:
    """An optionally signed run of digits, after trimming white space, as an int; else null."""
    s = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int"))


def conform_column(col: Column, source: DataType, target: DataType) -> Column:
    """Cast ``col`` from ``source`` to ``target``, turning invalid values into null."""
    if source == target:
        return col
    if isinstance(source, StringType) and isinstance(target, (IntegerType, LongType)):
        return parse_int(col).cast(target)
    if isinstance(source, StringType) and isinstance(target, TimestampType):
        return parse_utc_timestamp(col)
    return col.try_cast(target)
