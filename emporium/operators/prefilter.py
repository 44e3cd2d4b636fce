"""Telling most rows without a match from the rest before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A code's first 20 bits choose one of as many words at most, its last 6 a bit of that word.
WORD_SHIFT = 44
_BIT = "cast({} & 63 AS int)"


def with_possible_match(rows: DataFrame, keys: DataFrame, code: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: false only where ``keys`` lacks the row's ``code``.

    ``code`` is a column of both, a well mixed 64-bit hash. Every task gets a table of
    bits whose size is bounded however many keys there are. With tens of millions of them,
    more rows than have a match are flagged.
    """
    word: Column = F.shiftright(code, WORD_SHIFT)
    bits = keys.groupBy(word.alias("__word")).agg(F.expr(f"bit_or(shiftleft(1L, {_BIT.format(code)}))").alias("__bits"))
    found = rows.join(F.broadcast(bits), word == F.col("__word"), "left")
    held = F.expr(f"coalesce(getbit(__bits, {_BIT.format(code)}) = 1, false)")
    return found.withColumn(flag, held).drop("__word", "__bits")


def possible_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` has a value that ``keys`` lacks."""
    code = F.xxhash64(column).alias("__code")
    flagged = with_possible_match(rows.select("*", code), keys.select(code), "__code", "__possible")
    return flagged.filter("__possible").drop("__code", "__possible")
