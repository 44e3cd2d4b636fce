"""Profiles of raw tables: sizes, column lists and missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.numeric import percent_2dp


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, column count and column names (in file order) of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per table; each count is a metadata-only scan of Parquet."""
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def profile_missing_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: nulls and their share of all rows (empty strings are not missing).

    One pass over the table computes every column's count at once; the wide row
    is then unpivoted into one row per column.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("m"),
    )
    return stacked.select(
        F.lit(name).alias("table_name"),
        F.col("m.column_name").alias("column_name"),
        F.col("m.missing").cast("long").alias("missing_count"),
        F.coalesce(percent_2dp(F.col("m.missing"), F.col("__rows")), F.lit(0.0)).alias("missing_percentage"),
    )


def profile_missing(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value profile of every column of every table."""
    return reduce(DataFrame.unionByName, [profile_missing_table(n, df) for n, df in tables.items()])
