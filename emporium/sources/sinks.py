"""Writers. Every writer replaces its target as a whole and returns what it wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    With ``partition_by``, later filters on those columns prune whole folders. Most of what the
    tables hold are long keys, which zstd stores in about half the space of Spark's default.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
