"""Running totals and last known values along time, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], bucket: str, order: list[str], sums: dict[str, str], last: dict[str, str]) -> DataFrame:
    """``rows`` with folds over all earlier rows of their key.

    ``sums`` maps new columns to columns that are added up to and including each row;
    ``last`` maps new columns to columns whose latest value before the row is taken, nulls
    passed over. ``order`` sorts the rows of a key, and ``bucket`` must rise with it; neither
    keys nor buckets may be null.

    Each key is folded bucket by bucket first, so that a task sorts the rows of one bucket
    and learns of the earlier ones from their totals, however many rows a key has.
    """
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))
    totals = [F.sum(c).alias(f"__{n}") for n, c in sums.items()] + [F.max(known(c)).alias(f"__{n}") for n, c in last.items()]
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, bucket).agg(*totals).select(
        *keys,
        bucket,
        *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}") for n in sums],
        *[F.max(f"__{n}").over(earlier).alias(f"__{n}") for n in last],
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = within.rowsBetween(Window.unboundedPreceding, -1)

    def latest(name: str, column: str) -> Column:
        return F.coalesce(F.last(column, ignorenulls=True).over(before), F.col(f"__{name}")["value"])

    folded = rows.join(carried, [*keys, bucket]).withColumns(
        {n: F.sum(c).over(so_far) + F.col(f"__{n}") for n, c in sums.items()} | {n: latest(n, c) for n, c in last.items()}
    )
    return folded.drop(*[f"__{n}" for n in [*sums, *last]])
