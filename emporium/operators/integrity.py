"""Referential integrity between the cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.contracts import FOREIGN_KEYS, ForeignKey

VIOLATION = "__violation"


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` is null or matches no parent row (anti join, no multiplying)."""
    return child.join(parent.select(key), on=key, how="left_anti")


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a parent, each kept once however often the parent key repeats."""
    return child.join(parent.select(key), on=key, how="left_semi")


def orphan_counts(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """For each of the six relations, on its own: cleaned child rows with no cleaned parent.

    ``parents`` maps each parent table to its cleaned rows or just their key column.
    """
    parts = [
        find_orphans(children[fk.child], parents[fk.parent], fk.column)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.column).alias("foreign_key"),
            F.lit(fk.parent).alias("parent_table"),
            F.col("orphan_rows").cast("long"),
        )
        for fk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def tag_violations(child: DataFrame, checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Add ``__violation``: the first key column in ``checks`` that has no parent, else null.

    Each check is a left join to the parent's distinct non-null keys, so no child
    row is multiplied and every row is tagged in one pass. The joins run in
    reverse order so the output stays partitioned by the first (usually order) key.
    """
    df = child
    for i, (column, parent) in reversed(list(enumerate(checks))):
        alias = f"__key{i}"
        keys = parent.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()
        keys = keys.withColumn(f"__ok{i}", F.lit(True))
        df = df.join(keys, df[column] == keys[alias], "left").drop(alias)
    tag: Column | None = None
    for i, (column, _) in enumerate(checks):
        missing = F.col(f"__ok{i}").isNull()
        tag = F.when(missing, F.lit(column)) if tag is None else tag.when(missing, F.lit(column))
    return df.withColumn(VIOLATION, tag).drop(*[f"__ok{i}" for i in range(len(checks))])


def missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key`` in ``child`` that no parent row has."""
    return find_orphans(child.select(key).where(F.col(key).isNotNull()).distinct(), parent, key)


def unusual_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` in ``child`` that no parent row has, or several, with ``has_parent``.

    One row for each parent row, or one that says there is none. Only distinct keys are moved.
    """
    side = lambda df, n: df.select(key, F.lit(n).alias("n")).where(F.col(key).isNotNull())
    counts = side(child, 0).unionByName(side(parent, 1)).groupBy(key).agg(F.min("n").alias("least"), F.sum("n").alias("rows"))
    unusual = counts.filter("least = 0 and rows <> 1")
    each = F.explode(F.array_repeat(F.col("rows") > 0, F.greatest("rows", F.lit(1)).cast("int")))
    return unusual.select(key, each.alias("has_parent"))


def join_by_unusual_keys(child: DataFrame, unusual: DataFrame, key: str) -> DataFrame:
    """The rows of ``child`` as an inner join to the parent returns them, without the parent's columns.

    ``unusual`` comes from ``unusual_keys``; every other key has one parent row.
    """
    found = unusual.select(F.col(key).alias("__key"), F.col("has_parent").alias("__found"))
    joined = child.where(F.col(key).isNotNull()).join(found, F.col(key) == F.col("__key"), "left")
    return joined.filter(F.coalesce("__found", F.lit(True))).drop("__key", "__found")


def tag_missing(child: DataFrame, checks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Like ``tag_violations``, but each check comes with its column's ``missing_keys``."""
    df, tag = child, F
    for i, (column, missing) in enumerate(checks):
        df = df.join(missing.select(F.col(column).alias(f"__key{i}")), F.col(column) == F.col(f"__key{i}"), "left")
        tag = tag.when(F.col(column).isNull() | F.col(f"__key{i}").isNotNull(), F.lit(column))
    return df.withColumn(VIOLATION, tag).drop(*[f"__key{i}" for i in range(len(checks))])


def checks_for(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def cascade(children: dict[str, DataFrame], parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tag every cleaned child table against its parents, in cascade order.

    ``parents`` maps each parent table to the key column(s) of its surviving
    rows: cleaned customers, products and sellers, and orders that kept their
    customer. Returns tagged frames for the four child tables; survivors are the
    rows whose ``__violation`` is null.
    """
    return {
        child: tag_violations(children[child], [(fk.column, parents[fk.parent]) for fk in checks_for(child)])
        for child in ("shop_orders", "order_items", "order_payments", "order_reviews")
    }


def violation_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """Violations per relation (6 rows), each row counted against its first failed key.

    One aggregate per child table counts all of its relations at once.
    """
    parts = []
    for child in ("shop_orders", "order_items", "order_payments", "order_reviews"):
        fks = checks_for(child)
        counts = tagged[child].agg(
            *[F.count_if(F.col(VIOLATION) == fk.column).alias(f"__v{i}") for i, fk in enumerate(fks)]
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(fk.child).alias("child_table"),
                        F.lit(fk.column).alias("foreign_key"),
                        F.col(f"__v{i}").cast("long").alias("violations"),
                    )
                    for i, fk in enumerate(fks)
                ]
            )
        )
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)
