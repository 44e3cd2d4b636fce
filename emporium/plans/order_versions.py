"""Versions of orders: what changed between two tables, and what was in force when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from emporium.contracts import CONTRACTS
from emporium.functions.text import present
from emporium.operators.bronze import conform_types
from emporium.operators.cleansing import cleaned_columns
from emporium.plans.layers import Layers
from emporium.plans.order_changes import merge_rows
from emporium.session import work_dir

ORDER_COLUMNS = [f.name for f in CONTRACTS["shop_orders"].fields]
COMPARED = [f for f in CONTRACTS["shop_orders"].fields if f.name != "order_id"]


def _as_text(value: Column, kind: DataType) -> Column:
    """A value as text; instants in UTC whatever the session's time zone, with a fraction only if there is one."""
    if not isinstance(kind, TimestampType):
        return value.cast("string")
    seconds = (F.unix_micros(value).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders added, removed or changed from ``old`` to ``new``, a row per changed column.

    Rows are compared as sets per order. Where several different rows share an order id on
    one side and the sets differ, the order is reported once as ambiguous.
    """
    side = lambda df, name: df.select(*ORDER_COLUMNS).distinct().withColumn("side", F.lit(name))
    both = side(old, "old").unionByName(side(new, "new"))
    rows = both.groupBy(*ORDER_COLUMNS).agg(*[F.max(F.col("side") == s).alias(f"in_{s}") for s in ("old", "new")])
    row = F.struct(*[f.name for f in COMPARED])
    orders = rows.groupBy("order_id").agg(
        *[F.count_if(f"in_{s}").alias(f"n_{s}") for s in ("old", "new")],
        *[F.min(F.when(F.col(f"in_{s}"), row)).alias(s) for s in ("old", "new")],
        F.bool_and(F.col("in_old") & F.col("in_new")).alias("equal"),
    )
    changes = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), *[_as_text(F.col(s)[f.name], f.dataType).alias(f"{s}_value") for s in ("old", "new")])
            for f in COMPARED
        ]
    )
    differing = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    kind = (
        F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
        .when((F.col("n_old") > 1) | (F.col("n_new") > 1), "ambiguous").otherwise("changed")
    )
    found = orders.filter("not equal").select("order_id", kind.alias("change_type"), differing.alias("changes"))
    return found.select("order_id", "change_type", F.inline_outer(F.when(F.col("change_type") == "changed", F.col("changes"))))


def order_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the later order changes did to the valid orders of a folder."""
    layers = Layers.from_folder(spark, data_dir)
    stored = layers.bronze("shop_orders").select(*ORDER_COLUMNS, F.lit(None).cast("long").alias("change_id"))
    merged = merge_rows(stored, spark.read.parquet(f"{data_dir}/order_changes.parquet"), "shop_orders")
    after = Layers.from_bronze(spark, {"customers": layers.bronze("customers"), "shop_orders": merged.drop("change_id")})
    return version_diff(layers.silver("shop_orders"), after.silver("shop_orders"))


def _cleaned(orders: DataFrame) -> DataFrame:
    return orders.select(*cleaned_columns("shop_orders"), "_ingested_at", "change_id").filter(present(F.col("order_id")))


def start_history(orders: DataFrame, table: str) -> None:
    """Store the earlier load of orders as their first versions."""
    undated = orders.withColumns({"_ingested_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long")})
    _cleaned(undated).distinct().write.parquet(table)


def add_changes(changes: DataFrame, table: str) -> None:
    """Append the changes that the history does not hold yet. Batches may come in any order, and twice."""
    known = changes.sparkSession.read.parquet(table).select("change_id")
    new = conform_types(changes, CONTRACTS["shop_orders"]).join(known, "change_id", "left_anti").dropDuplicates(["change_id"])
    _cleaned(new).write.mode("append").parquet(table)


def order_history(history: DataFrame) -> DataFrame:
    """Every version of each order with the span in which it was in force.

    ``valid_from`` is null for the earlier load and ``valid_to`` for the last version. A
    change that equals the version before it opens none.
    """
    version = F.sort_array(F.collect_list(F.struct(*ORDER_COLUMNS[1:])))
    versions = history.groupBy("order_id", F.col("_ingested_at").alias("valid_from"), "change_id").agg(version.alias("rows"))
    order = Window.partitionBy("order_id").orderBy("valid_from", "change_id")
    opened = versions.withColumn("before", F.lag("rows").over(order)).filter(~F.col("rows").eqNullSafe(F.col("before")))
    spans = opened.withColumn("valid_to", F.lead("valid_from").over(order))
    return spans.select("order_id", "valid_from", "valid_to", F.inline("rows"))


def as_of(history: DataFrame, instant: str) -> DataFrame:
    """The orders as they were known at ``instant``, from the result of ``order_history``."""
    at = F.lit(instant).cast("timestamp")
    begun, over = F.coalesce(F.col("valid_from") <= at, F.lit(True)), F.coalesce(F.col("valid_to") <= at, F.lit(False))
    return history.filter(begun & ~over).select(*ORDER_COLUMNS)


def order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the orders of a folder and their later changes, and return all versions."""
    table = f"{work_dir(spark, 'order-history')}/versions"
    start_history(Layers.from_folder(spark, data_dir).bronze("shop_orders"), table)
    add_changes(spark.read.parquet(f"{data_dir}/order_changes.parquet"), table)
    return order_history(spark.read.parquet(table))
