"""Merging later versions of orders and items, and keeping the sales marts current.

The stored tables hold the newest version of every row. A batch of changes replaces the
rows it names, and only the days, weeks, months and years that these orders belong to,
before or after the change, are computed again. The highest change id decides, so the order
of batches does not matter and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import CONTRACTS
from emporium.functions.numeric import sum_2dp
from emporium.functions.text import present, trim_spaces
from emporium.functions.time import utc_day
from emporium.operators.bronze import conform_types
from emporium.operators.marts import daily_sales
from emporium.plans.layers import Layers
from emporium.plans.versions import current, new_folder, put_in_force
from emporium.session import work_dir
from emporium.streaming.incremental import dated_sales, merge_days, recompute_days

TABLES = {"shop_orders": ("order_id",), "order_items": ("order_id", "order_item_id")}
MARTS = {"day": "daily_sales", "week": "weekly_sales", "month": "monthly_sales", "year": "yearly_sales"}


def _columns(table: str) -> list[str]:
    return [f.name for f in CONTRACTS[table].fields]


def merge_rows(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """``stored`` with the newest change of each key in place of all earlier rows of it.

    ``stored`` has the table's columns and ``change_id``, null in rows of the first load.
    Changes without an order id are ignored.
    """
    columns = [*_columns(table), "change_id"]
    keys = {f"__{k}": trim_spaces(F.col(k)) if k == "order_id" else F.col(k) for k in TABLES[table]}
    changed = stored.filter("change_id is not null").select(columns).unionByName(
        conform_types(changes, CONTRACTS[table]).select(columns)
    )
    newest = (
        changed.filter(present(trim_spaces(F.col("order_id"))))
        .groupBy(*[c.alias(k) for k, c in keys.items()])
        .agg(F.max_by(F.struct(*columns), "change_id").alias("row"))
    )
    first_load = stored.filter("change_id is null").withColumns(keys)
    return first_load.join(newest, list(keys), "left_anti").select(columns).unionByName(newest.select("row.*"))


def _roll_up(daily: DataFrame, grain: str) -> DataFrame:
    period = F.trunc("sale_date", grain).alias("sale_date")
    return daily.groupBy(period).agg(sum_2dp("total_revenue").alias("total_revenue"), F.sum("total_orders").alias("total_orders"))


def _finish(spark: SparkSession, root: str, folder: str, mark: str | None) -> DataFrame:
    put_in_force(spark, root, folder, mark)
    parts = [
        spark.read.parquet(f"{folder}/{mart}").select(
            F.lit(grain).alias("grain"), F.col("sale_date").alias("period_start"), "total_revenue", "total_orders"
        )
        for grain, mart in MARTS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def first_load(bronze: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the orders and items as they are, with the four sales marts over them."""
    spark, folder = bronze["shop_orders"].sparkSession, new_folder(root)
    stored = dict(bronze)
    for table in TABLES:
        rows = bronze[table].select(*_columns(table), F.lit(None).cast("long").alias("change_id"))
        rows.write.parquet(f"{folder}/{table}")
        stored[table] = spark.read.parquet(f"{folder}/{table}").drop("change_id")
    daily_sales(dated_sales(stored, f"{folder}/_work")).write.parquet(f"{folder}/{MARTS['day']}")
    daily = spark.read.parquet(f"{folder}/{MARTS['day']}")
    for grain in ("week", "month", "year"):
        _roll_up(daily, grain).write.parquet(f"{folder}/{MARTS[grain]}")
    return _finish(spark, root, folder, None)


def merge_changes(bronze: dict[str, DataFrame], changes: dict[str, DataFrame], root: str) -> DataFrame:
    """Merge a batch of order and item changes into the version stored under ``root``.

    ``bronze`` holds the other tables of the sales fact, ``changes`` the batch by table
    name. Returns the four marts, one row per grain and period.
    """
    spark = changes["shop_orders"].sparkSession
    before, folder = current(spark, root), new_folder(root)
    old = lambda table: spark.read.parquet(f"{before['folder']}/{table}")
    stored = dict(bronze)
    for table in TABLES:
        merge_rows(old(table), changes[table], table).write.parquet(f"{folder}/{table}")
        stored[table] = spark.read.parquet(f"{folder}/{table}").drop("change_id")

    order_id = trim_spaces(F.col("order_id")).alias("__order_id")
    touched = changes["shop_orders"].select(order_id).unionByName(changes["order_items"].select(order_id)).distinct()
    day = utc_day(F.col("order_purchase_timestamp")).alias("sale_date")
    dated = lambda orders: orders.select(order_id, day)
    days = dated(old("shop_orders")).unionByName(dated(stored["shop_orders"])).join(touched, "__order_id", "left_semi")
    days.select("sale_date").distinct().write.parquet(f"{folder}/touched_days")
    days = spark.read.parquet(f"{folder}/touched_days")

    merge_days(old(MARTS["day"]), recompute_days(stored, days, f"{folder}/_work"), days).write.parquet(f"{folder}/{MARTS['day']}")
    daily = spark.read.parquet(f"{folder}/{MARTS['day']}")
    for grain in ("week", "month", "year"):
        periods = days.select(F.trunc("sale_date", grain).alias("sale_date")).distinct()
        in_periods = daily.join(
            F.broadcast(periods), F.trunc(daily["sale_date"], grain).eqNullSafe(periods["sale_date"]), "left_semi"
        )
        merge_days(old(MARTS[grain]), _roll_up(in_periods, grain), periods).write.parquet(f"{folder}/{MARTS[grain]}")

    stamps = changes["shop_orders"].select("_ingested_at").unionByName(changes["order_items"].select("_ingested_at"))
    newest = stamps.agg(F.date_format(F.max("_ingested_at"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")).first()[0]
    return _finish(spark, root, folder, max(filter(None, [newest, before["high_water_mark"]]), default=None))


def arrived_since(changes: DataFrame, high_water_mark: str | None) -> DataFrame:
    """Changes stamped at or after the mark; merging those at the mark again does no harm."""
    return changes if high_water_mark is None else changes.filter(F.col("_ingested_at") >= F.lit(high_water_mark).cast("timestamp"))


def order_change_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's orders and items, then merge the changes that arrived after them."""
    root = work_dir(spark, "order-changes")
    layers = Layers.from_folder(spark, data_dir)
    names = ("customers", "shop_orders", "order_items", "products", "sellers", "category_translation")
    bronze = {name: layers.bronze(name) for name in names}
    first_load(bronze, root)
    mark = current(spark, root)["high_water_mark"]
    arrived = lambda name: arrived_since(spark.read.parquet(f"{data_dir}/{name}.parquet"), mark)
    return merge_changes(bronze, {"shop_orders": arrived("order_changes"), "order_items": arrived("item_changes")}, root)
