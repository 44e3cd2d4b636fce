"""Refreshing the daily sales mart for only the days that new rows touch.

Bronze orders and items accumulate with an ``_ingested_at`` stamp. A refresh
takes the rows stamped after the last recorded high-water mark, finds the
purchase days they touch (the day of each new order, and the day of the order
of each new item), recomputes those days from all loaded rows, and merges them
into the mart: touched days are replaced, new days inserted, the rest kept.
Replaying a batch recomputes the same days from the same rows, so it changes
nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from emporium.functions.time import utc_day
from emporium.operators.cleansing import clean_order_items, clean_orders
from emporium.operators.facts import revenue
from emporium.operators.integrity import join_by_unusual_keys, unusual_keys
from emporium.operators.marts import daily_sales
from emporium.operators.prefilter import possible_matches
from emporium.plans.layers import Layers
from emporium.sources.sinks import write_parquet


def touched_days(orders: DataFrame, items: DataFrame, since: datetime | None) -> DataFrame:
    """Purchase days touched by order or item rows stamped after ``since``.

    The result has at most one row per calendar day, so it is small whatever
    the size of the tables.
    """
    def new(df: DataFrame) -> DataFrame:
        return df if since is None else df.filter(F.col("_ingested_at") > F.lit(since))

    day = utc_day(F.col("order_purchase_timestamp")).alias("sale_date")
    from_orders = clean_orders(new(orders)).select(day)
    new_item_orders = clean_order_items(new(items)).select("order_id").distinct()
    # A batch touches few orders as a rule, so the others are left out before the join.
    possible = possible_matches(clean_orders(orders).select("order_id", day), new_item_orders, "order_id")
    from_items = possible.join(new_item_orders, "order_id", "left_semi").select("sale_date")
    return from_orders.unionByName(from_items).distinct()


def dated_sales(bronze: dict[str, DataFrame], folder: str, days: DataFrame | None = None) -> DataFrame:
    """``revenue`` and ``order_purchase_timestamp`` of every row of the sales fact, of ``days`` only if given.

    ``bronze`` holds the loaded bronze tables the sales fact needs. An item counts once for each
    row of its order, customer and product, and not without a seller. Nearly every key has
    one parent row, so the others are found first, from the key columns alone, and
    stored under ``folder``. Items and orders then meet in the only join that moves them.
    """
    layers = Layers.from_bronze(bronze["shop_orders"].sparkSession, dict(bronze))
    orders = layers.cleaned("shop_orders").select("order_id", "customer_id", "order_purchase_timestamp")
    items = layers.cleaned("order_items").select("order_id", "product_id", "seller_id", revenue().alias("revenue"))
    if days is not None:
        day = utc_day(F.col("order_purchase_timestamp"))
        orders = orders.join(F.broadcast(days), day.eqNullSafe(days["sale_date"]), "left_semi")

    def unusual(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return write_parquet(unusual_keys(child, parent, key), f"{folder}/unusual_{key}")

    customers = unusual(orders, layers.cleaned("customers"), "customer_id")
    products = unusual(items, layers.silver("products"), "product_id")
    sellers = unusual(items, layers.keys("sellers").distinct(), "seller_id")
    if days is not None:
        items = possible_matches(items, orders, "order_id")
    sold = join_by_unusual_keys(join_by_unusual_keys(items, sellers, "seller_id"), products, "product_id")
    bought = join_by_unusual_keys(orders, customers, "customer_id")
    return sold.select("order_id", "revenue").join(bought.drop("customer_id"), "order_id").drop("order_id")


def recompute_days(bronze: dict[str, DataFrame], days: DataFrame, folder: str) -> DataFrame:
    """Daily sales over all loaded rows, for the purchase days in ``days`` only.

    Orders without a purchase time form a day of their own, whose date is null. ``days`` has
    at most one row per calendar day, a bounded size that is safe to broadcast. Keys that need
    care are stored under ``folder``.
    """
    return daily_sales(dated_sales(bronze, folder, days))


def merge_days(mart: DataFrame, recomputed: DataFrame, days: DataFrame) -> DataFrame:
    """Replace the touched days of ``mart`` with ``recomputed``; keep every other day."""
    kept = mart.join(F.broadcast(days), mart["sale_date"].eqNullSafe(days["sale_date"]), "left_anti")
    return kept.unionByName(recomputed.select(*mart.columns))


def refresh_daily_sales(mart: DataFrame, bronze: dict[str, DataFrame], since: datetime | None, folder: str) -> DataFrame:
    """The mart after merging every order and item row stamped after ``since``; work tables go under ``folder``."""
    days = write_parquet(touched_days(bronze["shop_orders"], bronze["order_items"], since), f"{folder}/days")
    return mart if days.isEmpty() else merge_days(mart, recompute_days(bronze, days, folder), days)


def _records(spark: SparkSession, state_dir: str) -> list[dict]:
    try:
        rows = spark.read.json(state_dir).orderBy("high_water_mark", "version").collect()
    except AnalysisException:
        return []
    return [r.asDict() for r in rows]


def run_incremental_refresh(
    spark: SparkSession, bronze: dict[str, DataFrame], mart_dir: str, state_dir: str, version: str
) -> DataFrame:
    """Merge newly loaded rows into the stored mart; record the version and high-water mark.

    Each refresh writes ``mart_dir/<version>`` and only then appends a record of
    that version with the newest ``_ingested_at`` it has seen. A refresh that
    stops half way leaves the previous record in force and simply runs again;
    the first refresh, with no record, builds the mart in full.
    """
    records = _records(spark, state_dir)
    work = f"{mart_dir}/_work/{uuid.uuid4().hex}"
    if records:
        last = records[-1]
        since = datetime.fromisoformat(last["high_water_mark"]) if last["high_water_mark"] else None
        refreshed = refresh_daily_sales(spark.read.parquet(last["mart"]), bronze, since, work)
    else:
        refreshed = daily_sales(dated_sales(bronze, work))
    path = f"{mart_dir}/{version}"
    refreshed.write.mode("overwrite").parquet(path)
    stamps = bronze["shop_orders"].select("_ingested_at").unionByName(bronze["order_items"].select("_ingested_at"))
    mark = stamps.agg(F.max("_ingested_at")).first()[0]
    record = [(version, path, mark.isoformat() if mark else None)]
    spark.createDataFrame(record, "version string, mart string, high_water_mark string").coalesce(1).write.mode(
        "append"
    ).json(state_dir)
    return spark.read.parquet(path)
