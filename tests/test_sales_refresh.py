"""The daily sales refresh finds the same sales as the sales fact, and moves nothing for a batch it has seen."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from emporium.operators.integrity import join_by_unusual_keys, unusual_keys
from emporium.operators.marts import daily_sales
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.session import work_dir
from emporium.streaming import incremental
from tests.builders import customer, item, order, product, raw_tables, seller


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_unusual_keys_join_like_parents(spark):
    """Made-up keys: a has one parent row, b two, c none; nulls never match."""
    child = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("c", 4), (None, 5)], "k string, n int")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), ("d",), ("d",), (None,)], "k string")
    unusual = unusual_keys(child, parent, "k")
    assert rows_of(unusual) == [("b", True), ("b", True), ("c", False)]
    assert rows_of(join_by_unusual_keys(child, unusual, "k")) == rows_of(child.join(parent, "k"))


def test_refresh_with_repeated_and_missing_keys(spark, monkeypatch):
    """Made-up tables: ids repeat, lack a parent or are null, and one order has no purchase time."""
    stamped = lambda df: df.withColumn("_ingested_at", F.lit(datetime(2024, 1, 1, tzinfo=timezone.utc)).cast("timestamp"))
    orders = [order("o1", "c1"), order("o1", "c2"), order("o2 ", "c9"), order("o3", None), order("o4", "c2", bought=None)]
    orders += [order("o5", "c1", bought="2022-02-01 10:00:00")]
    items = [item(o, n, p, s) for o in ("o1", "o2", "o3", "o4", " o5", "o9") for n, (p, s) in enumerate([("p1", "s1"), ("p2", "s1"), ("p3", "s1"), ("p1", "s9")])]
    bronze = raw_tables(
        spark,
        customers=[customer("c1"), customer("c1", "u2"), customer("c2")],
        shop_orders=orders,
        order_items=items,
        products=[product("p1"), product("p2"), product("p2", "dog"), product("p2", "fish")],
        sellers=[seller("s1"), seller("s1", "other")],
    )
    bronze |= {name: stamped(bronze[name]) for name in ("shop_orders", "order_items")}
    want = daily_sales(Marts(Layers.from_bronze(spark, bronze)).sales_fact())
    folder = work_dir(spark, "test-refresh")
    refresh = lambda version: incremental.run_incremental_refresh(spark, bronze, f"{folder}/mart", f"{folder}/state", version)
    assert rows_of(refresh("v1")) == rows_of(want)

    days = want.select("sale_date").filter("sale_date is null or sale_date < '2022-02-01'")
    some = incremental.recompute_days(bronze, days, f"{folder}/some")
    assert rows_of(some) == rows_of(want.filter("sale_date is null or sale_date < '2022-02-01'"))

    monkeypatch.setattr(incremental, "recompute_days", lambda *args: 1 / 0)
    assert rows_of(refresh("v2")) == rows_of(want)
