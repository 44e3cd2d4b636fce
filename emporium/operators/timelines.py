"""Analyses along time: versions in force, orders under way, intervals, trends and waiting times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import exact_sum
from emporium.functions.text import present, trim_spaces
from emporium.functions.time import utc_day, utc_month
from emporium.operators.running import running

# Later than any date in the data: the end of what has not ended.
FOREVER = "9999-12-31 00:00:00Z"


def item_changes_as_of_order(item_changes: DataFrame, order_changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item change with the order's status as it was known when the change arrived.

    The newest order change up to that instant decides, then the first load ``orders``, if
    its rows of the order agree. Both kinds of change are laid on one time line per order,
    where each item change takes the last order change before it.
    """
    order_id = trim_spaces(F.col("order_id")).alias("order_id")
    status = F.lower(trim_spaces(F.col("order_status")))
    at = F.col("_ingested_at").alias("at")
    versions = order_changes.select(
        order_id, at, F.lit(0).alias("kind"), "change_id", F.lit(None).cast("int").alias("order_item_id"),
        F.struct(F.col("change_id").alias("order_change_id"), status.alias("order_status")).alias("version"),
    )
    changes = item_changes.select(
        order_id, at, F.lit(1).alias("kind"), "change_id", "order_item_id",
        F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
    )
    named = versions.unionByName(changes).filter(present(F.col("order_id"))).withColumn("month", utc_month(F.col("at")))
    known = running(named, ["order_id"], "month", ["at", "kind", "change_id"], {}, {"known": "version"}).filter("kind = 1")
    columns = ["change_id", "order_id", "order_item_id", "known"]
    unnamed = changes.filter(~F.coalesce(present(F.col("order_id")), F.lit(False))).withColumnRenamed("version", "known")

    first = orders.select(order_id, status.alias("status")).filter(present(F.col("order_id"))).groupBy("order_id").agg(
        F.when((F.min("status") == F.max("status")) & (F.count("status") == F.count(F.lit(1))), F.min("status")).alias("first_status")
    )
    return known.select(columns).join(first, "order_id", "left").unionByName(unnamed.select(columns), allowMissingColumns=True).select(
        "change_id",
        "order_id",
        "order_item_id",
        F.col("known.order_change_id").alias("order_change_id"),
        F.when(F.col("known").isNull(), F.col("first_status")).otherwise(F.col("known.order_status")).alias("order_status"),
    )


def _merged_spans(spans: Column) -> Column:
    """Time spans without overlap that cover the same instants; ``spans`` is sorted."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, F.array().cast("array<struct<start:timestamp,end:timestamp>>"), add)


def seller_orders_in_transit(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How many other orders of the seller are under way when an order comes in.

    An order is under way from its handover to the carrier until its delivery. Handovers
    add one to the seller's count, deliveries take one away, and each purchase reads it.
    """
    handed, arrived = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    lost = F.coalesce(F.col("order_status") == "delivered", F.lit(False)) & arrived.isNull()
    end = F.coalesce(arrived, F.lit(FOREVER).cast("timestamp"))
    span = F.when(handed.isNotNull() & ~lost & (end > handed), F.struct(handed.alias("start"), end.alias("end")))
    per_order = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("bought"), F.sort_array(F.collect_list(span)).alias("spans")
    )
    under_way = per_order.select("order_id", "bought", _merged_spans(F.col("spans")).alias("spans"))
    pairs = items.select("seller_id", "order_id").distinct().join(under_way, "order_id")

    event = lambda at, kind, step: F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(step).alias("step"))
    moves = F.flatten(F.transform("spans", lambda s: F.array(event(s["start"], 0, 1), event(s["end"], 0, -1))))
    purchase = F.when(F.col("bought").isNotNull(), F.array(event(F.col("bought"), 1, 0))).otherwise(F.array().cast("array<struct<at:timestamp,kind:int,step:int>>"))
    own = F.exists("spans", lambda s: (s["start"] <= F.col("bought")) & (F.col("bought") < s["end"]))
    events = pairs.select("seller_id", "order_id", own.cast("int").alias("own"), F.inline(F.concat(moves, purchase)))
    counted = running(
        events.withColumn("month", utc_month(F.col("at"))), ["seller_id"], "month", ["at", "kind", "order_id", "step"], {"open": "step"}, {}
    )
    return counted.filter("kind = 1").select(
        "seller_id", "order_id", F.col("at").alias("order_purchase_timestamp"), (F.col("open") - F.col("own")).alias("orders_in_transit")
    )


def purchase_intervals(customer_orders: DataFrame) -> DataFrame:
    """Each person's purchases in order, with the calendar days since the one before."""
    bought = (
        customer_orders.filter("order_purchase_timestamp is not null")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_purchase_timestamp").alias("order_purchase_timestamp"))
        .withColumns({"month": utc_month(F.col("order_purchase_timestamp")), "day": utc_day(F.col("order_purchase_timestamp")), "one": F.lit(1)})
    )
    order = ["order_purchase_timestamp", "order_id"]
    numbered = running(bought, ["customer_unique_id"], "month", order, {"purchase_number": "one"}, {"previous": "day"})
    return numbered.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "purchase_number", F.datediff("day", "previous").alias("days_since_previous")
    )


def rolling_category_sales(fact: DataFrame, days: int = 28) -> DataFrame:
    """Revenue of each category over the last ``days`` calendar days, beside the ones before them.

    Sales are summed per day first; the windows then span days, whether or not they had sales.
    """
    daily = (
        fact.filter("order_purchase_timestamp is not null")
        .groupBy("product_category_name_english", utc_day(F.col("order_purchase_timestamp")).alias("sale_date"))
        .agg(exact_sum("revenue").alias("revenue"))
    )
    by_day = Window.partitionBy("product_category_name_english").orderBy(F.unix_date("sale_date"))
    recent, previous = by_day.rangeBetween(1 - days, 0), by_day.rangeBetween(1 - 2 * days, -days)
    return daily.select(
        "product_category_name_english",
        "sale_date",
        F.sum("revenue").over(recent).cast("double").alias(f"revenue_{days}_days"),
        F.coalesce(F.sum("revenue").over(previous), F.lit(0)).cast("double").alias(f"revenue_previous_{days}_days"),
    )


def sales_cube(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders by state, category and month, with every subtotal.

    Rows are summed per order first, so the eight groupings see each order few times.
    """
    dimensions = {"customer_state": "state", "product_category_name_english": "category", "sale_month": "month"}
    per_order = (
        fact.withColumn("sale_month", utc_month(F.col("order_purchase_timestamp")))
        .groupBy(*dimensions, "order_id")
        .agg(exact_sum("revenue").alias("revenue"))
    )
    return per_order.cube(*dimensions).agg(
        *[(F.grouping(c) == 1).alias(f"{short}_is_total") for c, short in dimensions.items()],
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def delivery_survival(orders_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of a state's orders still undelivered after each number of days.

    The product-limit estimate: open orders count as waiting for as long as they were
    followed, up to the latest date in ``orders``, instead of being left out.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    status = F.coalesce("order_status", F.lit(""))
    known = arrived.isNotNull() | (status != "delivered")
    used = orders_customers.filter(
        bought.isNotNull() & ~status.isin("canceled", "unavailable") & known & F.coalesce(arrived >= bought, F.lit(True))
    )
    latest = orders.agg(utc_day(F.greatest(F.max(bought), F.max(arrived))).alias("latest"))
    until = F.coalesce(utc_day(arrived), F.col("latest"))
    daily = (
        used.crossJoin(F.broadcast(latest))
        .groupBy("customer_state", F.datediff(until, utc_day(bought)).alias("days"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count(arrived).alias("delivered"))
    )
    by_day = Window.partitionBy("customer_state").orderBy("days")
    waiting = daily.withColumn("at_risk", F.sum("orders").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    left = waiting.filter("delivered > 0").withColumn("stays", 1 - F.col("delivered") / F.col("at_risk"))
    share = F.when(F.min("stays").over(by_day) > 0, F.exp(F.sum(F.when(F.col("stays") > 0, F.ln("stays"))).over(by_day))).otherwise(0.0)
    return left.select("customer_state", "days", "at_risk", "delivered", share.alias("undelivered_share"))
