"""Analyses across orders, items, payments, reviews and places.

Rows are summed per order, seller or person before they are joined, so a key with very
many rows reaches a join as few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import CENTS, exact_sum, mean_2dp_of, money, percent_2dp
from emporium.functions.time import utc_day, utc_month
from emporium.operators.facts import order_values

EARTH_RADIUS_KM = 6371.0
LETTERS = r"\p{L}+"


def payment_settlement(order_ids: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid for it.

    A total is null when the order has no items or no payments, and then counts as 0 in
    the difference. Repeated order ids give one row.
    """
    paid = payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))
    joined = order_ids.select("order_id").distinct().join(order_values(items), "order_id", "left").join(paid, "order_id", "left")
    none = money(F.lit(0))
    difference = F.coalesce("paid", none) - F.coalesce("order_value", none)
    return joined.select(
        "order_id",
        F.col("order_value").cast("double").alias("items_total"),
        F.col("paid").cast("double").alias("paid_total"),
        difference.cast("double").alias("difference"),
        F.when(difference == 0, "MATCH").otherwise("MISMATCH").alias("status"),
    )


def _distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def shipping_lanes(items: DataFrame, orders_customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distance, freight and delivery time from each seller state to each customer state.

    A zip prefix lies at the mean of its coordinates. Items from or to a prefix without
    any count in everything but the distance.
    """
    place = geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )
    at = lambda side: place.select(
        F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"),
        F.col("lat").alias(f"{side}_lat"),
        F.col("lng").alias(f"{side}_lng"),
    )
    orders = orders_customers.select("order_id", "customer_zip_code_prefix", "customer_state", "delivery_duration_days")
    per_seller = (
        items.select("order_id", "seller_id", "freight_value")
        .join(orders, "order_id")
        .groupBy("seller_id", "customer_zip_code_prefix", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            exact_sum("freight_value").alias("freight"),
            exact_sum("delivery_duration_days").alias("days"),
            F.count("delivery_duration_days").alias("delivered"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("items", "freight", "days", "delivered")]
    routes = (
        per_seller.join(sellers.select("seller_id", "seller_zip_code_prefix", "seller_state"), "seller_id")
        .groupBy("seller_state", "seller_zip_code_prefix", "customer_state", "customer_zip_code_prefix")
        .agg(*sums)
        .join(at("seller"), "seller_zip_code_prefix", "left")
        .join(at("customer"), "customer_zip_code_prefix", "left")
        .withColumn("km", _distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")]))
    )
    located = F.sum(F.when(F.col("km").isNotNull(), F.col("items")))
    return routes.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"),
        (F.sum(F.col("km") * F.col("items")) / located).alias("avg_distance_km"),
        mean_2dp_of(F.sum("freight"), F.sum("items")).alias("avg_freight_value"),
        mean_2dp_of(F.sum("days"), F.sum("delivered")).alias("avg_delivery_duration_days"),
    )


def customer_cohorts(customer_orders: DataFrame) -> DataFrame:
    """How many persons of each first-purchase month buy again in later months.

    A person is reduced to the set of months with purchases, which the calendar bounds.
    Purchases without a time are left out.
    """
    bought = customer_orders.filter(F.col("order_purchase_timestamp").isNotNull())
    months = bought.groupBy("customer_unique_id").agg(F.collect_set(utc_month(F.col("order_purchase_timestamp"))).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    return active.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        since.cast("int").alias("months_since_first"),
        "cohort_size",
        "active_customers",
        percent_2dp(F.col("active_customers"), F.col("cohort_size")).alias("retention_percent"),
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance.

    Several units of a product in an order count once. Every pair that occurs is returned.
    """
    baskets = items.select("order_id", "product_id").distinct()
    n_orders = baskets.agg(F.count_distinct("order_id").alias("n_orders"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    side = lambda df, s: df.withColumnsRenamed({"product_id": f"product_{s}", "orders": f"orders_{s}"})
    pairs = (
        side(baskets, "a")
        .join(side(baskets, "b"), "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    lift = F.col("orders_together") * F.col("n_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(side(orders, "a"), "product_a")
        .join(side(orders, "b"), "product_b")
        .crossJoin(F.broadcast(n_orders))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score per day of delay against the promised date; early is negative."""
    scores = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(F.col("review_score").cast("long")).alias("score")
    )
    days = F.datediff(utc_day(F.col("order_delivered_customer_date")), utc_day(F.col("order_estimated_delivery_date")))
    dated = orders.select("order_id", days.alias("days_late")).filter("days_late is not null")
    return (
        dated.join(scores, "order_id")
        .groupBy("days_late")
        .agg(
            F.sum("reviews").alias("reviews"),
            mean_2dp_of(F.sum("score").cast(CENTS), F.sum("reviews")).alias("avg_review_score"),
        )
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Reviews that use each word, and their mean score.

    A word is a run of letters in the title or the message, without regard to case.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), F.lower))
    return (
        reviews.select("review_score", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            mean_2dp_of(F.sum(F.col("review_score").cast("long")).cast(CENTS), F.count("review_score")).alias("avg_review_score"),
        )
    )
