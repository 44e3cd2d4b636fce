"""Dashboard reports over the marts: shares, recent series, leaderboards, KPI rows.

Top-n lists are taken with ``orderBy().limit(n)`` (a top-k) before any ranking
window, so an unpartitioned window only ever sees n rows. Shares divide by a
one-row total joined alongside rather than by a window over the whole mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import percent_2dp
from emporium.functions.text import first_upper


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 as ``rank``."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_share(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``percent`` = 100 * count / total count, rounded half up to 2 decimals."""
    total = df.agg(F.sum(count_col).alias("__total"))
    return df.crossJoin(total).withColumn("percent", percent_2dp(F.col(count_col), F.col("__total"))).drop("__total")


def segment_mix(clv: DataFrame, n: int = 50) -> DataFrame:
    """Segments among the top ``n`` customers by lifetime value, with counts and percent."""
    top = clv.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_unique_id").asc_nulls_last()).limit(n)
    counts = top.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return with_share(counts, "customer_count")


def repeat_share(stats: DataFrame) -> DataFrame:
    """Repeat and one-time customers as a percent of all customers with orders."""
    return with_share(stats.select("is_repeat_customer", "customer_count"), "customer_count")


def payment_share(dist: DataFrame) -> DataFrame:
    """Each payment type's share of transactions (not of value), with a display label."""
    rows = dist.select(
        "payment_type", first_upper(F.col("payment_type")).alias("label"), "transaction_count"
    )
    return with_share(rows, "transaction_count")


def recent_series(mart: DataFrame, key: str, label_format: str, n: int) -> DataFrame:
    """The latest ``n`` periods that have sales, oldest first, labelled for a chart."""
    latest = mart.orderBy(F.col(key).desc_nulls_last()).limit(n)
    return latest.select(
        key, F.date_format(F.col(key), label_format).alias("label"), "total_revenue", "total_orders"
    ).orderBy(key)


def recent_trend(daily: DataFrame, n: int = 60) -> DataFrame:
    return recent_series(daily, "sale_date", "MM-dd", n)


def recent_monthly_trend(monthly: DataFrame, n: int = 24) -> DataFrame:
    return recent_series(monthly, "sale_month", "yyyy-MM", n)


PRODUCT_COLUMNS = ("product_id", "product_category_name_english", "units_sold", "total_revenue", "avg_unit_price")
# Ties end on the full key of the product marts, so ranks are stable even when a
# product id repeats with different categories.
def product_key_order() -> list[Column]:
    return [F.col("product_id").asc_nulls_last(), F.col("product_category_name_english").asc_nulls_last()]


def product_leaderboard(performance: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` products by revenue, numbered from 1."""
    order = [F.col("total_revenue").desc_nulls_last(), *product_key_order()]
    ranked = top_n(performance, order, n)
    return ranked.select("rank", *PRODUCT_COLUMNS)


def worst_selling_products(performance: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` products with the fewest units among products with sales, numbered from 1."""
    order = [F.col("units_sold").asc_nulls_last(), F.col("total_revenue").asc_nulls_last(), *product_key_order()]
    return top_n(performance, order, n).select("rank", *PRODUCT_COLUMNS)


def board(name: str, mart: DataFrame, value: str, descending: bool, keys: Sequence[str], n: int, item: Column) -> DataFrame:
    """One leaderboard: ``n`` rows of ``mart`` by ``value`` (nulls last), ties by key."""
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [first, *[F.col(k).asc_nulls_last() for k in keys]]
    return top_n(mart, order, n).select(
        F.lit(name).alias("board"), "rank", item.alias("item"), F.col(value).cast("double").alias("value")
    )


def dashboard_leaderboards(
    categories: DataFrame,
    states: DataFrame,
    cities: DataFrame,
    customers: DataFrame,
    delivery: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Every dashboard top-n list in one table of (board, rank, item, value)."""
    boards = [
        board("categories", categories, "total_revenue", True, ["product_category_name_english"], 12,
              F.col("product_category_name_english")),
        board("states", states, "total_revenue", True, ["customer_state"], 10, F.col("customer_state")),
        board("cities", cities, "customer_count", True, ["customer_city", "customer_state"], 10,
              F.concat(F.col("customer_city"), F.lit(", "), F.col("customer_state"))),
        board("customers", customers, "lifetime_value", True, ["customer_unique_id"], 20, F.col("customer_unique_id")),
        board("fastest_states", delivery, "avg_delivery_duration_days", False, ["customer_state"], 15,
              F.col("customer_state")),
        board("fastest_sellers", sellers, "avg_shipping_duration_days", False, ["seller_id"], 20, F.col("seller_id")),
    ]
    return reduce(DataFrame.unionByName, boards)


# KPI labels, in display order, with the KPI column each shows.
KPI_METRICS: tuple[tuple[str, str], ...] = (
    ("Total Revenue", "total_revenue"),
    ("Total Orders", "total_orders"),
    ("Total Customers", "total_customers"),
    ("Total Sellers", "total_sellers"),
    ("Total Products", "total_products"),
    ("Avg Delivery Time", "average_delivery_time_days"),
    ("Avg Review Score", "average_review_score"),
)


def kpi_summary(kpis: DataFrame) -> DataFrame:
    """The KPI row as seven (position, metric, value) rows; no rows for an empty mart."""
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
            for i, (label, col) in enumerate(KPI_METRICS)
        ]
    )
    return kpis.select(F.explode(entries).alias("m")).select("m.position", "m.metric", "m.value")


# Approximate summaries --------------------------------------------------------------


def approx_distinct_customers_by_state(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying persons per state, next to the exact item count.

    The sketch is merged map-side, so a state holding most rows costs no more
    shuffle than a small one.
    """
    return fact.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("total_items"),
    )


def approx_delivery_time_quantiles(orders_customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (rank error n/accuracy)."""
    values = orders_customers.filter(F.col("delivery_duration_days").isNotNull())
    q = F.percentile_approx("delivery_duration_days", [0.5, 0.9], accuracy)
    return values.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("__q")
    ).select(
        "customer_state",
        "delivered_orders",
        F.col("__q")[0].alias("p50_days"),
        F.col("__q")[1].alias("p90_days"),
    )
