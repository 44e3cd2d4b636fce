"""Serving queries: ordered, paged reads of the marts.

A page is ``orderBy(...).offset(...).limit(...)``, which Spark runs as a top-k
(each task keeps only offset + limit rows), so memory grows with the page, not
the mart. Every order ends with the mart's key so equal values page stably, and
nulls sort last in every direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LIMIT = 500


def page_bounds(page: int = 1, limit: int = 50) -> tuple[int, int]:
    """``(offset, limit)`` for a 1-based page; rejects page < 1 and limit outside 1..500."""
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    return (page - 1) * limit, limit


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, limit: int = 50) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of ``df`` in ``order``."""
    offset, limit = page_bounds(page, limit)
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def serve_daily_sales(daily: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    return paginate(daily, [F.col("sale_date").desc_nulls_last()], page, limit)


def serve_monthly_sales(monthly: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    return paginate(monthly, [F.col("sale_month").desc_nulls_last()], page, limit)


def serve_sales_by_state(by_state: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    return paginate(by_state, [F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()], page, limit)


def serve_customer_segments(clv: DataFrame, segment: str = "", page: int = 1, limit: int = 50) -> DataFrame:
    """Customers by lifetime value; ``segment`` matches exactly and case-sensitively, '' means all."""
    rows = clv.filter(F.col("customer_segment") == F.lit(segment)) if segment else clv
    return paginate(rows, [F.col("lifetime_value").desc_nulls_last(), F.col("customer_unique_id").asc_nulls_last()], page, limit)


def serve_top_cities(cities: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    order = [F.col("customer_count").desc_nulls_last(), F.col("customer_city").asc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    return paginate(cities, order, page, limit)


def serve_repeat_stats(stats: DataFrame) -> DataFrame:
    return stats.select("is_repeat_customer", "customer_count")


def serve_top_products(products: DataFrame, category: str = "", page: int = 1, limit: int = 50) -> DataFrame:
    """Products by revenue, filtered by a case-insensitive pattern ('%' any run, '_' one character)."""
    rows = products
    if category:
        rows = rows.filter(F.col("product_category_name_english").ilike(f"%{category}%"))
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("product_category_name_english").asc_nulls_last(),
    ]
    return paginate(rows, order, page, limit)


def serve_categories(categories: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_last()]
    return paginate(categories, order, page, limit)


def serve_payment_methods(dist: DataFrame) -> DataFrame:
    return dist.orderBy(F.col("total_payment_value").desc_nulls_last(), F.col("payment_type").asc_nulls_last())


def serve_installments(installments: DataFrame) -> DataFrame:
    return installments.orderBy(F.col("payment_installments").asc_nulls_last())


def serve_delivery_by_state(delivery: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    order = [F.col("avg_delivery_duration_days").asc_nulls_last(), F.col("customer_state").asc_nulls_last()]
    return paginate(delivery, order, page, limit)


def serve_seller_shipping(shipping: DataFrame, page: int = 1, limit: int = 50) -> DataFrame:
    order = [F.col("avg_shipping_duration_days").asc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    return paginate(shipping, order, page, limit)


def single_row_or_nulls(mart: DataFrame) -> DataFrame:
    """The mart's one row, or one all-null row when the mart is empty."""
    anchor = mart.sparkSession.range(1).select(F.lit(1).alias("__anchor"))
    first = mart.limit(1).withColumn("__anchor", F.lit(1))
    return anchor.join(first, "__anchor", "left").drop("__anchor")


def serve_success_rates(rates: DataFrame) -> DataFrame:
    return single_row_or_nulls(rates)


def serve_kpis(kpis: DataFrame) -> DataFrame:
    return single_row_or_nulls(kpis)
