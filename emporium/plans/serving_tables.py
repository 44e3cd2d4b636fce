"""Serving tables: the typed, constrained form in which marts are published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.prefilter import with_possible_match

# Serving types by kind of column.
TYPES = {
    "date": "date",
    "money": "decimal(18,2)",
    "days": "decimal(8,2)",
    "percent": "decimal(5,2)",
    "score": "decimal(4,2)",
    "int": "int",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class ServingColumn:
    name: str
    kind: str  # a TYPES key, or "text" with a maximum length
    length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class ServingTable:
    mart: str
    table: str
    keys: tuple[str, ...]
    columns: tuple[ServingColumn, ...]


def _c(name: str, kind: str, length: int | None = None, nullable: bool = False) -> ServingColumn:
    return ServingColumn(name, kind, length, nullable)


def _sales(mart: str, table: str, key: str) -> ServingTable:
    return ServingTable(mart, table, (key,), (_c(key, "date"), _c("total_revenue", "money"), _c("total_orders", "int")))


def _revenue(mart: str, table: str, *keys: tuple[str, int]) -> ServingTable:
    cols = tuple(_c(k, "text", n) for k, n in keys) + (_c("total_revenue", "money"), _c("total_orders", "int"))
    return ServingTable(mart, table, tuple(k for k, _ in keys), cols)


# The 21 serving tables, one per mart, with keys, serving types and label lengths.
SERVING_TABLES: tuple[ServingTable, ...] = (
    _sales("daily_sales", "fact_sales_daily", "sale_date"),
    _sales("weekly_sales", "fact_sales_weekly", "sale_week"),
    _sales("monthly_sales", "fact_sales_monthly", "sale_month"),
    _sales("yearly_sales", "fact_sales_yearly", "sale_year"),
    _revenue("revenue_by_state", "dim_sales_revenue_by_state", ("customer_state", 5)),
    _revenue("revenue_by_city", "dim_sales_revenue_by_city", ("customer_city", 100), ("customer_state", 5)),
    _revenue("revenue_by_seller", "dim_sales_revenue_by_seller", ("seller_id", 50)),
    _revenue("revenue_by_category", "dim_sales_revenue_by_category", ("product_category_name_english", 100)),
    ServingTable(
        "top_selling_products",
        "dim_sales_top_selling_products",
        ("product_id",),
        (
            _c("product_id", "text", 50),
            _c("product_category_name_english", "text", 100, nullable=True),
            _c("total_revenue", "money"),
            _c("total_units_sold", "int"),
        ),
    ),
    ServingTable("average_order_value", "fact_sales_average_order_value", (), (_c("average_order_value", "money"),)),
    ServingTable(
        "customer_lifetime_value",
        "dim_customers_clv",
        ("customer_unique_id",),
        (
            _c("customer_unique_id", "text", 50),
            _c("total_orders", "int"),
            _c("lifetime_value", "money"),
            _c("avg_order_spend", "money"),
            _c("is_repeat_customer", "boolean"),
            _c("customer_segment", "text", 20),
        ),
    ),
    ServingTable(
        "top_customer_cities",
        "dim_customers_top_cities",
        ("customer_city", "customer_state"),
        (_c("customer_city", "text", 100), _c("customer_state", "text", 5), _c("customer_count", "int")),
    ),
    ServingTable(
        "repeat_customer_stats",
        "fact_customers_repeat_stats",
        ("is_repeat_customer",),
        (_c("is_repeat_customer", "boolean"), _c("customer_count", "int")),
    ),
    ServingTable(
        "product_performance",
        "dim_products_performance",
        ("product_id",),
        (
            _c("product_id", "text", 50),
            _c("product_category_name_english", "text", 100, nullable=True),
            _c("units_sold", "int"),
            _c("total_revenue", "money"),
            _c("avg_unit_price", "money"),
        ),
    ),
    ServingTable(
        "category_performance",
        "dim_products_category_performance",
        ("product_category_name_english",),
        (
            _c("product_category_name_english", "text", 100),
            _c("units_sold", "int"),
            _c("total_revenue", "money"),
            _c("avg_unit_price", "money"),
        ),
    ),
    ServingTable(
        "payment_method_distribution",
        "fact_payments_method_dist",
        ("payment_type",),
        (
            _c("payment_type", "text", 30),
            _c("transaction_count", "int"),
            _c("total_payment_value", "money"),
            _c("avg_transaction_value", "money"),
        ),
    ),
    ServingTable(
        "payment_installments_analysis",
        "fact_payments_installments",
        ("payment_installments",),
        (_c("payment_installments", "int"), _c("transaction_count", "int"), _c("total_payment_value", "money")),
    ),
    ServingTable(
        "delivery_by_state",
        "fact_logistics_delivery_by_state",
        ("customer_state",),
        (_c("customer_state", "text", 5), _c("avg_delivery_duration_days", "days"), _c("total_orders", "int")),
    ),
    ServingTable(
        "delivery_success_rates",
        "fact_logistics_delivery_success_rates",
        (),
        (
            _c("total_orders", "int"),
            _c("total_delivered", "int"),
            _c("total_late_orders", "int"),
            _c("success_rate_percent", "percent"),
            _c("late_rate_percent", "percent"),
        ),
    ),
    ServingTable(
        "seller_shipping_performance",
        "fact_logistics_seller_shipping_perf",
        ("seller_id",),
        (
            _c("seller_id", "text", 50),
            _c("items_shipped", "int"),
            _c("avg_shipping_duration_days", "days", nullable=True),
        ),
    ),
    ServingTable(
        "executive_kpis",
        "fact_executive_kpis",
        (),
        (
            _c("total_revenue", "money"),
            _c("total_orders", "int"),
            _c("total_customers", "int"),
            _c("total_products", "int"),
            _c("total_sellers", "int"),
            _c("average_delivery_time_days", "days"),
            _c("average_review_score", "score"),
        ),
    ),
)

BY_MART = {t.mart: t for t in SERVING_TABLES}


def _typed(col: ServingColumn) -> Column:
    c = F.col(col.name)
    if col.kind == "text":
        return c.cast("string")
    return c.try_cast(TYPES[col.kind])


def conform(mart: DataFrame, spec: ServingTable) -> DataFrame:
    """The mart in serving types, plus ``_loaded_at``; a value that does not fit becomes null."""
    cols = [_typed(c).alias(c.name) for c in spec.columns]
    return mart.select(*cols, F.current_timestamp().alias("_loaded_at"))


def constraint_counts(spec: ServingTable) -> list[Column]:
    """Aggregates counting rows and constraint violations of a conformed table.

    A null in a NOT NULL column (including a value that did not fit its type)
    and a label longer than its limit are violations. Usable with ``observe``.
    """
    checks = [F.count(F.lit(1)).alias("rows")]
    for c in spec.columns:
        if not c.nullable:
            checks.append(F.count_if(F.col(c.name).isNull()).alias(f"null_{c.name}"))
        if c.length is not None:
            checks.append(F.count_if(F.length(F.col(c.name)) > c.length).alias(f"long_{c.name}"))
    return checks


def repeated_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The key values that occur in more than one row.

    Keys are compared only where their hashes repeat, so that long keys need no shuffle.
    """
    coded = df.select(*keys, F.xxhash64(*keys).alias("__code"))
    twice = coded.groupBy("__code").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    possible = with_possible_match(coded, twice, "__code", "__repeated").filter("__repeated")
    return possible.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter("count > 1")


def repeated_key_count(df: DataFrame, keys: tuple[str, ...]) -> int:
    """How many key values occur in more than one row."""
    return repeated_keys(df, keys).count()
