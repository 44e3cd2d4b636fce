"""The aggregate marts, grouped by domain.

Every mart is a grouped aggregate with partial (map-side) aggregation, so a key
holding a large share of rows is reduced inside each task before the shuffle.
Money is summed as exact decimals and means are rounded half up from exact
sums (see ``emporium.functions.numeric``). Marts are left unordered: order is
applied when serving a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.numeric import exact_sum, int_mean_2dp, mean_2dp, mean_2dp_of, money, percent_2dp, sum_2dp
from emporium.functions.time import duration_days, utc_day

# Lifetime value above these amounts makes a customer VIP or High Value.
VIP_THRESHOLD = 500
HIGH_VALUE_THRESHOLD = 150
SEGMENTS = ("VIP", "High Value", "Standard")


# Sales ---------------------------------------------------------------------


def sales_totals(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Exact ``revenue`` and number of ``items`` per key, from which coarser marts are added up."""
    return fact.groupBy(*keys).agg(exact_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("items"))


def product_totals(items: DataFrame, orders_customers: DataFrame, products: DataFrame) -> DataFrame:
    """``sales_totals`` per product and category, with items summed before products are joined.

    A product that makes up much of all sales so reaches the join as one row. A product id
    that occurs twice still counts its items twice.
    """
    sums = (
        items.join(orders_customers.select("order_id"), "order_id")
        .groupBy("product_id")
        .agg(exact_sum(money("price") + money("freight_value")).alias("revenue"), F.count(F.lit(1)).alias("items"))
    )
    return with_categories(sums, products)


def with_categories(sums: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per product id as totals per product and category."""
    named = sums.join(products.select("product_id", "product_category_name_english"), "product_id")
    return add_up(named, "product_id", "product_category_name_english")


def add_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Totals of finer keys added up to coarser ones."""
    return totals.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("items").alias("items"))


def sales_mart(totals: DataFrame, count: str = "total_orders") -> DataFrame:
    """Totals as a mart: revenue as a double, and the item count under the mart's name for it.

    "Orders" in the sales marts are item units, not orders.
    """
    keys = [c for c in totals.columns if c not in ("revenue", "items")]
    return totals.select(*keys, F.col("revenue").cast("double").alias("total_revenue"), F.col("items").alias(count))


def daily_sales(fact: DataFrame) -> DataFrame:
    """Revenue and item count per UTC purchase day; days without sales are absent."""
    return sales_mart(sales_totals(fact, utc_day(F.col("order_purchase_timestamp")).alias("sale_date")))


def revenue_by_seller(fact: DataFrame) -> DataFrame:
    """Revenue and item count per seller."""
    return sales_mart(sales_totals(fact, "seller_id"))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Mean per-order revenue over orders with sales; one row, null without sales."""
    per_order = fact.groupBy("order_id").agg(exact_sum("revenue").alias("order_revenue"))
    return per_order.agg(
        mean_2dp_of(F.sum("order_revenue"), F.count("order_revenue")).alias("average_order_value")
    )


def average_order_value_of_lines(lines: DataFrame) -> DataFrame:
    """``average_order_value`` from ``order_lines``, which know their order already."""
    orders = F.count_if(F.col("first_line") & F.col("order_value").isNotNull())
    total = F.sum(money("revenue") * F.col("product_rows"))
    return lines.agg(mean_2dp_of(total, orders).alias("average_order_value"))


def daily_order_counts(fact: DataFrame) -> DataFrame:
    """Per purchase day: item units, distinct orders and revenue.

    Distinct orders are counted by first reducing to one row per (day, order),
    which Spark does with partial aggregation before the shuffle.
    """
    day = utc_day(F.col("order_purchase_timestamp")).alias("sale_date")
    return fact.groupBy(day).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_distinct("order_id").alias("distinct_orders"),
        sum_2dp("revenue").alias("total_revenue"),
    )


def sales_in_date_range(fact: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Daily sales for purchase days from ``start_date`` to ``end_date`` inclusive.

    The range is also applied to the raw purchase time with a one-day margin, a
    predicate Spark can push into the scan before the day is computed.
    """
    ts = F.col("order_purchase_timestamp")
    start, end = F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))
    coarse = (ts >= F.to_timestamp(F.lit(start_date)) - F.expr("INTERVAL 1 DAY")) & (
        ts < F.to_timestamp(F.lit(end_date)) + F.expr("INTERVAL 2 DAYS")
    )
    day = utc_day(ts)
    return daily_sales(fact.filter(coarse & (day >= start) & (day <= end)))


# Customers -----------------------------------------------------------------


def segment(value: Column, vip: float = VIP_THRESHOLD, high: float = HIGH_VALUE_THRESHOLD) -> Column:
    """Value segment from a rounded lifetime value."""
    return (
        F.when(value > F.lit(vip), F.lit("VIP")).when(value > F.lit(high), F.lit("High Value")).otherwise("Standard")
    )


def customer_lifetime_value(
    customer_orders: DataFrame, vip: float = VIP_THRESHOLD, high: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Per person: distinct orders, lifetime value, mean order spend, repeat flag, segment."""
    per_person = customer_orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("order_value").alias("__ltv"),
        mean_2dp("order_value").alias("avg_order_spend"),
    )
    ltv = F.col("__ltv").cast("double")
    return per_person.select(
        "customer_unique_id",
        "total_orders",
        ltv.alias("lifetime_value"),
        "avg_order_spend",
        (F.col("total_orders") > 1).alias("is_repeat_customer"),
        segment(F.col("__ltv"), vip, high).alias("customer_segment"),
    )


def top_customer_cities(customers: DataFrame) -> DataFrame:
    """Customer accounts (not persons) per city and state."""
    return customers.groupBy("customer_city", "customer_state").agg(F.count(F.lit(1)).alias("customer_count"))


def repeat_customer_stats(clv: DataFrame) -> DataFrame:
    """Persons who bought once versus more than once."""
    return clv.groupBy("is_repeat_customer").agg(F.count("customer_unique_id").alias("customer_count"))


# Products ------------------------------------------------------------------


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sums of each product's items, next to the product's category.

    Items are summed first, so the join gets one row per product however many items a
    product has. A product id that occurs twice counts its items twice.
    """
    sums = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        exact_sum(money("price") + money("freight_value")).alias("revenue"),
        exact_sum("price").alias("price_sum"),
        F.count("price").alias("prices"),
    )
    return sums.join(products.select("product_id", "product_category_name_english"), "product_id")


def _product_measures() -> list[Column]:
    return [
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        mean_2dp_of(F.sum("price_sum"), F.sum("prices")).alias("avg_unit_price"),
    ]


def product_performance(sales: DataFrame) -> DataFrame:
    """Units, revenue with freight and mean unit price per product, from ``product_sales``."""
    return sales.groupBy("product_id", "product_category_name_english").agg(*_product_measures())


def category_performance(sales: DataFrame) -> DataFrame:
    """Units, revenue with freight and mean item price per English category, from ``product_sales``."""
    return sales.groupBy("product_category_name_english").agg(*_product_measures())


# Finance -------------------------------------------------------------------


def payment_method_distribution(payments: DataFrame) -> DataFrame:
    """Transactions, total and mean value per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_2dp("payment_value").alias("total_payment_value"),
        mean_2dp("payment_value").alias("avg_transaction_value"),
    )


def payment_installments_analysis(payments: DataFrame) -> DataFrame:
    """Transactions and total value per number of installments."""
    return payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_2dp("payment_value").alias("total_payment_value"),
    )


# Logistics -----------------------------------------------------------------


def delivery_by_state(orders_customers: DataFrame) -> DataFrame:
    """Mean delivery days (of already rounded per-order values) and order count per state."""
    return orders_customers.groupBy("customer_state").agg(
        mean_2dp("delivery_duration_days").alias("avg_delivery_duration_days"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def promised_delivery_by_state(orders_customers: DataFrame) -> DataFrame:
    """Per state: mean actual and mean promised delivery days, and order count."""
    promised = duration_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    return orders_customers.groupBy("customer_state").agg(
        mean_2dp("delivery_duration_days").alias("avg_delivery_duration_days"),
        mean_2dp(promised).alias("avg_estimated_delivery_duration_days"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def delivery_success_rates(orders: DataFrame) -> DataFrame:
    """One row: orders, delivered, late (any status), delivered share and late share of delivered."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "delivered").alias("total_delivered"),
        F.count_if(late).alias("total_late_orders"),
    )
    return counts.select(
        "total_orders",
        "total_delivered",
        "total_late_orders",
        percent_2dp(F.col("total_delivered"), F.col("total_orders")).alias("success_rate_percent"),
        percent_2dp(F.col("total_late_orders"), F.col("total_delivered")).alias("late_rate_percent"),
    )


def items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items inner-joined to orders on order_id."""
    return items.select("order_id", "seller_id", "shipping_limit_date").join(
        orders.select(
            "order_id", "delivery_duration_days", "order_delivered_carrier_date", "order_status"
        ),
        "order_id",
        "inner",
    )


def seller_shipping_performance(items_orders: DataFrame) -> DataFrame:
    """Items shipped and mean purchase-to-delivery days per seller, weighted by item."""
    return items_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_shipped"),
        mean_2dp("delivery_duration_days").alias("avg_shipping_duration_days"),
    )


def seller_late_shipping_rate(items_orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit.

    An item counts once its order has a carrier date; ``late_rate_percent``
    is late items over those items, null when there are none.
    """
    carrier = F.col("order_delivered_carrier_date")
    handed_over = carrier.isNotNull() & F.col("shipping_limit_date").isNotNull()
    late = handed_over & (carrier > F.col("shipping_limit_date"))
    counts = items_orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_shipped"),
        F.count_if(handed_over).alias("items_with_carrier_date"),
        F.count_if(late).alias("late_items"),
    )
    return counts.withColumn(
        "late_rate_percent", percent_2dp(F.col("late_items"), F.col("items_with_carrier_date"))
    )


# Executive -----------------------------------------------------------------


def executive_kpis(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row of headline figures over the silver tables.

    Each figure is its own one-row aggregate; the one-row results are joined
    side by side, which needs no shuffle of table rows and no driver round trip.
    """
    revenue = items.agg(
        F.coalesce(exact_sum(money("price") + money("freight_value")).cast("double"), F.lit(0.0)).alias(
            "total_revenue"
        )
    )
    order_figures = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(mean_2dp("delivery_duration_days"), F.lit(0.0)).alias("average_delivery_time_days"),
    )
    people = customers.agg(F.count_distinct("customer_unique_id").alias("total_customers"))
    product_count = products.agg(F.count(F.lit(1)).alias("total_products"))
    seller_count = sellers.agg(F.count(F.lit(1)).alias("total_sellers"))
    score = reviews.agg(F.coalesce(int_mean_2dp("review_score"), F.lit(0.0)).alias("average_review_score"))
    row = revenue.crossJoin(order_figures).crossJoin(people).crossJoin(product_count)
    row = row.crossJoin(seller_count).crossJoin(score)
    return row.select(
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_products",
        "total_sellers",
        "average_delivery_time_days",
        "average_review_score",
    )


# Domain of each of the 21 marts, as stored by the gold job.
MART_DOMAINS: dict[str, str] = {
    "daily_sales": "sales",
    "weekly_sales": "sales",
    "monthly_sales": "sales",
    "yearly_sales": "sales",
    "revenue_by_state": "sales",
    "revenue_by_city": "sales",
    "revenue_by_seller": "sales",
    "revenue_by_category": "sales",
    "top_selling_products": "sales",
    "average_order_value": "sales",
    "customer_lifetime_value": "customers",
    "top_customer_cities": "customers",
    "repeat_customer_stats": "customers",
    "product_performance": "products",
    "category_performance": "products",
    "payment_method_distribution": "finance",
    "payment_installments_analysis": "finance",
    "delivery_by_state": "logistics",
    "delivery_success_rates": "logistics",
    "seller_shipping_performance": "logistics",
    "executive_kpis": "executive",
}
