"""Join-level facts that the marts aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import exact_sum, money

SALES_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "revenue",
    "order_status",
    "order_purchase_timestamp",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "product_category_name_english",
)


def revenue(price: str = "price", freight: str = "freight_value"):
    """Item revenue: price plus freight, exact to the cent."""
    return (money(price) + money(freight)).cast("double")


def sales_fact(items: DataFrame, orders_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Item-grain sales: items inner-joined to their order, the order's customer and the product.

    ``orders_customers`` is orders already joined to customers. A parent key that
    occurs twice doubles its items. All statuses count; payments are ignored.
    """
    oc = orders_customers.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )
    it = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    pr = products.select("product_id", "product_category_name_english")
    # Products first: they add one column, orders and customers seven.
    joined = it.join(pr, "product_id", "inner").join(oc, "order_id", "inner")
    return joined.withColumn("revenue", revenue()).select(*SALES_FACT_COLUMNS)


def order_values(items: DataFrame) -> DataFrame:
    """Per order: the exact sum of its items' price plus freight, as a decimal."""
    return items.groupBy("order_id").agg(exact_sum(money("price") + money("freight_value")).alias("order_value"))


def customer_orders(items: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Order grain: each order's item revenue joined to its order and customer.

    Orders are summed before the join (one row per order instead of per item),
    so the join shuffles only order-level rows.
    """
    oc = orders_customers.select("order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp")
    return (
        order_values(items)
        .join(oc, "order_id", "inner")
        .select(
            "order_id",
            "customer_id",
            "customer_unique_id",
            "order_purchase_timestamp",
            F.col("order_value").cast("double").alias("order_value"),
        )
    )


def mark_first(rows: DataFrame, key: str, order: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``, true for one row of each ``key``."""
    return rows.withColumn(flag, F.row_number().over(Window.partitionBy(key).orderBy(order)) == 1)


def repeated_products(products: DataFrame) -> DataFrame:
    """Product ids that occur more than once, with their number as ``product_rows``."""
    return products.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_rows")).filter("product_rows > 1")


def order_lines(items: DataFrame, orders_customers: DataFrame, repeated: DataFrame) -> DataFrame:
    """Silver items with their order and customer, and all that marts need to know of the whole order.

    One shuffle by order serves sales, order values and delivery times. Where a key
    occurs twice, the flags tell which rows to count: ``first_item`` is true once per order and
    customer row, ``first_account`` (from ``orders_customers``) once per item and order row, and ``first_line``
    once per order id. ``product_rows`` says how many products an item's id stands for.
    """
    amount = money("price") + money("freight_value")
    lines = items.join(repeated, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        revenue().alias("revenue"),
        amount.alias("__amount"),
        F.coalesce("product_rows", F.lit(1)).alias("product_rows"),
    )
    valued = lines.withColumn("order_value", exact_sum("__amount").over(Window.partitionBy("order_id")).cast("double"))
    joined = mark_first(valued.drop("__amount"), "order_id", "order_item_id", "first_item").join(orders_customers, "order_id")
    return mark_first(joined, "order_id", "order_item_id", "first_line").drop("order_item_id")
