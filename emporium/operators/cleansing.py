"""Silver cleansing: the rule of every column, and one projection per table that applies them.

Only the category lookup in ``clean_products`` joins anything. Spark picks how from
the lookup's measured size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.contracts import CONTRACTS, IMPUTED_COLUMNS
from emporium.functions.text import flatten_line_breaks, present, trim_spaces
from emporium.functions.time import duration_days

# Applied to a column's text after its outer spaces are gone. Other text is only trimmed.
TEXT_RULES: dict[str, Callable[[Column], Column]] = {
    "customer_city": F.lower,
    "customer_state": F.upper,
    "seller_city": F.lower,
    "seller_state": F.upper,
    "geolocation_city": F.lower,
    "geolocation_state": F.upper,
    "order_status": F.lower,
    "payment_type": F.lower,
    "product_category_name": F.lower,
    "review_comment_title": flatten_line_breaks,
    "review_comment_message": flatten_line_breaks,
}

# What a missing value becomes.
DEFAULTS: dict[str, float] = {
    "price": 0.0,
    "freight_value": 0.0,
    "payment_installments": 1,
    "payment_value": 0.0,
    "product_name_lenght": 0,
    "product_description_lenght": 0,
    "product_photos_qty": 0,
    "product_weight_g": 0,
    "product_length_cm": 0,
    "product_height_cm": 0,
    "product_width_cm": 0,
}

# Keys without which a row is dropped.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
}

ACCEPTED = "__accepted"
IMPUTED = "__imputed"


def contract_columns(df: DataFrame, table: str) -> DataFrame:
    """Keep the contract columns of ``table`` in contract order."""
    return df.select([f.name for f in CONTRACTS[table].fields])


def cleaned_columns(table: str) -> list[Column]:
    """The contract columns of ``table`` under their rules."""
    columns = []
    for field in CONTRACTS[table].fields:
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            value = TEXT_RULES.get(field.name, lambda text: text)(trim_spaces(value))
        if field.name in DEFAULTS:
            value = F.coalesce(value, F.lit(DEFAULTS[field.name]).cast(field.dataType))
        columns.append(value.alias(field.name))
    return columns


def row_rule(table: str) -> Column:
    """Whether a row of ``table`` is kept, judged by its columns after their rules. Never null."""
    rules = [present(F.col(k)) for k in REQUIRED_KEYS.get(table, ())]
    if table == "geolocation":
        rules.append(F.col("geolocation_zip_code_prefix").isNotNull())
        rules += [F.col(c).isNotNull() & ~F.isnan(c) for c in ("geolocation_lat", "geolocation_lng")]
    elif table == "order_payments":
        rules.append(F.col("payment_value") >= 0)
    elif table == "order_reviews":
        rules.append(F.col("review_score").isNotNull())
    return reduce(Column.__and__, rules, F.lit(True))


def tag_rows(bronze: DataFrame, table: str) -> DataFrame:
    """Every bronze row of ``table`` under its column rules, none dropped, with two flags.

    ``__accepted`` says whether the row rule keeps it, and ``__imputed`` whether a missing
    value was filled in. The category lookup passes unchanged.
    """
    unchanged = table == "category_translation"
    values = [F.col(f.name) for f in CONTRACTS[table].fields] if unchanged else cleaned_columns(table)
    imputed = reduce(Column.__or__, [F.col(c).isNull() for c in IMPUTED_COLUMNS.get(table, ())], F.lit(False))
    rows = bronze.select(*values, imputed.alias(IMPUTED)).withColumn(ACCEPTED, row_rule(table))
    return with_duration(rows) if table == "shop_orders" else rows


def _clean(bronze: DataFrame, table: str) -> DataFrame:
    """Contract columns of ``table`` under their rules, for the rows that its row rule keeps."""
    return bronze.select(cleaned_columns(table)).filter(row_rule(table))


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Cleaned customers; rows without a customer key are dropped."""
    return _clean(bronze, "customers")


def clean_sellers(bronze: DataFrame) -> DataFrame:
    """Cleaned sellers; rows without a seller key are dropped."""
    return _clean(bronze, "sellers")


def clean_geolocation(bronze: DataFrame) -> DataFrame:
    """Cleaned places; rows without zip prefix or coordinates are dropped."""
    return _clean(bronze, "geolocation")


def with_duration(orders: DataFrame) -> DataFrame:
    """Orders with ``delivery_duration_days``, from purchase to delivery."""
    days = duration_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    return orders.withColumn("delivery_duration_days", days)


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Cleaned orders with ``delivery_duration_days``; rows without an order key are dropped."""
    return with_duration(_clean(bronze, "shop_orders"))


def clean_order_items(bronze: DataFrame) -> DataFrame:
    """Cleaned items; rows lacking order, product or seller are dropped."""
    return _clean(bronze, "order_items")


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Cleaned payments; rows without an order or with a negative value are dropped."""
    return _clean(bronze, "order_payments")


def clean_reviews(bronze: DataFrame) -> DataFrame:
    """Cleaned reviews; rows lacking review id or score are dropped."""
    return _clean(bronze, "order_reviews")


def translate_category(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """Attach ``product_category_name_english``.

    The English name of the matching lookup row, else the cleaned category, else
    ``'unknown'``.
    """
    if translation is None:
        return products.withColumn("product_category_name_english", F.lit("unknown"))
    lookup = translation.select(
        F.col("product_category_name").alias("__category"),
        F.col("product_category_name_english").alias("__english"),
    )
    joined = products.join(lookup, products["product_category_name"] == lookup["__category"], "left")
    english = F.when(F.col("product_category_name").isNull(), F.lit("unknown")).otherwise(
        F.coalesce(F.col("__english"), F.col("product_category_name"))
    )
    return joined.withColumn("product_category_name_english", english).drop("__category", "__english")


def clean_products(bronze: DataFrame, translation: DataFrame | None = None) -> DataFrame:
    """Cleaned products with their English category; rows without a product key are dropped."""
    return translate_category(_clean(bronze, "products"), translation)


CLEANERS = {
    "customers": clean_customers,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "order_payments": clean_payments,
    "order_reviews": clean_reviews,
}
