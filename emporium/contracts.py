"""The nine raw tables, their keys and relations, and the serving tables, as data.

One implementation of each step covers every table by reading these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Contract schema of each raw table (column name and type, in file order).
# The spelling "lenght" is the source data's own.
CONTRACTS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", T),
        ("order_approved_at", T),
        ("order_delivered_carrier_date", T),
        ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", T),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", T),
        ("review_answer_timestamp", T),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(CONTRACTS)

# Declared key of each table that has one (geolocation has none).
KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str


# Enforced in this order; a child row is blamed on the first key it fails.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("shop_orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "shop_orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("order_payments", "order_id", "shop_orders"),
    ForeignKey("order_reviews", "order_id", "shop_orders"),
)

# Columns whose nulls are imputed during cleansing, counted per table in the ledger.
IMPUTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value", "payment_installments"),
    "products": ("product_weight_g", "product_length_cm"),
}

# Groups of tables written together, each after the groups its tables depend on:
# parents before children, the lookup before products.
SILVER_LEVELS: tuple[tuple[str, ...], ...] = (
    ("customers", "sellers", "geolocation", "category_translation"),
    ("products", "shop_orders"),
    ("order_items", "order_payments", "order_reviews"),
)

LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
