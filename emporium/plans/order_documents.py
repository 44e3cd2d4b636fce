"""Orders as single documents with their items, payments and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import CONTRACTS
from emporium.plans.layers import Layers
from emporium.session import work_dir

PARTS = {"items": "order_items", "payments": "order_payments", "reviews": "order_reviews"}


def _fields(table: str) -> list[str]:
    return [f.name for f in CONTRACTS[table].fields if f.name != "order_id"]


def order_documents(silver: dict[str, DataFrame]) -> DataFrame:
    """One row per order with sorted lists of its items, payments and reviews, empty where it has none."""
    documents = silver["shop_orders"].select([f.name for f in CONTRACTS["shop_orders"].fields])
    for name, table in PARTS.items():
        entries = silver[table].groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*_fields(table)))).alias(name))
        documents = documents.join(entries, "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return documents


def unpack(documents: DataFrame, name: str) -> DataFrame:
    """The rows of the silver table behind the list ``name``, from the documents alone."""
    return documents.select("order_id", name).dropDuplicates(["order_id"]).select("order_id", F.inline(name))


def as_variant(documents: DataFrame) -> DataFrame:
    """(order_id, document) with all of a document in one VARIANT, to read by path with ``variant_get``."""
    return documents.select("order_id", F.to_variant_object(F.struct(*documents.columns)).alias("document"))


def order_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents of a folder's orders; fields of the lists are read by path from the stored table."""
    layers, table = Layers.from_folder(spark, data_dir), f"{work_dir(spark, 'order-documents')}/orders"
    order_documents({name: layers.silver(name) for name in ("shop_orders", *PARTS.values())}).write.parquet(table)
    return spark.read.parquet(table)
