"""Keeping the daily sales mart current while orders and items arrive as streams.

Orders and items are read as file streams, typed and deduplicated like bronze
(stateful ``dropDuplicates``), cleaned like silver, and joined to each other with a
stream-stream inner join whose state holds both sides, so an item is counted as
soon as its order is known, whichever arrives first, and nothing is ever dropped
for lateness. The keys of customers, products and sellers are stored once per start and
joined in each batch.

Each micro-batch adds up its new fact rows per purchase day and adds those
per-day deltas to the previous mart version, writing a new version under its
batch id. Revenue is kept as an exact decimal inside the versions, so adding is
exact, and a replayed batch rebuilds its own version from the same previous one,
so replays change nothing. Each batch costs the size of the mart (one row per
day) plus the batch, however long the stream has run. State and progress live
in the checkpoint, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from emporium.contracts import CONTRACTS
from emporium.functions.numeric import money
from emporium.functions.time import utc_day
from emporium.operators.bronze import conform_types
from emporium.operators.cleansing import clean_order_items, clean_orders
from emporium.operators.integrity import enforce_foreign_key
from emporium.plans.layers import Layers
from emporium.session import rocksdb_state, work_dir
from emporium.sources.raw import stream_glob, table_path


def _bronze_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    raw = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(stream_glob(source))
    )
    columns = [f.name for f in CONTRACTS[table].fields]
    return conform_types(raw, CONTRACTS[table]).dropDuplicates(columns)


def sales_fact_stream(
    spark: SparkSession, orders_source: str, items_source: str, keys: dict[str, DataFrame]
) -> DataFrame:
    """Streaming item-grain sales rows: purchase day and exact revenue per item.

    ``keys`` has the key columns of the cleaned customers, products and sellers.
    """
    orders = clean_orders(_bronze_stream(spark, orders_source, "shop_orders")).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    items = clean_order_items(_bronze_stream(spark, items_source, "order_items"))
    items = enforce_foreign_key(items, keys["sellers"], "seller_id").select(
        "order_id", "product_id", "price", "freight_value"
    )
    fact = items.join(orders, "order_id", "inner").join(keys["customers"], "customer_id", "inner")
    fact = fact.join(keys["products"], "product_id", "inner")
    return fact.select(
        utc_day(F.col("order_purchase_timestamp")).alias("sale_date"),
        (money("price") + money("freight_value")).alias("revenue"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def add_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """A mart version: ``previous`` with each day's revenue and item deltas added.

    Sales without a purchase time are one day, whose date is null.
    """
    both = deltas if previous is None else previous.unionByName(deltas)
    return both.groupBy("sale_date").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("items").alias("items")
    )


def _apply_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = batch.groupBy("sale_date").agg(
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("items")
        )
        # Batches are numbered from 0 without gaps, so the previous version's place is known.
        previous = spark.read.parquet(f"{out_dir}/mart/batch_id={batch_id - 1}") if batch_id else None
        version = add_deltas(previous, deltas)
        version.write.mode("overwrite").parquet(f"{out_dir}/mart/batch_id={batch_id}")

    return apply


def start_daily_sales_stream(
    spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume) the stream over the raw tables in ``data_dir``, writing under ``out_dir``."""
    layers, keys = Layers.from_folder(spark, data_dir), {}
    started = f"{out_dir}/keys/{uuid.uuid4().hex}"
    for table, key in (("customers", "customer_id"), ("products", "product_id"), ("sellers", "seller_id")):
        layers.cleaned(table).select(key).write.parquet(f"{started}/{table}")
        keys[table] = spark.read.parquet(f"{started}/{table}")
    fact = sales_fact_stream(spark, table_path(data_dir, "shop_orders"), table_path(data_dir, "order_items"), keys)
    writer = fact.writeStream.foreachBatch(_apply_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(spark):
        return writer.start()


def latest_version(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The mart version of the newest batch."""
    versions = _read_or_none(spark, f"{out_dir}/mart")
    if versions is None:
        return None
    newest = versions.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return versions.filter(F.col("batch_id") == newest).drop("batch_id")


def current_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily sales mart as of the last completed batch."""
    version = latest_version(spark, out_dir)
    if version is None:
        version = spark.createDataFrame([], "sale_date date, revenue decimal(28,2), items long")
    return version.select(
        "sale_date",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("items").cast("long").alias("total_orders"),
    )


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over everything in ``data_dir`` into a fresh folder; the final mart."""
    root = work_dir(spark, "daily-sales-stream")
    query = start_daily_sales_stream(spark, data_dir, f"{root}/out", f"{root}/_checkpoint")
    query.awaitTermination()
    return current_mart(spark, f"{root}/out")
