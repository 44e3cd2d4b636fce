"""Streaming ingestion and the streaming daily sales mart agree with the batch results."""

import os
import tempfile

from pyspark.sql import functions as F

from emporium import queries
from emporium.plans.layers import Layers
from emporium.streaming import order_ingest, sales_stream
from emporium.session import work_dir


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_ingest_matches_batch_bronze(spark, sf001):
    got = order_ingest.incremental_order_ingest(spark, sf001)
    want = Layers.from_folder(spark, sf001).bronze("shop_orders").select(*order_ingest.ORDER_COLUMNS)
    assert same_rows(got, want)


def test_order_ingest_survives_restart_without_loss_or_duplicates(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/shop_orders.parquet").withColumn("__i", F.monotonically_increasing_id())
    n = raw.count()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(folder, "orders")
    # first delivery: two thirds of the file; the second repeats some rows and adds the rest
    raw.filter(F.col("__i") < 2 * n // 3).drop("__i").write.parquet(f"{source}/part=1")
    root = work_dir(spark, "test-ingest")
    q = order_ingest.start_order_ingest(spark, f"{source}/*", f"{root}/table", f"{root}/ckpt")
    q.awaitTermination()
    raw.filter(F.col("__i") >= n // 2).drop("__i").write.parquet(f"{source}/part=2")
    q = order_ingest.start_order_ingest(spark, f"{source}/*", f"{root}/table", f"{root}/ckpt")
    q.awaitTermination()
    got = order_ingest.read_bronze_orders(spark, f"{root}/table")
    assert got.count() == got.select(*order_ingest.ORDER_COLUMNS).distinct().count()
    want = Layers.from_folder(spark, sf001).bronze("shop_orders").select(*order_ingest.ORDER_COLUMNS)
    assert same_rows(got.select(*order_ingest.ORDER_COLUMNS), want)
    assert set(got.columns) >= {"_ingested_at", "_source_file"}


def test_streaming_daily_sales_matches_batch(spark, sf001):
    assert same_rows(sales_stream.streaming_daily_sales(spark, sf001), queries.daily_sales(spark, sf001))


def test_daily_sales_stream_over_several_files_with_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("customers", "products", "sellers", "category_translation", "geolocation", "order_payments", "order_reviews"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").withColumn("__i", F.monotonically_increasing_id())
    items = spark.read.parquet(f"{sf001}/order_items.parquet").withColumn("__i", F.monotonically_increasing_id())
    n_orders, n_items = orders.count(), items.count()
    # items of the first half arrive before the later orders they belong to, and a slice repeats
    orders.filter(F.col("__i") < n_orders // 2).drop("__i").write.parquet(f"{folder}/shop_orders.parquet/part=a")
    items.filter(F.col("__i") < 3 * n_items // 4).drop("__i").write.parquet(f"{folder}/order_items.parquet/part=a")
    root = work_dir(spark, "test-sales-stream")
    sales_stream.start_daily_sales_stream(spark, folder, f"{root}/out", f"{root}/ckpt").awaitTermination()
    orders.filter(F.col("__i") >= n_orders // 3).drop("__i").write.parquet(f"{folder}/shop_orders.parquet/part=b")
    items.filter(F.col("__i") >= n_items // 2).drop("__i").write.parquet(f"{folder}/order_items.parquet/part=b")
    sales_stream.start_daily_sales_stream(spark, folder, f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert same_rows(sales_stream.current_mart(spark, f"{root}/out"), queries.daily_sales(spark, sf001))
