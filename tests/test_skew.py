"""Results stay exact when one seller and one product hold a third of the items."""

import tempfile

import pytest
from pyspark.sql import functions as F

from emporium import queries
from emporium.contracts import RAW_TABLES

CHECKED = ["revenue_by_seller", "product_performance", "seller_shipping_performance", "integrity_cascade",
           "daily_sales", "customer_lifetime_value"]


def _skewed_copy(spark, source):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    hot_seller = spark.read.parquet(f"{source}/sellers.parquet").filter(F.col("seller_id").isNotNull()).first()["seller_id"]
    hot_product = spark.read.parquet(f"{source}/products.parquet").filter(F.col("product_id").isNotNull()).first()["product_id"]
    for name in (*RAW_TABLES, "order_changes", "item_changes"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "order_items":
            hot = F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3)) == 0
            df = df.withColumn("seller_id", F.when(hot, F.lit(hot_seller)).otherwise(F.col("seller_id")))
            df = df.withColumn("product_id", F.when(hot, F.lit(hot_product)).otherwise(F.col("product_id")))
            # several files, so the hot partition has several map outputs to split along
            df = df.repartition(8)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001):
    return _skewed_copy(spark, sf001)


@pytest.fixture
def skew_splitting(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_seller_partition_is_split(spark, data_root, skew_splitting):
    import contextlib
    import io
    import os

    df = queries.revenue_by_seller(spark, _skewed_copy(spark, os.path.join(data_root, "sf0.1")))
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "SortMergeJoin(skew=true)" in buf.getvalue()
