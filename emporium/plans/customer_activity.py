"""Distinct buyers of any range of days from small daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.time import utc_day
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.session import work_dir

# 2^14 registers: a standard error of 0.8%, in at most 16 KB per summary.
SKETCH_BITS = 14


def store_days(fact: DataFrame, table: str) -> None:
    """Write one summary per state and day of ``fact``; other days of the table stay as they are."""
    days = fact.withColumn("sale_date", utc_day(F.col("order_purchase_timestamp"))).filter("sale_date is not null")
    summaries = days.groupBy("customer_state", "sale_date").agg(
        F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"), F.count(F.lit(1)).alias("items")
    )
    writer = summaries.repartition("sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("sale_date").parquet(table)


def distinct_buyers(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimated distinct buyers per state from ``first_day`` to ``last_day``."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return summaries.filter(F.col("sale_date").between(first_day, last_day)).groupBy("customer_state").agg(
        merged.cast("double").alias("active_customers")
    )


def active_customers(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per state and day with sales: distinct buyers of the ``days`` days that end with it.

    Each summary is handed to the days it counts for, and those are merged.
    """
    counted = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age"))
    own = F.when(F.col("age") == 0, F.col("items"))
    return (
        counted.groupBy("customer_state", F.date_add("sale_date", F.col("age")).alias("sale_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("active_customers"), F.sum(own).alias("total_items"))
        .filter("total_items is not null")
    )


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily summaries of a folder's sales and read the active customers from them."""
    table = f"{work_dir(spark, 'customer-activity')}/daily_buyers"
    store_days(Marts(Layers.from_folder(spark, data_dir)).sales_fact(), table)
    return active_customers(spark.read.parquet(table))
