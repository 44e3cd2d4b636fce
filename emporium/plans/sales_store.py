"""The sales fact stored by purchase month, for reads of a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.numeric import sum_2dp
from emporium.functions.time import utc_day, utc_month
from emporium.plans.gold import Marts
from emporium.plans.layers import Layers
from emporium.plans.versions import new_folder, put_in_force, read_current
from emporium.session import work_dir

TABLE = "sales_fact"
PURCHASED = "order_purchase_timestamp"


def store_sales(fact: DataFrame, root: str) -> None:
    """Replace the store under ``root`` with ``fact``, one partition per purchase month.

    Rows without a purchase time get a partition of their own. Rebalancing gathers a
    month's rows into few files and still spreads a large month over many tasks.
    """
    folder = new_folder(root)
    dated = fact.withColumn("sale_month", utc_month(F.col(PURCHASED)))
    dated.hint("rebalance", "sale_month").write.partitionBy("sale_month").parquet(f"{folder}/{TABLE}")
    put_in_force(fact.sparkSession, root, folder)


def read_sales(spark: SparkSession, root: str, first: date, last: date) -> DataFrame:
    """Stored sales purchased from ``first`` to ``last`` inclusive; other months are not read."""
    day = utc_day(F.col(PURCHASED))
    months = F.col("sale_month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)))
    return read_current(spark, root, TABLE).filter(months & day.between(F.lit(first), F.lit(last))).drop("sale_month")


def describe_partitions(stored: DataFrame) -> DataFrame:
    """Rows, orders, purchase times and revenue of each stored month."""
    return stored.groupBy(F.col("sale_month").cast("date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
        sum_2dp("revenue").alias("total_revenue"),
    )


def partitioned_sales_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales of a folder of raw tables by month and describe what was stored."""
    root = work_dir(spark, "sales-store")
    store_sales(Marts(Layers.from_folder(spark, data_dir)).sales_fact(), root)
    return describe_partitions(read_current(spark, root, TABLE))
