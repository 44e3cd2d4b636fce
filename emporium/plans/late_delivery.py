"""How likely an order is to miss its promised date, learnt from past deliveries.

An order is late if its delivery takes longer than the days promised at purchase. The model
therefore stores how often past deliveries took longer than each number of days, and how
much more or less often than that each seller's orders were late.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.time import SECONDS_PER_DAY
from emporium.plans.layers import Layers
from emporium.session import work_dir

CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)
# Orders younger than this at the cutoff are left out: of these only quick deliveries are known.
SETTLING_DAYS = 60
# Longer deliveries and promises count as this long, which bounds the table of days.
MAX_DAYS = 365
# Late orders that a seller is credited with beforehand, both expected and seen.
PRIOR_LATE = 10.0


def _days(start: str, end: str) -> Column:
    """Days between two timestamps to the nearest whole day, from 0 to MAX_DAYS."""
    days = F.round((F.unix_seconds(end) - F.unix_seconds(start)) / SECONDS_PER_DAY)
    return F.when(days.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(MAX_DAYS), days))).cast("int")


def _promised() -> Column:
    return _days("order_purchase_timestamp", "order_estimated_delivery_date")


def _is_late() -> Column:
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def _order_sellers(items: DataFrame) -> DataFrame:
    return items.select("order_id", "seller_id").distinct()


def learn(orders: DataFrame, items: DataFrame, root: str, cutoff: datetime = CUTOFF) -> None:
    """Write the model to ``root`` from what was known before ``cutoff``.

    ``longer`` has one row per number of promised days with the share of deliveries that took
    longer; the row without days is for orders without a promised date. ``sellers`` has each
    seller's late orders over those expected from the promises. Without any past delivery
    every share is one half.
    """
    spark, end = orders.sparkSession, F.lit(cutoff)
    settled = end - F.expr(f"interval {SETTLING_DAYS} days")
    past = orders.filter((F.col("order_purchase_timestamp") < settled) & (F.col("order_delivered_customer_date") < end))
    smoothed = lambda seen, of: (F.coalesce(seen, F.lit(0)) + 0.5) / (of + 1)

    took = past.groupBy(_days("order_purchase_timestamp", "order_delivered_customer_date").alias("took")).agg(F.count("*").alias("n"))
    longer = took.select(F.explode(F.sequence(F.lit(0), "took")).alias("days"), "n").groupBy("days").agg(F.sum("n").alias("n"))
    total = took.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    every = spark.range(MAX_DAYS + 1).select(F.col("id").cast("int").alias("days"))
    by_days = every.join(longer, "days", "left").crossJoin(total).select("days", smoothed(F.col("n"), F.col("total")).alias("share"))
    overall = past.agg(smoothed(F.count_if(_is_late()), F.count(_is_late())).alias("share")).select(F.lit(None).cast("int").alias("days"), "share")
    by_days.unionByName(overall).coalesce(1).write.parquet(f"{root}/longer")

    shares = spark.read.parquet(f"{root}/longer")
    judged = past.filter(_is_late().isNotNull()).select("order_id", _promised().alias("days"), _is_late().cast("int").alias("late"))
    per_seller = (
        judged.join(F.broadcast(shares), "days")
        .join(_order_sellers(items), "order_id")
        .groupBy("seller_id")
        .agg(((F.sum("late") + PRIOR_LATE) / (F.sum("share") + PRIOR_LATE)).alias("factor"))
    )
    per_seller.write.parquet(f"{root}/sellers")


def late_risk(orders: DataFrame, items: DataFrame, root: str) -> DataFrame:
    """(order_id, late_risk) of each distinct order by the model under ``root``.

    Uses the purchase time, the promised date and the sellers of the order's items. Unknown
    sellers and orders without items count as average; several sellers count equally.
    """
    spark = orders.sparkSession
    shares = F.broadcast(spark.read.parquet(f"{root}/longer").withColumnRenamed("days", "promised"))
    wanted = orders.select("order_id", _promised().alias("days"))
    sellers = _order_sellers(items).join(orders.select("order_id"), "order_id", "left_semi")
    factors = (
        sellers.join(spark.read.parquet(f"{root}/sellers"), "seller_id", "left")
        .groupBy("order_id")
        .agg(F.avg(F.coalesce("factor", F.lit(1.0))).alias("factor"))
    )
    risk = F.least(F.lit(1.0), F.col("share") * F.coalesce("factor", F.lit(1.0)))
    return (
        wanted.join(shares, F.col("days").eqNullSafe(F.col("promised")))
        .join(factors, "order_id", "left")
        .groupBy("order_id")
        .agg(F.round(F.max(risk), 4).alias("late_risk"))
    )


def assess(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """How well scores fit what happened: one row over the orders delivered since.

    ``ordered_share`` is the share of pairs of a late and a punctual order in which the late
    one has the higher risk, equal ones counting half. ``mean_risk`` should be near ``late_share``.
    """
    known = scored.join(orders.filter(_is_late().isNotNull()).select("order_id", _is_late().alias("late")), "order_id")
    # Risks have four decimals, so at most 10,001 rows are put in order.
    levels = known.groupBy("late_risk").agg(F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("punctual"))
    below = F.sum("punctual").over(Window.orderBy("late_risk")) - F.col("punctual") / 2
    late, punctual = F.sum("late"), F.sum("punctual")
    return levels.withColumn("below", below).agg(
        (late + punctual).alias("orders"),
        late.alias("late_orders"),
        F.try_divide(F.sum(F.col("late") * F.col("below")), late * punctual).alias("ordered_share"),
        F.try_divide(late, late + punctual).alias("late_share"),
        F.try_divide(F.sum(F.col("late_risk") * (F.col("late") + F.col("punctual"))), late + punctual).alias("mean_risk"),
    )


def late_delivery_risk(orders: DataFrame, items: DataFrame, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Learn before ``cutoff``, score the orders purchased since and store model, scores and report."""
    spark = orders.sparkSession
    learn(orders, items, root, cutoff)
    new = orders.filter(F.col("order_purchase_timestamp") >= F.lit(cutoff))
    late_risk(new, items, root).write.parquet(f"{root}/scores")
    scored = spark.read.parquet(f"{root}/scores")
    assess(scored, new).write.parquet(f"{root}/report")
    return scored


def late_delivery_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of a late delivery for each order of a folder purchased since the cutoff."""
    layers = Layers.from_folder(spark, data_dir)
    return late_delivery_risk(layers.silver("shop_orders"), layers.silver("order_items"), work_dir(spark, "late-delivery"))
