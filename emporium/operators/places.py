"""Areas near each other, and one name per city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporium.operators.insights import EARTH_RADIUS_KM

# Edge of the cubes searched first, and how much wider each further search is.
FIRST_EDGE_KM = 25.0
WIDER = 4


def area_centres(geolocation: DataFrame) -> DataFrame:
    """(zip_code_prefix, x, y, z) of each area, in km from the centre of the earth.

    An area lies at the mean latitude and longitude of its rows.
    """
    mean = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.radians(F.avg("geolocation_lat")).alias("lat"), F.radians(F.avg("geolocation_lng")).alias("lng")
    )
    return mean.select(
        "zip_code_prefix",
        (EARTH_RADIUS_KM * F.cos("lat") * F.cos("lng")).alias("x"),
        (EARTH_RADIUS_KM * F.cos("lat") * F.sin("lng")).alias("y"),
        (EARTH_RADIUS_KM * F.sin("lat")).alias("z"),
    )


def _cube(edge: float) -> Column:
    return F.struct(*[F.floor(F.col(c) / edge).alias(c) for c in "xyz"])


def _nearest(pending: DataFrame, sellers: DataFrame, edge: float, count: int) -> DataFrame:
    """The nearest sellers of each pending area among those in its cube and the 26 around it."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = F.flatten(F.flatten(F.transform(steps, lambda i: F.transform(steps, lambda j: F.transform(steps, lambda k: F.struct(
        (F.floor(F.col("x") / edge) + i).alias("x"), (F.floor(F.col("y") / edge) + j).alias("y"), (F.floor(F.col("z") / edge) + k).alias("z")
    ))))))
    own = sellers.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.struct("x", "y", "z").alias("there"), _cube(edge).alias("cube"))
    found = pending.select("zip_code_prefix", F.struct("x", "y", "z").alias("here"), F.explode(around).alias("cube")).join(own, "cube")
    chord = F.sqrt(sum(F.pow(F.col(f"here.{c}") - F.col(f"there.{c}"), 2) for c in "xyz"))
    arc = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    order = Window.partitionBy("zip_code_prefix").orderBy("distance_km", "seller_zip_code_prefix")
    return (
        found.withColumn("distance_km", F.round(arc, 3))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= count)
        .select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "rank", "seller_zip_code_prefix", "distance_km")
    )


def nearest_seller_areas(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, root: str, count: int = 3) -> DataFrame:
    """The ``count`` seller areas nearest to each customer area, exact at any distance.

    Areas without coordinates are left out. Space is cut into cubes. An area is done when
    its last neighbour found is nearer than an edge, since whatever lies outside the cubes
    around it is further away; the others search again with wider cubes. Rounds are written
    under ``root``.
    """
    spark, centres = customers.sparkSession, area_centres(geolocation)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    areas = lambda df, column: stored(centres.join(df.select(F.col(column).alias("zip_code_prefix")).distinct(), "zip_code_prefix", "left_semi"), column)
    pending, there = areas(customers, "customer_zip_code_prefix"), areas(sellers, "seller_zip_code_prefix")
    edge, number, done = FIRST_EDGE_KM, 0, None
    while True:
        last = edge > 2 * EARTH_RADIUS_KM
        found = stored(_nearest(pending, there, edge, count), f"found-{number}")
        sure = found.filter((F.col("rank") == count) & (F.col("distance_km") < edge - 0.001)).select("customer_zip_code_prefix")
        near = found if last else found.join(sure, "customer_zip_code_prefix", "left_semi")
        done = near if done is None else done.unionByName(near)
        if last:
            return done
        pending = stored(pending.join(sure, pending["zip_code_prefix"] == sure["customer_zip_code_prefix"], "left_anti"), f"pending-{number}")
        if pending.isEmpty():
            return done
        edge, number = edge * WIDER, number + 1


@F.pandas_udf(StringType())
def plain_spelling(names: pd.Series) -> pd.Series:
    """Names without accents, with single spaces inside and none at the ends."""
    bare = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return names.map(lambda name: " ".join(bare(name).split()))


def city_names(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One name for all spellings of a city: the one that most rows use.

    Spellings are counted first, so names are only compared once each.
    """
    places = [
        df.select(F.col(f"{side}_state").alias("state"), F.col(f"{side}_city").alias("spelling"))
        for side, df in (("customer", customers), ("seller", sellers), ("geolocation", geolocation))
    ]
    rows = places[0].unionByName(places[1]).unionByName(places[2]).filter("spelling <> ''")
    counted = rows.groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count")).withColumn("plain", plain_spelling("spelling"))
    # The smallest of (-count, spelling) is the most frequent spelling, ties by text.
    best = F.min(F.struct(-F.col("row_count"), "spelling")).over(Window.partitionBy("state", "plain"))
    return counted.select("state", "spelling", best["spelling"].alias("city_name"), "row_count")
