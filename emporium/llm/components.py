"""Connected components of a link table, for graphs larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.store import stored

# Parts into which the neighbours of each node are dealt, so that no task gets all of a hub's.
SHARES = 64


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node among them and itself.

    ``links`` holds (a, b) with b < a. With ``larger_only`` each node moves its larger
    neighbours; otherwise it moves its smaller ones and itself.
    """
    if larger_only:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links
    ends = ends.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)))
    root = F.least(F.col("a"), F.min("least").over(Window.partitionBy("a")))
    shares = ends.groupBy("a", "share").agg(F.min("b").alias("least")).select("a", "share", root.alias("root"))
    joined = ends.join(shares, ["a", "share"])
    if larger_only:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.filter("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of ids, in any order; a link of a node with itself says
    nothing. Returns (node, component) for every node that is linked to another one.
    Alternates two kinds of star until nothing moves; the number of rounds grows with
    the logarithm of the longest chain, and no round holds a component in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    current = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), "links"
    )
    before = _digest(current)
    while before[0]:
        current = stored(_star(_star(current, larger_only=True), larger_only=False), "links")
        after = _digest(current)
        if after == before:
            break
        before = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
