"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.store import stored

BALANCE = 0.7
SEED = 17


def balanced_weights(docs: DataFrame, exponent: float = BALANCE) -> DataFrame:
    """(source, weight) with weights in proportion to a power of each source's size.

    1 keeps the sources' own shares, 0 gives every source the same share.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """(source, rate, cumulative): mean copies per document that give each source its weight.

    The result has ``epochs`` times as many documents as the input on average. A source
    without a weight, or with one that is not positive, gets the rate 0. ``cumulative``
    lists the Poisson distribution's probabilities of at most 0, 1, 2, ... copies, as far
    as a double can tell them from 1.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    wanted = weights.select(F.col("source").alias("wanted"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    sized = counts.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").fillna(0.0, ["weight"])
    total = sized.agg(F.sum("n").alias("all_docs"), F.sum("weight").alias("all_weight"))
    rate = F.coalesce(
        F.try_divide(F.lit(float(epochs)) * F.col("all_docs") * F.col("weight"), F.col("all_weight") * F.col("n")),
        F.lit(0.0),
    )
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 24).cast("int")
    # Each step adds one term in logs, so that large rates do not underflow.
    terms = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(
            (-F.col("rate")).alias("log_term"),
            F.exp(-F.col("rate")).alias("total"),
            F.array(F.exp(-F.col("rate"))).alias("sums"),
        ),
        lambda acc, k: _next_term(acc, k),
        lambda acc: acc["sums"],
    )
    return (
        sized.crossJoin(F.broadcast(total))
        .withColumn("rate", rate)
        .select("source", "rate", F.when(F.col("rate") > 0, terms).otherwise(F.array(F.lit(1.0))).alias("cumulative"))
    )


def _next_term(acc: Column, k: Column) -> Column:
    log_term = acc["log_term"] + F.log(F.col("rate") / k)
    total = acc["total"] + F.exp(log_term)
    return F.struct(log_term.alias("log_term"), total.alias("total"), F.array_append(acc["sums"], total).alias("sums"))


def mix(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """Documents repeated so that sources appear in proportion to their weights, shuffled.

    Takes ``doc_id``, ``source`` and any other columns, and returns them with ``copy``
    (from 1), unless they have a column of that name, which then stays. ``weights`` has (source, weight), one row a source; without it
    ``balanced_weights`` is used. A null source is a source of its own.

    A document's hash places it in the Poisson distribution with its source's mean
    rate, which fixes how often it appears: the same in every run, whatever the
    partitions. Rows are then dealt out and sorted by another hash. Only the table of
    sources is joined, and only each document's own rows are repeated.
    """
    rates = stored(repetition_rates(docs, balanced_weights(docs) if weights is None else weights, epochs), "rates")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    copies = F.size(F.filter("__cumulative", lambda p: p <= F.col("__place")))
    keyed = rates.select(F.col("source").alias("__source"), F.col("cumulative").alias("__cumulative"))
    repeated = (
        docs.join(keyed, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__place", place)
        .withColumn("__copies", copies)
        .filter("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .drop("__source", "__cumulative", "__place", "__copies")
        .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", "__copy"))
    )
    shuffled = repeated.repartition("__order").sortWithinPartitions("__order").drop("__order")
    return shuffled.drop("__copy") if "copy" in docs.columns else shuffled.withColumnRenamed("__copy", "copy")
