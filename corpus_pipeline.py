"""From raw documents to tokens: language, exact and near copies, source mixture, encoding.

Each stage takes (spark, docs, folder) and returns the documents for the next one; the
last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm.exact_dedup import drop_copies
from emporium.llm.language import keep_identified
from emporium.llm.mixing import mix
from emporium.llm.near_dedup import drop_near_duplicates
from emporium.llm.queries import default_vocabulary, documents
from emporium.llm.store import stored
from emporium.llm.tokenise import encode
from emporium.session import limit_batches

# Share of common word sequences, in percent, from which two documents count as one.
NEAR_COPY_PERCENT = 80


def accepted_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known."""
    limit_batches(spark)
    return keep_identified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated by their source's weight, in random order."""
    return mix(docs).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    limit_batches(spark)
    return encode(docs, default_vocabulary())


STAGES = [
    ("language", accepted_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("source mixture", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
