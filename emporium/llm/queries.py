"""Ready-made jobs over a folder of corpus tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    alignment, exact_dedup, language, likelihood, mixing, near_dedup, personal_data, phrases, quality, repeats, simhash, tokenise,
)
from emporium.llm.pieces import Vocabulary, load_vocabulary

VOCABULARY_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in the given folder, or in the one that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def default_pair(tokenizer_dir: str | None = None) -> alignment.TokenizerPair:
    """The byte-level vocabulary and the piece model in the given folder, or in the one that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.load_pair(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, VOCABULARY_FILE))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of texts that are equal without white space."""
    return exact_dedup.label_copies(documents(spark, folder))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the subword and the plain word model."""
    return likelihood.score_documents(documents(spark, folder), default_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, divergence from the language's usual text, and verdict."""
    return quality.assess(documents(spark, folder)).drop("class_distance", "word_distance")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes because 400 bytes of it also occur elsewhere."""
    cut = repeats.remove_repeats(documents(spark, folder))
    return cut.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, how sure it is, and whether the document is accepted."""
    found = language.identify(documents(spark, folder))
    return found.select("doc_id", "language", "confidence", F.col("accepted").alias("kept"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, long ones in several parts, and whether they decode to the same text."""
    return tokenise.encode(documents(spark, folder), default_vocabulary())


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that large sources count for less than their size, in random order."""
    return mixing.mix(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(documents(spark, folder))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts, and all spans as text."""
    found = personal_data.find_spans(documents(spark, folder))
    listed = lambda kind: F.transform(
        F.array_sort(F.transform(kind, lambda s: F.struct(s["start"], s["end"]))),
        lambda s: F.concat(F.lit(f"{kind}:"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")),
    )
    base = F.concat(*[listed(k) for k in personal_data.KINDS])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("term")), ",").alias("spans"),
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document."""
    return alignment.alignment_scores(documents(spark, folder), default_pair())


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return phrases.collocations(documents(spark, folder))


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of close fingerprints it belongs to."""
    return simhash.near_duplicates(documents(spark, folder))
