"""Language identification from text, declared language, address suffix and host."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.store import stored

UNKNOWN = "und"
# The text model is fitted on about this many documents of each declared language, or all if it has fewer.
TRAINING_DOCS = 4000
# Languages whose counts are fetched at a time.
FETCHED_LANGUAGES = 50
BUCKETS = 1 << 16
GRAM = 4
# Neighbouring grams share most of their bytes, so each counts for a part of its own.
GRAM_WEIGHT = 1 / GRAM
# Documents that a suffix's or host's own counts must outweigh before they prevail.
PRIOR_STRENGTH = 20.0
MIN_CONFIDENCE = 0.5
NOT_LETTERS = (string.digits + string.punctuation).encode()
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def language_code(lang: Column) -> Column:
    """Primary language of a declared tag, such as "en" for " EN-us "; null for what is no language tag."""
    code = F.regexp_extract(F.lower(F.trim(lang)), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(code != "", code)


def _grams(text: str | None) -> np.ndarray:
    """Bucket of every run of four bytes of the lower-cased text without digits and ASCII signs."""
    letters = (text or "").lower().encode("utf-8", "surrogatepass").translate(None, NOT_LETTERS)
    data = np.frombuffer(letters, dtype=np.uint8).astype(np.uint32)
    count = len(data) - GRAM + 1
    if count < 1:
        return np.empty(0, dtype=np.uint32)
    total = np.zeros(count, dtype=np.uint32)
    for i in range(GRAM):
        total += data[i : i + count] * _STEPS[i]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total >> np.uint32(16)


def gram_counts(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """(lang, bucket, n) over about ``training_docs`` documents of each declared language.

    Documents are chosen by a hash of their id. A language with fewer documents gives all
    of them, so a rare one is known however large the corpus is.
    """
    labelled = docs.select("doc_id", "text", language_code(F.col("lang")).alias("lang")).filter("lang is not null and text is not null")
    limits = labelled.groupBy("lang").agg((F.lit(float(1 << 40)) * training_docs / F.count("*")).alias("limit"))
    # One row a language, as in the model itself.
    chosen = labelled.join(F.broadcast(limits), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("limit"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                n = sum(np.bincount(_grams(t), minlength=BUCKETS) for t in texts)
                seen = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": n[seen]})

    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class TextModel:
    """Log probability of each byte gram in each language, and in text of no known language."""

    def __init__(self, counts: DataFrame):
        counts = stored(counts, "gram-counts")
        self.languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
        n = np.full((BUCKETS, len(self.languages) + 1), 0.1, dtype=np.float32)
        n[:, -1] = 1.0
        for first in range(0, len(self.languages), FETCHED_LANGUAGES):
            some = self.languages[first : first + FETCHED_LANGUAGES]
            rows = counts.filter(F.col("lang").isin(some)).toPandas()
            column = {lang: first + i for i, lang in enumerate(some)}
            n[rows["bucket"].to_numpy(dtype=np.int64), rows["lang"].map(column).to_numpy(dtype=np.int64)] += rows["n"]
        n /= n.sum(axis=0, dtype=np.float64).astype(np.float32)
        self.log_probability = np.log(n, out=n)
        self.languages.append(UNKNOWN)

    def scores(self, text: Column) -> Column:
        """Weighted log likelihood of a text under each language, in the order of ``languages``."""
        table = self.log_probability

        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([(table[_grams(t)].sum(axis=0, dtype=np.float64) * GRAM_WEIGHT).tolist() for t in texts])

        return F.pandas_udf(score, "array<double>")(text)


def _suffix(host: Column) -> Column:
    """Last label of an address, such as "de" or "com"; empty for a bare name."""
    return F.regexp_extract(F.lower(host), r"\.([a-z0-9-]+)$", 1)


def evidence(guesses: DataFrame, languages: list[str]) -> DataFrame:
    """Log weight of each language for every (host, declared) pair that occurs.

    ``guesses`` has host, declared and guess (the language the text alone suggests).
    Shares over all documents are the prior of each address suffix, whose smoothed
    shares are the prior of each host. The declared language counts by how often texts
    of each language carry that declaration. All of it is counted by grouping.
    """
    counts = stored(guesses.groupBy("host", "declared", "guess").count(), "guesses").withColumn("suffix", _suffix(F.col("host")))
    per = lambda keys: counts.groupBy(*keys).agg(
        F.array(*[F.sum(F.when(F.col("guess") == g, F.col("count")).otherwise(0)).cast("double") for g in languages]).alias("n")
    )
    total = lambda n: F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
    smoothed = lambda n, prior: F.zip_with(
        n, prior, lambda x, p: (x + PRIOR_STRENGTH * p) / (total(F.col("n")) + PRIOR_STRENGTH)
    )
    k = len(languages)
    overall = per([]).select(
        F.transform("n", lambda x: (x + 1) / (total(F.col("n")) + k)).alias("overall"), F.col("n").alias("all_n")
    )
    suffixes = per(["suffix"]).crossJoin(F.broadcast(overall)).select("suffix", smoothed("n", "overall").alias("by_suffix"))
    hosts = per(["host", "suffix"]).join(suffixes, "suffix").select("host", smoothed("n", "by_suffix").alias("by_host"))
    n_declared = counts.agg(F.count_distinct("declared").alias("n_declared"))
    declared = (
        per(["declared"])
        .crossJoin(F.broadcast(overall))
        .crossJoin(F.broadcast(n_declared))
        .select("declared", F.zip_with("n", "all_n", lambda x, t: (x + 1) / (t + F.col("n_declared") + 1)).alias("by_declared"))
    )
    return (
        counts.select("host", "declared")
        .distinct()
        .join(hosts, "host")
        .join(declared, "declared")
        .select("host", "declared", F.zip_with("by_host", "by_declared", lambda h, d: F.log(h) + F.log(d)).alias("weight"))
    )


def identify(docs: DataFrame, model: TextModel | None = None) -> DataFrame:
    """(doc_id, language, confidence, accepted) of each document.

    Takes ``doc_id``, ``text``, ``lang`` (the language declared in the page's markup, or
    null) and ``source`` (host name, or null); other columns are ignored. Declarations count
    by their primary language, and those that name none as missing. Repeated rows each
    give a row.

    A document's posterior combines the likelihood of its text with how usual each
    language is on its host, smoothed by its address suffix and by the whole corpus, and
    with the declared language. "und" stands for text that fits no known language better
    than chance. Such documents, those without text, and those whose best language is no
    more likely than not are not accepted.
    """
    return _judged(docs, model).select("doc_id", *[F.col(f"__{c}").alias(c) for c in ("language", "confidence", "accepted")])


def keep_identified(docs: DataFrame, model: TextModel | None = None) -> DataFrame:
    """The documents whose language is accepted, with every column as it came."""
    return _judged(docs, model).filter("__accepted").select([F.col(f"`{c}`") for c in docs.columns])


def _judged(docs: DataFrame, model: TextModel | None) -> DataFrame:
    """The documents with the columns of ``identify``, under names that clash with none of theirs."""
    model = model or TextModel(gram_counts(docs))
    languages = model.languages
    host, declared = F.coalesce("source", F.lit("")), F.coalesce(language_code(F.col("lang")), F.lit(""))
    best = lambda scores: F.get(F.array(*[F.lit(g) for g in languages]), (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))
    scored = docs.withColumns({"__host": host, "__declared": declared, "__scores": model.scores(F.col("text"))})
    guesses = scored.select(
        F.col("__host").alias("host"), F.col("__declared").alias("declared"), best(F.col("__scores")).alias("guess")
    )
    weights = stored(evidence(guesses, languages), "language-evidence")
    weights = weights.select([F.col(c).alias(f"__{c}") for c in weights.columns])
    posterior = F.zip_with("__scores", "__weight", lambda s, w: s + w)
    top = F.array_max("__posterior")
    mass = F.aggregate(F.transform("__posterior", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    has_text = F.coalesce("text", F.lit("")).rlike(r"\p{L}")
    return (
        scored.join(weights, ["__host", "__declared"])
        .withColumn("__posterior", posterior)
        .withColumn("__language", F.when(has_text, best(F.col("__posterior"))).otherwise(UNKNOWN))
        .withColumn("__confidence", 1 / mass)
        .withColumn("__accepted", (F.col("__language") != UNKNOWN) & (F.col("__confidence") > MIN_CONFIDENCE))
    )
