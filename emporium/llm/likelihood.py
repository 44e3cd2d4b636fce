"""Probability of documents under a subword language model that sums over all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.pieces import Vocabulary
from emporium.llm.store import stored
from emporium.llm.tokenise import Encoder

HELD_OUT = 2
FOLDS = 7
# The most frequent words are scored where the text is read; the table that every task
# gets has at most this many, of at most this many bytes each. All others are joined.
LOCAL_WORDS = 100_000
LOCAL_WORD_BYTES = 32
# Taken from the count of every word for words that are spelt out.
DISCOUNT = 0.75
# Distinct words a task counts before it passes them on.
COUNTED_WORDS = 1_000_000


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every word of every text, n counting training documents only.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        training, other = Counter(), set()
        table = lambda: pd.DataFrame(
            {"word": [*training, *(other - training.keys())], "n": [*training.values()] + [0] * len(other - training.keys())}
        )
        for batch in batches:
            for held_out, text in zip(batch["held_out"], batch["text"]):
                words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
                (other if held_out else training).update(words)
            if len(training) + len(other) > COUNTED_WORDS:
                yield table()
                training, other = Counter(), set()
        yield table()

    texts = docs.select(is_held_out().alias("held_out"), "text")
    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_probabilities(words: DataFrame, vocabulary: Vocabulary) -> tuple[dict[str, float], list[float]]:
    """Natural log probability of each piece and each byte in words that are spelt out.

    The vocabulary's own scores segment each distinct training word once. Every piece
    counts once more than it is found.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, total = Encoder(vocabulary), np.zeros(vocabulary.size, dtype=np.int64)
        for batch in batches:
            for word in batch["word"]:
                for i in encoder.encode(" " + word.decode("utf-8", "surrogatepass")):
                    total[i] += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"piece": seen, "n": total[seen]})

    found = words.filter("n > 0").select("word").mapInPandas(count, "piece long, n long")
    total = np.ones(vocabulary.size)
    for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        total[r["piece"]] += r["n"]
    log_p = np.log(total / total.sum())
    return {p: float(log_p[i]) for p, i in vocabulary.ids.items()}, [float(log_p[i]) for i in vocabulary.byte_ids]


def marginal(word: str, pieces: dict[str, float], byte_log_p: list[float], longest: int) -> float:
    """Log of the summed probability of all ways to build a word from pieces.

    Forward recursion over the positions of the word, in logs. A character that is no
    piece is built from its bytes.
    """
    total = [0.0]
    get = pieces.get
    for j in range(1, len(word) + 1):
        ways = [total[i] + p for i in range(max(0, j - longest), j) if (p := get(word[i:j])) is not None]
        if word[j - 1] not in pieces:
            ways.append(total[-1] + sum(byte_log_p[b] for b in word[j - 1].encode("utf-8", "surrogatepass")))
        top = max(ways)
        total.append(top if len(ways) == 1 else top + math.log(sum([math.exp(w - top) for w in ways])))
    return total[-1]


def _with_log_probability(words: DataFrame, vocabulary: Vocabulary, tokens: int, distinct: int) -> DataFrame:
    """Adds log_p, the log10 probability of each word taken whole or spelt in any way.

    A word taken whole has its frequency less DISCOUNT. What that leaves over is the
    probability that a word is spelt from pieces.
    """
    pieces, byte_log_p = piece_probabilities(words, vocabulary)
    spelt = DISCOUNT * distinct + 1

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            log_p = []
            for word, n in zip(batch["word"], batch["n"]):
                text = " " + word.decode("utf-8", "surrogatepass")
                by_pieces = marginal(text, pieces, byte_log_p, vocabulary.longest) + math.log(spelt)
                whole = math.log(n - DISCOUNT) if n else -math.inf
                top = max(by_pieces, whole)
                both = top + math.log1p(math.exp(min(by_pieces, whole) - top))
                log_p.append((both - math.log(tokens + 2)) / math.log(10))
            yield batch.assign(log_p=log_p)

    return words.mapInPandas(score, "word binary, n long, log_p double")


class _Local(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def score_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Log10 probability of every text, with a plain word model for comparison.

    Takes ``doc_id`` (unique) and ``text``; null counts as empty. Models learn from the
    documents outside one of seven folds by id. Returns ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (of those, seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with one added to each count) and
    ``score``: the probability of the words, each summed over taking it whole and every
    way to build it from the vocabulary's pieces, and of the end. An empty text has only
    the end.

    Each distinct word of the corpus is counted and scored once. Frequent words are then
    looked up where a text is read, and a join on the word brings in the rest.
    """
    counted = stored(word_counts(docs), "word-counts")
    n_ends = docs.filter(~is_held_out()).count()
    sums = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n, v = sums[0] + n_ends, sums[1] + (n_ends > 0)
    scored = stored(_with_log_probability(counted, vocabulary, n, sums[1]), "word-scores")

    frequent = (
        scored.filter((F.octet_length("word") <= LOCAL_WORD_BYTES) & (F.col("n") > 0))
        .orderBy(F.desc("n"), "word")
        .limit(LOCAL_WORDS)
        .toPandas()
    )
    names = [bytes(w) for w in frequent["word"]]
    known_n = frequent["n"].to_numpy(dtype=np.float64)
    log_p = frequent["log_p"].to_numpy(dtype=np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((names, np.log10(known_n + 1), log_p))
    unit = math.log10(n + v + 1)
    end = (math.log10(n_ends + 1) - unit, math.log10((n_ends + 1) / (n + 2)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, log_n, log_p = shared.value
        place = _Local(zip(names, range(len(names))))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
                at = np.fromiter(map(place.__getitem__, words), dtype=np.int64, count=len(words))
                found = at >= 0
                rare = Counter(compress(words, ~found)) if not found.all() else {}
                at = at[found]
                rows.append(
                    (
                        doc_id,
                        len(words) + 1,
                        len(at) + (n_ends > 0),
                        log_n[at].sum() - len(words) * unit + end[0],
                        log_p[at].sum() + end[1],
                        list(rare),
                        list(rare.values()),
                    )
                )
            yield pd.DataFrame(rows, columns=["doc_id", *figures, "rare", "times"])

    figures = ["n_tokens", "n_known", "base_score", "score"]
    parts = docs.select("doc_id", "text").mapInPandas(
        score,
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<binary>, times array<long>",
    )
    # A document's figures go with its first rare word only, so that sums count them once.
    # A document without rare words gets a key that no word can have.
    spread = parts.select(
        "doc_id", *figures, F.posexplode_outer(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times")))
    ).select(
        "doc_id",
        F.coalesce("col.word", F.concat(F.lit(" "), F.col("doc_id").cast("string")).cast("binary")).alias("word"),
        F.coalesce("col.times", F.lit(0)).alias("times"),
        *[F.when(F.coalesce("pos", F.lit(0)) == 0, F.col(c)).otherwise(0).alias(c) for c in figures],
    )
    words = scored.withColumn("log_n", F.log10(F.col("n") + 1))
    return (
        spread.join(words, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base_score") + F.coalesce(F.col("times") * F.col("log_n"), F.lit(0.0))).alias("base_score"),
            F.sum(F.col("score") + F.coalesce(F.col("times") * F.col("log_p"), F.lit(0.0))).alias("score"),
        )
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(n).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
