"""Quality rules: repetition counts and divergence from each language's usual text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.store import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Words from which on a language is its own reference.
MIN_REFERENCE_WORDS = 1000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A common word makes up at least this share of its language's words.
COMMON_SHARE = 0.004
# Largest Jensen-Shannon distance (0 equal, 1 disjoint) of character classes in text that is kept.
MAX_CLASS_DISTANCE = 0.28
# Largest distance of common words, as a share of the distance that text without any of
# them has. Shares vary more in short text, so it may have this much more, over its words;
# at MIN_WORDS the sum is still under 1.
MAX_WORD_SHARE = 0.7
SHORT_TEXT_WORDS = 14
CLASSES = ["lower", "upper", "digit", "space", "other"]


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))


def _window_hashes() -> Column:
    """64-bit hash of every three words in a row."""
    count = F.greatest(F.size("words") - 2, F.lit(0))
    return F.transform(F.arrays_zip(*[F.slice("words", F.lit(i), count) for i in (1, 2, 3)]), lambda w: F.xxhash64(w))


def _twins(values: str, same) -> Column:
    """Elements of a sorted array that agree with a neighbour."""
    at = lambda i: F.get(values, i)
    return F.filter(
        F.col(values),
        lambda x, i: F.coalesce(same(x, at(i - 1)), F.lit(False)) | F.coalesce(same(x, at(i + 1)), F.lit(False)),
    )


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: words, their characters, symbols, repeated lines and words, character classes.

    Words are runs of characters other than ASCII white space; null text has none.

    Repeated words lie in a three-word window found at least twice. Texts that have such
    windows are found by their hashes. Only there, a first sort packs part of the hash and
    the position into one number and finds the few windows that may have a twin, and only
    those are compared in full.
    """
    low = (1 << 31) - 1
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    left = lambda column, pattern: F.char_length(column) - F.char_length(F.regexp_replace(column, pattern, ""))
    return (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", _words(F.col("text")))
        .withColumn("lines", lines)
        .withColumn("rest", F.regexp_replace("text", r"\p{Ll}+", ""))
        .withColumn("windows", _window_hashes())
        .withColumn(
            "windows",
            F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")).otherwise(
                F.array().cast("array<bigint>")
            ),
        )
        .withColumn(
            "packed",
            F.sort_array(
                F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
            ),
        )
        .withColumn("packed", _twins("packed", lambda x, y: x.bitwiseAND(F.lit(~low)) == y.bitwiseAND(F.lit(~low))))
        .withColumn(
            "maybe",
            F.sort_array(
                F.transform(
                    "packed",
                    lambda x: F.struct(
                        F.get("windows", x.bitwiseAND(F.lit(low)).cast("int")).alias("h"),
                        x.bitwiseAND(F.lit(low)).cast("int").alias("at"),
                    ),
                )
            ),
        )
        .withColumn("starts", F.sort_array(F.transform(_twins("maybe", lambda x, y: x["h"] == y["h"]), lambda x: x["at"])))
        .select(
            "doc_id",
            "lang",
            "words",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            left(F.col("rest"), SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(
                F.transform(
                    "starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - s, F.lit(3)))
                ),
                F.lit(0),
                lambda a, b: a + b,
            )
            .cast("long")
            .alias("n_repeat_words"),
            (F.char_length("text") - F.char_length("rest")).cast("double").alias("lower"),
            left(F.col("rest"), r"\p{Lu}+").cast("double").alias("upper"),
            left(F.col("rest"), r"\p{Nd}+").cast("double").alias("digit"),
            left(F.col("rest"), r"\s+").cast("double").alias("space"),
            left(F.col("rest"), r"[^\p{Lu}\p{Nd}\s]+").cast("double").alias("other"),
        )
    )


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence, in bits."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return (part(p, q) + part(q, p)) / 2


def _each_word(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.explode(_words(F.coalesce("text", F.lit("")))).alias("word")
    )


def _reference(totals: DataFrame) -> DataFrame:
    """Usual shares of character classes per language; small languages take those of all documents."""
    names = [f"all_{c}" for c in CLASSES]
    every = sum((F.col(c) for c in names), F.lit(0.0))
    shares = lambda prefix: [F.try_divide(F.col(f"all_{c}"), every).alias(f"{prefix}_{c}") for c in CLASSES]
    together = totals.agg(*[F.sum(c).alias(c) for c in names])
    together = together.select(shares("any"))
    own = totals.select("lang", "all_words", *shares("all"))
    large = F.col("all_words") >= MIN_REFERENCE_WORDS
    return own.crossJoin(F.broadcast(together)).select(
        "lang", "all_words", *[F.when(large, F.col(f"all_{c}")).otherwise(F.col(f"any_{c}")).alias(f"all_{c}") for c in CLASSES]
    )


def assess(docs: DataFrame) -> DataFrame:
    """Quality counts and verdict for each document.

    Takes ``doc_id`` (unique), ``text`` and ``lang``. Returns ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (under 50 words, or more than half of the words in repeated three-word windows),
    ``kept``, ``class_distance`` and ``word_distance``.

    The last two are Jensen-Shannon distances between the document and all documents of
    its language: of the shares of lower-case letters, capitals, digits, white space and
    other characters, and of the shares of common words. They are judged only from 50
    words on, where the shares say something. The limit for common words depends on how much
    of the language they make up, so that text without any is never kept. Documents without a language are compared
    with each other. A language with under MIN_REFERENCE_WORDS words says little about what is
    usual in it, so its characters are compared with those of all documents, and its words
    with nothing. Null text has no words and fails.
    """
    counted = stored(measures(docs).drop("words"), "measures")
    totals = counted.groupBy("lang").agg(F.sum("n_words").alias("all_words"), *[F.sum(c).alias(f"all_{c}") for c in CLASSES])
    chars = sum((F.col(c) for c in CLASSES), F.lit(0.0))
    usual = stored(_reference(totals), "usual-classes")
    common = stored(
        _each_word(docs)
        .groupBy("lang", "word")
        .count()
        .join(usual.filter(F.col("all_words") >= MIN_REFERENCE_WORDS).select("lang", "all_words"), "lang")
        .select("lang", "word", (F.col("count") / F.col("all_words")).alias("usual"))
        .filter(F.col("usual") >= COMMON_SHARE),
        "common-words",
    )
    rest = common.groupBy("lang").agg(F.sum("usual").alias("usual_common"))
    found = _each_word(docs).join(common, ["lang", "word"]).groupBy("doc_id", "word", "usual").count()
    share = F.col("count") / F.col("n_words")
    by_word = (
        found.join(counted.select("doc_id", "n_words"), "doc_id")
        .groupBy("doc_id")
        .agg(
            F.sum(_divergence(share, F.col("usual"))).alias("divergence"),
            F.sum("usual").alias("usual_found"),
            F.sum(share).alias("common_share"),
        )
    )
    none = lambda c: F.coalesce(c, F.lit(0.0))
    usual_rest = F.greatest(1 - none("usual_common"), F.lit(0.0))
    # Common words that the document lacks add half their usual share each.
    word_divergence = (
        none("divergence")
        + (none("usual_common") - none("usual_found")) / 2
        + _divergence(F.greatest(1 - none("common_share"), F.lit(0.0)), usual_rest)
    )
    without_common = none("usual_common") / 2 + _divergence(F.lit(1.0), usual_rest)
    word_limit = (MAX_WORD_SHARE + SHORT_TEXT_WORDS / F.col("n_words")) * F.sqrt(F.greatest(without_common, F.lit(0.0)))
    class_divergence = sum(
        (_divergence(none(F.try_divide(F.col(c), chars)), none(f"all_{c}")) for c in CLASSES), F.lit(0.0)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distance = lambda d: F.sqrt(F.greatest(d, F.lit(0.0)))
    return (
        counted.join(usual.drop("all_words"), "lang")
        .join(rest, "lang", "left")
        .join(by_word, "doc_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("class_distance", distance(class_divergence))
        .withColumn("word_distance", distance(word_divergence))
        .withColumn("word_limit", F.when(F.col("n_words") >= MIN_WORDS, word_limit))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (
                ~F.col("base_failed")
                & (F.col("class_distance") <= MAX_CLASS_DISTANCE)
                & (F.col("word_distance") <= F.col("word_limit"))
            ).alias("kept"),
            "class_distance",
            "word_distance",
        )
    )
