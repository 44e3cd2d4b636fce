"""Exact duplicates: texts that are equal once white space is removed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_LARGEST_ID = 2**63 - 1
# More than the number of different ids, so that one length step outweighs any id.
_LENGTH_UNIT = Decimal(2**64)


def _normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _preference() -> Column:
    """Larger for longer texts, then for smaller ids, as one number that is cheap to compare."""
    length = F.char_length(F.coalesce("text", F.lit(""))).cast("decimal(38,0)")
    return (length * F.lit(_LENGTH_UNIT) + F.lit(_LARGEST_ID) - F.col("doc_id")).cast(
        "decimal(38,0)"
    )


def label_copies(docs: DataFrame) -> DataFrame:
    """Which document stays for each document.

    Takes ``doc_id`` and ``text``; other columns are ignored and null text counts as
    empty. Returns, for every row: ``doc_id``, ``keep_id`` (of equal texts, the one with
    the most characters, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). Rows that repeat an id and its
    text get equal labels. An empty table gives an empty result.

    Texts are grouped by a 128-bit content hash together with their bytes, so equal
    hashes of different texts stay apart. Copies are combined before the shuffle, and
    a very frequent text reaches its reducer once per input partition.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("content", _normalised(F.col("text")))
    groups = (
        texts.groupBy(F.unhex(F.md5("content")).alias("content_hash"), "content")
        .agg(F.count("*").alias("group_size"), F.max(_preference()).alias("best"))
        .select(
            "content_hash",
            F.sha2("content", 256).alias("text_sha256"),
            "group_size",
            (F.lit(_LARGEST_ID) - F.col("best") % F.lit(_LENGTH_UNIT))
            .cast("long")
            .alias("keep_id"),
        )
    )
    keys = texts.select(
        "doc_id", F.unhex(F.md5("content")).alias("content_hash"), F.sha2("content", 256).alias("text_sha256")
    )
    return keys.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One whole row for each distinct text, chosen as in ``label_copies``.

    Rows that repeat an id and its text also become one. All columns come back as they
    were, whatever their names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    content = _normalised(F.col("text"))
    packed = docs.select(
        F.unhex(F.md5(content)).alias("content_hash"),
        content.alias("content"),
        F.coalesce(_preference(), F.lit(-1)).alias("preference"),
        row.alias("row"),
    )
    kept = packed.groupBy("content_hash", "content").agg(F.max_by("row", "preference").alias("row"))
    return kept.select([F.col("row").getField(c).alias(c) for c in docs.columns])
