"""Review exports: CSV files of mixed encoding and column order, as rows of file contents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.contracts import CONTRACTS
from emporium.operators.bronze import conform_types
from emporium.session import work_dir

# A quoted field may hold commas, line breaks and doubled quotes. The possessive
# quantifiers keep long fields from using up the stack.
FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\r?\z)|[^,\n]*+)'
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\r?\n|\z)"
COLUMNS = [f.name for f in CONTRACTS["order_reviews"].fields]


def _text(content: Column) -> Column:
    """File contents as text: UTF-8 where all bytes are valid, else Latin-1."""
    utf8 = content.cast("string")
    return F.when(F.is_valid_utf8(utf8), utf8).otherwise(F.decode(content, "ISO-8859-1"))


def _fields(record: Column) -> Column:
    """Values of a record, without their quotes; empty ones are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    plain = lambda f: F.when(f.rlike(r'(?s)\A".*"\z'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(raw, lambda f: F.nullif(plain(f), F.lit("")))


def read_records(files: DataFrame) -> DataFrame:
    """(file_path, record, header, fields) of each record below a file's header.

    Takes ``file_path`` and ``content`` (bytes). Files without bytes give no rows.
    """
    records = F.filter(F.regexp_extract_all(_text(F.col("content")), F.lit(RECORD), F.lit(0)), lambda r: r != "")
    ends = lambda r: F.regexp_replace(r, r"\r?\n\z", "")
    return (
        files.select("file_path", records.alias("records"))
        .filter(F.size("records") > 1)
        .select("file_path", _fields(ends(F.col("records")[0])).alias("header"), F.explode(F.slice("records", 2, F.size("records"))).alias("record"))
        .withColumn("record", ends(F.col("record")))
        .withColumn("fields", _fields(F.col("record")))
    )


def ingest_exports(files: DataFrame, target: str, ingested_at: datetime | None = None) -> DataFrame:
    """Write ``target/reviews`` and ``target/quarantine`` and return the stored reviews.

    Columns are found by their name in each file's header. A record that occurs several
    times, in one file or in several, is stored once, with the first of its files' names.
    Records with more or fewer fields than their header are quarantined as they came.
    """
    spark, records = files.sparkSession, read_records(files)
    fits = F.size("fields") == F.size("header")
    value = lambda name: F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int")).alias(name)
    typed = conform_types(records.filter(fits).select("file_path", *[value(c) for c in COLUMNS]), CONTRACTS["order_reviews"])
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    reviews = typed.groupBy(*COLUMNS).agg(F.min("file_path").alias("_source_file")).withColumn("_ingested_at", stamp)
    reviews.write.parquet(f"{target}/reviews")
    records.filter(~fits).select("file_path", "record").write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/reviews")


def landed_reviews_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed review exports and return the distinct reviews."""
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet")
    return ingest_exports(files, work_dir(spark, "review-exports")).select(COLUMNS)
