"""Deciding the text encoding of raw export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def detect_encoding(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per file: ``utf-8`` when every line is valid UTF-8, else ``latin-1``.

    The text source hands each line over as raw bytes, so validity is tested on
    the executors, line by line; large files split into many tasks and only one
    row per file reaches the result. Read a ``latin-1`` file with
    ``encoding="ISO-8859-1"``. A file without lines is ``utf-8`` with 0 lines.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("file_path"))
    lines = spark.read.text(paths)
    per_file = lines.select(
        F.col("_metadata.file_path").alias("file_path"), F.is_valid_utf8(F.col("value")).alias("valid")
    ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
    )
    return files.join(per_file, "file_path", "left").fillna(0, ["line_count", "invalid_lines"]).select(
        "file_path",
        F.when(F.col("invalid_lines") == 0, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        "line_count",
        "invalid_lines",
    )
