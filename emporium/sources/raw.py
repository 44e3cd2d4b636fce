"""Readers for the raw input tables (Parquet by default, CSV for text exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.sources.encoding import detect_encoding


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` inside ``folder`` (one file or folder per table)."""
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return f"{folder.rstrip('/')}/{name}{suffix}"


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``, for file stream sources, which need a folder or a glob."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if any(ch in name for ch in "*?[]{}"):
        return path
    return f"{folder}/{{{name}}}"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table by path. Filters and projections applied later reach the scan."""
    return spark.read.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    encoding: str = "UTF-8",
    multi_line: bool = False,
    escape: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """A CSV file or folder: typed by ``schema``, else inferred (an extra pass) or all text.

    ``multi_line`` keeps quoted fields with line breaks inside one record (needed for
    free-text columns such as review comments); such files are read whole per file,
    so split large exports into many files. Latin-1 text is read with
    ``encoding="ISO-8859-1"``.
    """
    reader = spark.read.option("header", header).option("encoding", encoding).option("multiLine", multi_line)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def detected_encoding(spark: SparkSession, path: str) -> str:
    """``UTF-8`` when every file under ``path`` is valid UTF-8, else ``ISO-8859-1``."""
    found = detect_encoding(spark, path).filter("encoding != 'utf-8'").limit(1).count()
    return "ISO-8859-1" if found else "UTF-8"


def read_raw_table(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", encoding: str = "UTF-8"
) -> DataFrame:
    """One raw table as it arrives, without any typing.

    CSV exports are read as text columns named by the header; the bronze step
    parses them into contract types. Review exports hold quoted comments with
    line breaks and doubled quotes, so they are read as multi-line records.
    With ``encoding="auto"`` each export is read as UTF-8 when all of it is valid
    UTF-8, else as Latin-1.
    """
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return read_parquet(spark, path)
    if fmt == "csv":
        if encoding == "auto":
            encoding = detected_encoding(spark, path)
        return read_csv(spark, path, encoding=encoding, multi_line=(name == "order_reviews"), escape='"')
    return spark.read.format(fmt).load(path)
