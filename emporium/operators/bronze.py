"""Bronze: raw rows typed by their contract, exact repeats removed, lineage stamped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.contracts import CONTRACTS
from emporium.functions.casts import conform_column

DRIFT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("expected_type", StringType(), True),
        StructField("actual_type", StringType(), True),
        StructField("severity", StringType(), False),
    ]
)


def drift_findings(table_name: str, actual: StructType, expected: StructType) -> list[tuple]:
    """Differences between a table's schema and its contract.

    Names compare exactly and nullability is ignored. A contract column missing
    from the table is an error; an extra column or a different type is a warning.
    """
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    rows = []
    for name, dtype in want.items():
        if name not in have:
            rows.append((table_name, name, "missing", dtype.simpleString(), None, "error"))
        elif have[name] != dtype:
            rows.append((table_name, name, "type", dtype.simpleString(), have[name].simpleString(), "warning"))
    for name, dtype in have.items():
        if name not in want:
            rows.append((table_name, name, "extra", None, dtype.simpleString(), "warning"))
    return rows


def schema_drift(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per schema finding over the given raw tables (no finding, no row).

    Only schemas are compared, so no data is read.
    """
    rows: list[tuple] = []
    for name, df in tables.items():
        rows.extend(drift_findings(name, df.schema, CONTRACTS[name]))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def schema_is_valid(df: DataFrame, contract: StructType) -> bool:
    """True when no contract column is missing."""
    return all(kind != "missing" for _, _, kind, *_ in drift_findings("", df.schema, contract))


def conform_types(df: DataFrame, contract: StructType) -> DataFrame:
    """Cast each contract column that is present to its contract type.

    Invalid values become null. Extra columns keep their place and type; missing
    contract columns are not added.
    """
    types = {f.name: f.dataType for f in contract.fields}
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in types:
            c = conform_column(c, field.dataType, types[field.name]).alias(field.name)
        cols.append(c)
    return df.select(cols)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column.

    Planned as a hash aggregate on all columns with map-side combining, so a row
    repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


def stamp_lineage(df: DataFrame, source_file: str, ingested_at: datetime | None = None) -> DataFrame:
    """Add ``_ingested_at`` (one time for the whole run) and ``_source_file``.

    Pass ``ingested_at`` to make a run reproducible; otherwise the query's start
    time is used for every row.
    """
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    return df.withColumns({"_ingested_at": stamp, "_source_file": F.lit(source_file)})


def bronze_table(
    raw: DataFrame,
    name: str,
    source_file: str | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Raw table ``name`` typed, deduplicated and stamped."""
    typed = conform_types(raw, CONTRACTS[name])
    return stamp_lineage(dedup_exact(typed), source_file or f"{name}.parquet", ingested_at)
