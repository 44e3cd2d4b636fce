"""Stored tables that are replaced as a whole, one folder per version.

A new version is written beside the current one and takes its place when its record is
added, so readers never see half a version and a stopped run leaves the old one in force.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECORD = "number long, folder string, high_water_mark string"


def current(spark: SparkSession, root: str) -> dict | None:
    """Record of the version in force under ``root``, or None before the first."""
    try:
        newest = spark.read.schema(RECORD).json(f"{root}/versions").orderBy("number", ascending=False).first()
    except AnalysisException:
        return None
    return newest.asDict() if newest else None


def new_folder(root: str) -> str:
    return f"{root}/data-{uuid.uuid4().hex[:12]}"


def put_in_force(spark: SparkSession, root: str, folder: str, high_water_mark: str | None = None) -> None:
    """Make the complete version in ``folder`` the current one."""
    before = current(spark, root)
    record = (before["number"] + 1 if before else 1, folder, high_water_mark)
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").json(f"{root}/versions")


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the version in force."""
    version = current(spark, root)
    if version is None:
        raise FileNotFoundError(f"No complete version under {root}")
    return spark.read.parquet(f"{version['folder']}/{table}")
