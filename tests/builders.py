"""Small raw tables built in the tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from emporium.contracts import CONTRACTS, RAW_TABLES
from emporium.plans.layers import Layers

# Review scores and dates arrive as text in raw files.
TEXT_COLUMNS = {"order_reviews": ("review_score", "review_creation_date", "review_answer_timestamp")}


def raw_schema(table: str) -> StructType:
    text = TEXT_COLUMNS.get(table, ())
    return StructType(
        [StructField(f.name, StringType() if f.name in text else f.dataType, True) for f in CONTRACTS[table].fields]
    )


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def raw_tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows.get(name, []), raw_schema(name)) for name in RAW_TABLES}


def layers(spark: SparkSession, **rows: list[tuple]) -> Layers:
    return Layers(spark, raw=raw_tables(spark, **rows))


def customer(cid, uid="u1", city="city", state="st", zip_=1000):
    return (cid, uid, zip_, city, state)


def order(oid, cid, status="delivered", bought="2022-01-03 10:00:00", delivered=None, estimated=None, carrier=None):
    return (
        oid,
        cid,
        status,
        ts(bought) if bought else None,
        None,
        ts(carrier) if carrier else None,
        ts(delivered) if delivered else None,
        ts(estimated) if estimated else None,
    )


def item(oid, n=1, pid="p1", sid="s1", price=10.0, freight=1.0, limit=None):
    return (oid, n, pid, sid, ts(limit) if limit else None, price, freight)


def product(pid, category="cat"):
    return (pid, category, 1, 1, 1, 100, 10, 10, 10)


def seller(sid, city="town", state="st"):
    return (sid, 1000, city, state)
