"""Streaming ingestion of raw orders into the bronze orders table.

Raw order files are read as a stream in file order, typed like the batch bronze
job, deduplicated against every row seen before (Spark's streaming
``dropDuplicates`` keeps the seen rows in its checkpointed state store, so no row
is dropped for arriving late and none is written twice), stamped with lineage
and appended to a Parquet table whose commit log makes each micro-batch land
exactly once, even if the query is stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.contracts import CONTRACTS
from emporium.operators.bronze import conform_types
from emporium.session import rocksdb_state, work_dir
from emporium.sources.raw import stream_glob, table_path

ORDER_COLUMNS = [f.name for f in CONTRACTS["shop_orders"].fields]


def bronze_orders_stream(spark: SparkSession, source: str, max_batch_bytes: int | None = None) -> DataFrame:
    """The typed, deduplicated, stamped stream of raw order rows under ``source``.

    ``source`` is a file, a folder or a glob of Parquet files; files are taken
    oldest first, all that are there or about ``max_batch_bytes`` of them at a time.
    """
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    raw = (
        reader.parquet(stream_glob(source))
        .select("*", F.col("_metadata.file_name").alias("_source_file"))
    )
    typed = conform_types(raw, CONTRACTS["shop_orders"])
    distinct = typed.dropDuplicates(ORDER_COLUMNS)
    return distinct.select(*ORDER_COLUMNS, F.current_timestamp().alias("_ingested_at"), "_source_file")


def start_order_ingest(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingestion into ``table_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps watching ``source`` for new files.
    """
    writer = (
        bronze_orders_stream(spark, source)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(spark):
        return writer.start()


def read_bronze_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed bronze order rows (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(table_dir)


def incremental_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw orders of ``data_dir`` into a fresh bronze table; its rows, original columns only."""
    root = work_dir(spark, "order-ingest")
    query = start_order_ingest(spark, table_path(data_dir, "shop_orders"), f"{root}/bronze_orders", f"{root}/_checkpoint")
    query.awaitTermination()
    return read_bronze_orders(spark, f"{root}/bronze_orders").select(*ORDER_COLUMNS)
