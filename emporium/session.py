"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings this library relies on: UTC wall clock for parsing text dates, adaptive
# execution for runtime join choice, partition coalescing and skewed-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "emporium",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one shuffle partition stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's written tables, under the checkpoint folder.

    Jobs write their layers here when the caller names no location, so every
    executor and a restarted driver can read them back.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "No shared folder to write to: set spark.checkpoint.dir "
            "or pass an explicit output location."
        )
    return f"{base}/emporium/{purpose}-{uuid.uuid4().hex[:12]}"


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Documents that a task hands to Python at a time; Spark's own 10,000 can take hundreds of megabytes.
DOCUMENTS_AT_ONCE = 1000


def limit_batches(spark: SparkSession) -> None:
    """From now on, tasks of this session hand few documents at a time to Python. A lower limit stays."""
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= DOCUMENTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(DOCUMENTS_AT_ONCE))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state on disk instead of in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
