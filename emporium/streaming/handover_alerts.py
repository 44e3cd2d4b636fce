"""Alerts on approved orders that the carrier still lacks after a while, from a stream of order changes."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from emporium.functions.text import present, trim_spaces
from emporium.session import rocksdb_state, work_dir
from emporium.sources.raw import stream_glob, table_path

WAIT = timedelta(hours=72)
ALERTS = "order_id string, order_approved_at timestamp, overdue_since timestamp"


class OverdueOrders(StatefulProcessor):
    """Remembers since when each order's newest version is or will be overdue.

    A later version settles the one before it: it came in time or too late. If none comes, a
    timer raises the alert once the stream has reached that instant. Each order alerts once.
    Instants are microseconds since 1970, which do not depend on any time zone.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "approved long, overdue long")
        self.alerted = handle.getValueState("alerted", "done boolean")

    def _alert(self, order_id: str, waiting: tuple) -> Row:
        self.alerted.update((True,))
        self.waiting.clear()
        return Row(order_id=order_id, approved=waiting[0], overdue=waiting[1])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if self.alerted.exists():
            return
        waiting = self.waiting.get() if self.waiting.exists() else None
        for row in sorted(rows, key=lambda r: (r["arrived"], r["change_id"])):
            if waiting and row["arrived"] > waiting[1]:
                yield self._alert(key[0], waiting)
                return
            waiting = (row["approved"], row["overdue"]) if row["overdue"] is not None else None
        if waiting is None:
            self.waiting.clear()
        else:
            self.waiting.update(tuple(waiting))
            # Timers count whole milliseconds; rounding up never alerts too early.
            self.handle.registerTimer(-(-waiting[1] // 1000))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        waiting = self.waiting.get() if self.waiting.exists() else None
        if waiting and waiting[1] <= 1000 * expiredTimerInfo.getExpiryTimeInMs():
            yield self._alert(key[0], waiting)

    def close(self) -> None:
        pass


def waiting_versions(changes: DataFrame, wait: timedelta = WAIT) -> DataFrame:
    """Each version with the instant from which it is overdue, null if it does not wait for the carrier."""
    status = F.coalesce(F.lower(trim_spaces(F.col("order_status"))), F.lit(""))
    waits = (
        F.col("order_approved_at").isNotNull()
        & F.col("order_delivered_carrier_date").isNull()
        & F.col("order_delivered_customer_date").isNull()
        & ~status.isin("canceled", "unavailable")
    )
    due = F.greatest("_ingested_at", F.col("order_approved_at") + F.lit(wait))
    versions = changes.select(
        trim_spaces(F.col("order_id")).alias("order_id"),
        "change_id",
        "_ingested_at",
        F.unix_micros("_ingested_at").alias("arrived"),
        F.unix_micros("order_approved_at").alias("approved"),
        F.when(waits, F.unix_micros(due)).alias("overdue"),
    )
    return versions.filter(present(F.col("order_id")))


def start_handover_alerts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start, or resume from ``checkpoint``, the alerts on the order changes under ``source``."""
    schema = spark.read.option("recursiveFileLookup", "true").parquet(source).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    versions = waiting_versions(reader.parquet(stream_glob(source))).withWatermark("_ingested_at", "0 seconds")
    alerts = versions.groupBy("order_id").transformWithState(
        OverdueOrders(), "order_id string, approved long, overdue long", "Append", "EventTime"
    )
    dated = alerts.select(
        "order_id", F.timestamp_micros("approved").alias("order_approved_at"), F.timestamp_micros("overdue").alias("overdue_since")
    )
    writer = dated.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    with rocksdb_state(spark):
        return writer.outputMode("append").trigger(availableNow=True).start()


def late_handover_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts that a folder's order changes raise."""
    root = work_dir(spark, "handover-alerts")
    start_handover_alerts(spark, table_path(data_dir, "order_changes"), f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts")
