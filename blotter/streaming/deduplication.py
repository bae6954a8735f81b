"""Streaming deduplication of messages to count distinct reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.clock import truncate_to_day
from blotter.functions.labels import text_digest
from blotter.sinks.table import VersionedTable, make_sum_merge
from blotter.sources.messages import decode_valid_messages
from blotter.streaming.job import MessageJob
from blotter.streaming.lateness import (
    ALLOWED_LATENESS,
    EXPIRY_COLUMN,
    PARTITION_LAG,
    with_arrival_watermark,
    with_expiry,
)
from blotter.workspace import computed_once

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    A streaming ``dropDuplicates`` sends all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. ``current_timestamp`` identifies the micro-batch and is stable across retries.
    """
    with_batch_time = stream.withColumn("_batch", current_timestamp())
    distinct_rows = with_batch_time.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_first")
    )
    return distinct_rows.filter("_is_first").drop("_is_first")


class DeduplicatedCounts(MessageJob):
    """Count reports and arrests per day and district, deduplicating messages by payload text.

    A message that arrives ``lateness`` or more after its event time is dropped. Payload hashes stay in state for
    that period, so duplicates are detected however far apart they arrive, and the state stays bounded.
    """

    needs_arrival_order = True
    # Use RocksDB because one state row per report does not fit in the executor heaps.
    settings = {
        **MessageJob.settings,
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._lateness = lateness
        schema = "incident_date date, district string, reports bigint, arrests bigint"
        self._counts = VersionedTable(
            spark,
            f"{self.output}/counts",
            schema,
            make_sum_merge("incident_date", "district"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = with_arrival_watermark(stream, self._lateness + PARTITION_LAG)
        hashed = messages.withColumn("report", text_digest("payload"))
        is_within_lateness = col("arrived_at") < col("occurred_at") + lit(
            self._lateness
        )
        accepted = decode_valid_messages(
            hashed, ["occurred_at", "district", "arrest"]
        ).filter(is_within_lateness)
        reports = with_expiry(accepted, col("occurred_at")).select(
            "report",
            EXPIRY_COLUMN,
            truncate_to_day("occurred_at").alias("incident_date"),
            "district",
            "arrest",
        )
        return {
            "counts": deduplicate_stream(reports)
            .writeStream.outputMode("update")
            .foreachBatch(self._count)
        }

    def read(self) -> DataFrame:
        return self._counts.read()

    def _count(self, new_reports: DataFrame, batch_id: int) -> None:
        grouped = new_reports.groupBy("incident_date", "district")
        with computed_once(
            grouped.agg(
                count("*").alias("reports"), count_if("arrest").alias("arrests")
            )
        ) as counts:
            self._counts.update(counts, batch_id)


def stream_deduplicated_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count reports per day and district without the redeliveries and retries that inflate the district report."""
    return DeduplicatedCounts(spark, output).replay(data_dir)
