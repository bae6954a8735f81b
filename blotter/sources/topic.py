"""Stream the incident topic from a Kafka broker or from a folder of captured messages.

Both sources produce ``MESSAGE_SCHEMA``, so every streaming job can run on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now, shiftleft, when

from blotter.functions.clock import from_instant
from blotter.schemas import MESSAGE_SCHEMA
from blotter.sources.files import create_file_stream_reader

# Kafka identifies a message by partition and offset. Both are packed into one ID, with the offset in the high bits.
_PARTITION_BITS = 16
# Kafka's enum value for the LogAppendTime timestamp type.
_LOG_APPEND_TIME = 1
_MAX_CLOCK_SKEW = timedelta(days=1)


def build_kafka_options(
    bootstrap_servers: str, topic: str, messages_per_batch: int | None = None
) -> dict[str, str]:
    """Build Kafka source options. A new job starts at the earliest offset; a restart resumes from its checkpoint."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options


def from_kafka_records(
    records: DataFrame, max_parallel_reads: int | None = None
) -> DataFrame:
    """Convert Kafka source records to messages, using the record timestamp as the arrival time in UTC.

    Unless the broker set it, the timestamp comes from the producer and may be wrong. One more than a day ahead of
    the micro-batch would close windows for all other messages, so that record gets a null arrival time. It is then
    excluded from all windows, does not advance any watermark, and is quarantined by the district report.

    Spark uses one task per topic partition; ``max_parallel_reads`` coalesces them into fewer tasks.
    """
    if max_parallel_reads is not None:
        if max_parallel_reads < 1:
            raise ValueError("max_parallel_reads must be at least 1")
        records = records.coalesce(max_parallel_reads)
    is_valid_time = (col("timestampType") == _LOG_APPEND_TIME) | (
        col("timestamp") <= now() + lit(_MAX_CLOCK_SKEW)
    )
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("partition_offset"),
        when(is_valid_time, from_instant(col("timestamp"))).alias("arrived_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def read_broker_records(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream raw records from a live Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""
    return spark.readStream.format("kafka").options(**options).load()


def read_capture_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream captured messages from existing and new Parquet files in a folder tree, oldest file first."""
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(MESSAGE_SCHEMA)
        .parquet(path)
    )
