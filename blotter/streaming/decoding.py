"""Stateless jobs that route messages to decoded, dead-letter and late-message tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, least, lit

from blotter.functions.clock import truncate_to_day
from blotter.operators.windows import SEVEN_DAYS_DAILY
from blotter.schemas import ARRIVAL_ORDER, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sources.messages import get_invalid_messages, decode_valid_messages
from blotter.streaming.job import AppendJob
from blotter.streaming.lateness import ALLOWED_LATENESS


class DecodedIncidents(AppendJob):
    """Decode every valid message into a typed incident, regardless of lateness."""

    schema = f"message_id bigint, arrived_at timestamp_ntz, {INCIDENT_SCHEMA}"

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_valid_messages(messages).select(*ARRIVAL_ORDER, *INCIDENT_COLUMNS)


def stream_decode_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the JSON message stream into a typed incident table."""
    return DecodedIncidents(spark, output).replay(data_dir)


class DeadLetters(AppendJob):
    """Record every invalid message with its topic partition, offset and rejection reason."""

    schema = "message_id bigint, topic_partition int, partition_offset bigint, reason string, payload string"

    def transform(self, messages: DataFrame) -> DataFrame:
        return get_invalid_messages(messages)


def stream_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write messages that cannot be decoded to a dead-letter table instead of failing the stream."""
    return DeadLetters(spark, output).replay(data_dir)


class LateMessages(AppendJob):
    """Record every valid message that arrived after at least one of its seven windows had closed."""

    schema = (
        "message_id bigint, id string, district string, occurred_at timestamp_ntz, arrived_at timestamp_ntz, "
        "dropped_windows int, days_late int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._lateness = lateness

    def transform(self, messages: DataFrame) -> DataFrame:
        # A message's windows end at successive midnights after its event time. Each closes at its end plus the lateness.
        closed_windows = date_diff(
            (col("arrived_at") - lit(self._lateness)).cast("date"),
            truncate_to_day("occurred_at"),
        )
        return (
            decode_valid_messages(messages, ["id", "district", "occurred_at"])
            .withColumn(
                "dropped_windows",
                least(closed_windows, lit(SEVEN_DAYS_DAILY.size.days)),
            )
            .withColumn(
                "days_late",
                date_diff(
                    truncate_to_day("arrived_at"), truncate_to_day("occurred_at")
                ),
            )
            .filter(col("dropped_windows") > 0)
        )


def stream_late_message_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the late messages that the district report silently drops from one or more windows."""
    return LateMessages(spark, output).replay(data_dir)
