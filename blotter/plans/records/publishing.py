"""Export the incident archive as CSV files or as JSON messages for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.schemas import REQUIRED_COLUMNS
from blotter.sinks.parquet import write_table
from blotter.sources.export import format_export_line
from blotter.sources.messages import encode_message_payload
from blotter.sources.tables import read_table
from blotter.workspace import new_scratch_path


def to_export_lines(incidents: DataFrame) -> DataFrame:
    """Return each incident's ``id`` and CSV ``line``, dropping null timestamps, which the parser would reject."""
    return incidents.dropna(subset=["occurred_at"]).select(
        "id", format_export_line().alias("line")
    )


def export_incident_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive as UTF-8 CSV files in the format that the batch report reads."""
    lines = to_export_lines(read_table(spark, data_dir, "incidents"))
    lines.select("line").write.text(output or new_scratch_path(spark, "csv-export"))
    return lines


def to_messages(incidents: DataFrame) -> DataFrame:
    """Serialize incidents as messages keyed by district, dropping rows with a null required column."""
    valid_incidents = incidents.dropna(subset=REQUIRED_COLUMNS)
    return valid_incidents.select(
        "id",
        col("district").alias("message_key"),
        encode_message_payload().alias("payload"),
    )


def publish_incident_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive as keyed JSON messages to backfill the topic's consumers."""
    messages = to_messages(read_table(spark, data_dir, "incidents"))
    return write_table(
        messages, output or new_scratch_path(spark, "published-messages")
    )
