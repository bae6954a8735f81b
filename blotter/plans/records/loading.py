"""Ingestion of the CSV export. Every line is either loaded or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import INCIDENT_COLUMNS
from blotter.sinks.parquet import write_table
from blotter.sources.export import parse_valid_lines, get_rejected_lines
from blotter.sources.tables import read_table
from blotter.workspace import new_scratch_path


def load_incident_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid export lines into a typed incident table."""
    incidents = parse_valid_lines(read_table(spark, data_dir, "incident_lines")).select(
        "line_id", *INCIDENT_COLUMNS
    )
    return write_table(incidents, output or new_scratch_path(spark, "loaded-lines"))


def rejected_incident_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the export lines that the reports drop, each with its rejection reason."""
    rejected = get_rejected_lines(read_table(spark, data_dir, "incident_lines"))
    quarantine = rejected.select(
        "line_id", "file_name", "reason", "field_count", "line"
    )
    return write_table(quarantine, output or new_scratch_path(spark, "rejected-lines"))
