"""Audits of the CSV export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from blotter.functions.labels import has_text, text_digest
from blotter.operators.ranking import latest_per_key
from blotter.schemas import ARRIVAL_ORDER, INCIDENT_TYPES
from blotter.sources.export import parse_valid_lines, classify_lines
from blotter.sources.messages import get_incident_revisions
from blotter.sources.tables import read_table

RECONCILED_COLUMNS = (
    "occurred_at",
    "iucr",
    "primary_type",
    "arrest",
    "domestic",
    "district",
)


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file: lines read, accepted and rejected, distinct IDs, and the time range of accepted lines.

    ``repeated_lines`` counts accepted lines that exactly duplicate an earlier line in any file. Lines are
    parsed once and shuffled as digests; duplicates within a file are counted before the first shuffle.
    """
    is_accepted = isnull("reason")
    digest_counts = (
        classify_lines(lines)
        .groupBy(
            "file_name",
            when(is_accepted, text_digest("line")).alias("text"),
            when(is_accepted & has_text("id"), col("id")).alias("id"),
            when(is_accepted, col("occurred_at")).alias("occurred_at"),
        )
        .agg(count("*").alias("copies"), F.min("line_id").alias("line_id"))
        .withColumn(
            "is_original",
            col("line_id") == F.min("line_id").over(Window.partitionBy("text")),
        )
    )
    accepted_count = F.sum(when(isnotnull("text"), col("copies")).otherwise(0))
    return digest_counts.groupBy("file_name").agg(
        F.sum("copies").alias("line_count"),
        accepted_count.alias("accepted"),
        (F.sum("copies") - accepted_count).alias("rejected"),
        count_distinct("id").alias("distinct_ids"),
        (accepted_count - count_if(isnotnull("text") & col("is_original"))).alias(
            "repeated_lines"
        ),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, accepted, rejected and duplicate line counts for each export file."""
    return audit_files(read_table(spark, data_dir, "incident_lines"))


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the IDs whose latest export line and latest message differ, or that appear in only one source.

    The export cannot distinguish nulls from empty strings, so they are treated as equal.
    """
    parsed = (
        parse_valid_lines(lines)
        .filter(has_text("id"))
        .select("id", "line_id", *RECONCILED_COLUMNS)
    )
    export = latest_per_key(parsed, "id", ["line_id"]).alias("export")
    stream = latest_per_key(
        get_incident_revisions(messages, RECONCILED_COLUMNS), "id", ARRIVAL_ORDER
    ).alias("stream")

    def normalize(source: str, column: str) -> Column:
        value = col(f"{source}.{column}")
        return coalesce(value, lit("")) if INCIDENT_TYPES[column] == "string" else value

    diff_names = (
        when(normalize("export", column) != normalize("stream", column), column)
        for column in RECONCILED_COLUMNS
    )
    diff_summary = concat_ws(",", *diff_names)
    status = (
        when(isnull("message_id"), "only_export")
        .when(isnull("line_id"), "only_stream")
        .when(diff_summary != "", "differs")
    )
    differing_fields = when(col("status") == "differs", diff_summary).alias(
        "differing_fields"
    )
    mismatches = (
        export.join(stream, "id", "full")
        .withColumn("status", status)
        .dropna(subset=["status"])
    )
    return mismatches.select("id", "status", "line_id", "message_id", differing_fields)


def reconcile_export_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that differ between the CSV export and the message stream."""
    return reconcile(
        read_table(spark, data_dir, "incident_lines"),
        read_table(spark, data_dir, "incident_messages"),
    )
