"""Batch version of the district report: totals and rates over sliding windows, from any source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif

from blotter.functions.labels import has_text
from blotter.functions.measures import (
    METRIC_INPUT_COLUMNS,
    TOTAL_COLUMN,
    percentage,
    format_report_line,
    rate_conditions,
)
from blotter.operators.joins import upsert
from blotter.operators.ranking import latest_per_key
from blotter.operators.windows import SEVEN_DAYS_DAILY, SlidingWindows
from blotter.schemas import ARRIVAL_ORDER
from blotter.sinks.published import AtomicPublisher
from blotter.sinks.text import write_per_window
from blotter.sources.codes import load_codes, read_code_file, with_index_code
from blotter.sources.export import parse_valid_lines
from blotter.sources.messages import get_incident_revisions
from blotter.sources.replay import restore_text_files
from blotter.sources.tables import read_table
from blotter.sources.text import read_lines
from blotter.workspace import checkpoint, scratch_tables, new_scratch_path


def compute_window_percentages(
    incidents: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    windows: SlidingWindows = SEVEN_DAYS_DAILY,
) -> DataFrame:
    """Compute the total and the percentage of rows matching each named condition, grouped by window and ``keys``."""
    counts = [
        count("*").alias(TOTAL_COLUMN),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    ]
    total = F.sum(TOTAL_COLUMN)
    rates = [
        total.alias(TOTAL_COLUMN),
        *(percentage(F.sum(name), total).alias(name) for name in conditions),
    ]
    return windows.aggregate(incidents, "occurred_at", keys, counts, rates)


def compute_window_rates(
    incidents: DataFrame,
    codes: DataFrame,
    key: str = "district",
    windows: SlidingWindows = SEVEN_DAYS_DAILY,
) -> DataFrame:
    """Compute the total and four rates for each window and ``key`` with incidents. Null keys form their own group."""
    return compute_window_percentages(
        with_index_code(incidents, codes), [key], rate_conditions(), windows
    )


def district_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's totals and rates per district over seven-day windows starting every midnight."""
    return compute_window_rates(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )


def block_window_rates(
    spark: SparkSession,
    data_dir: str,
    key: str = "block",
    size_days: int = 28,
    slide_days: int = 7,
) -> DataFrame:
    """Report totals and rates, by default per block over four-week windows sliding weekly. Null keys are dropped."""
    incidents = read_table(spark, data_dir, "incidents").dropna(subset=[key])
    windows = SlidingWindows(timedelta(days=size_days), timedelta(days=slide_days))
    return compute_window_rates(
        incidents, read_table(spark, data_dir, "offense_codes"), key, windows
    )


def write_backfill(
    spark: SparkSession, export_path: str, codes_path: str, output: str
) -> DataFrame:
    """Write the streaming job's report lines from the export's text files, one directory per window.

    No lateness limit applies, so this can backfill periods that the stream missed.
    """
    incidents = parse_valid_lines(read_lines(spark, export_path))
    codes = read_code_file(spark, codes_path)
    with scratch_tables(spark, "parsed-lines") as write_scratch:
        report = compute_window_rates(
            write_scratch(incidents.select(*METRIC_INPUT_COLUMNS)), codes
        )
        lines = checkpoint(
            report.select(
                "window_start", "district", format_report_line().alias("report_line")
            )
        )
    write_per_window(lines, col("report_line"), output)
    return lines


def backfill_district_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the district report as text lines from the CSV export instead of the stream."""
    export_path = restore_text_files(read_table(spark, data_dir, "incident_lines"))
    codes_path = restore_text_files(read_table(spark, data_dir, "offense_code_lines"))
    return write_backfill(
        spark, export_path, codes_path, output or new_scratch_path(spark, "backfill")
    )


def get_latest_records(
    archive: DataFrame, lines: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each id's metric inputs from its latest message, falling back to its last export line, then the archive.

    Empty districts are normalized to null because the export writes a missing district as an empty string.
    """
    columns = ["id", *METRIC_INPUT_COLUMNS]
    export_records = (
        parse_valid_lines(lines).filter(has_text("id")).select(*columns, "line_id")
    )
    revisions = export_records.unionByName(
        get_incident_revisions(messages, columns), allowMissingColumns=True
    )
    # Export lines have a null arrival time, so they sort before all messages.
    latest_revisions = latest_per_key(revisions, "id", [*ARRIVAL_ORDER, "line_id"])
    merged = upsert(
        archive.filter(has_text("id")).select(*columns), latest_revisions, "id"
    )
    return merged.select(*columns).withColumn("district", nullif("district", lit("")))


def restated_district_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the district report from all three sources, deduplicated by id, using the current offense code file.

    Replaces any report previously published as the table ``output/current``.
    """
    codes = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    sources = (
        read_table(spark, data_dir, name)
        for name in ("incidents", "incident_lines", "incident_messages")
    )
    with scratch_tables(spark, "latest-records") as write_scratch:
        report = compute_window_rates(
            write_scratch(get_latest_records(*sources).select(*METRIC_INPUT_COLUMNS)),
            codes,
        )
        return AtomicPublisher(
            spark, output or new_scratch_path(spark, "restated-report")
        ).publish_table(report)
