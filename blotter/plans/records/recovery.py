"""Recover rejected records that can be repaired unambiguously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get_json_object,
    isnull,
    lit,
    replace,
    upper,
)

from blotter.functions.clock import parse_export_time, parse_message_time
from blotter.functions.csv_text import has_balanced_quotes
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import split_hot_groups, scan_groups
from blotter.schemas import (
    ARRIVAL_ORDER,
    INCIDENT_COLUMNS,
    MESSAGE_PROPERTIES,
    REQUIRED_COLUMNS,
)
from blotter.sources.export import parse_valid_lines, get_rejected_lines
from blotter.sources.messages import classify_messages
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint


def rejoin_broken_records(lines: DataFrame) -> DataFrame:
    """Recover records split in two by a newline in a quoted field, keeping the first ``line_id``.

    Both fragments must be rejected lines with unbalanced quotes and adjacent in the same file, though their ids
    need not be consecutive. They are concatenated with a space and then validated like any other line.
    """
    fragments = checkpoint(
        get_rejected_lines(lines.filter(~has_balanced_quotes(col("line")))).select(
            "line_id", "line"
        )
    )
    line_positions = split_hot_groups(
        lines.select("file_name", "line_id"), ["file_name"], ["line_id"]
    )
    with_next_id = scan_groups(
        line_positions,
        ["file_name"],
        ["line_id"],
        following={"next_id": col("line_id")},
    )
    first_fragments = join_lookup(
        with_next_id.select("line_id", "next_id"), fragments, ["line_id"], "inner"
    )
    merged_line = concat_ws(" ", "line", "tail").alias("line")
    return parse_valid_lines(
        first_fragments.join(fragments.toDF("next_id", "tail"), "next_id").select(
            "line_id", merged_line
        )
    )


def recover_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover incidents that the reports drop because their record spans two lines of the export."""
    return rejoin_broken_records(read_table(spark, data_dir, "incident_lines"))


def repair_messages(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Repair timestamps and types in rejected messages and return those now valid, without deduplicating.

    ``time_repaired`` flags a Date that used the ISO "T" separator or the CSV export's format.
    ``type_repaired`` flags a missing type filled with the offense code's uppercased primary description.
    """
    rejected = classify_messages(messages).filter(
        col("reason").isin("bad_date", "missing_field")
    )
    raw_time = get_json_object("payload", f"$.{MESSAGE_PROPERTIES['occurred_at']}")
    iso_time = parse_message_time(replace(raw_time, lit("T"), lit(" ")))
    repairs = {
        "time_repaired": isnull("occurred_at"),
        "type_repaired": isnull("primary_type"),
        "occurred_at": coalesce("occurred_at", iso_time, parse_export_time(raw_time)),
        "primary_type": coalesce("primary_type", upper("primary_description")),
    }
    return (
        join_lookup(rejected, codes.select("iucr", "primary_description"), ["iucr"])
        .withColumns(repairs)
        .dropna(subset=REQUIRED_COLUMNS)
        .select(*ARRIVAL_ORDER, *INCIDENT_COLUMNS, "time_repaired", "type_repaired")
    )


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dead-letter messages rejected only for their timestamp format or a missing offense type."""
    messages = read_table(spark, data_dir, "incident_messages")
    return repair_messages(messages, read_table(spark, data_dir, "offense_codes"))
