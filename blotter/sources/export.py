"""Convert between CSV export lines and typed incidents.

A line is valid if it has at least 15 fields and the third is a valid timestamp. Extra fields are ignored.
Strings are kept verbatim: quotes and whitespace are preserved, and an empty field is an empty string, not null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, size, when

from blotter.functions.clock import format_export_time, parse_export_time
from blotter.functions.csv_text import (
    join_fields,
    parse_flag,
    quote_if_needed,
    split_fields,
)
from blotter.operators.columns import evaluate_once
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_TYPES, MESSAGE_PROPERTIES
from blotter.sources.text import with_leading_fields


def classify_lines(lines: DataFrame, further_fields: Sequence[str] = ()) -> DataFrame:
    """Parse ``line`` into the incident columns and add a rejection ``reason`` (null for valid lines).

    ``further_fields`` names optional fields after the 15th to extract as strings.
    """
    field_names = [
        "_time_text" if column == "occurred_at" else column
        for column in INCIDENT_COLUMNS
    ]
    flags = {
        column: parse_flag(col(column))
        for column, dtype in INCIDENT_TYPES.items()
        if dtype == "boolean"
    }
    reason = (
        when(isnull(field_names[-1]), "too_few_fields")
        .when(col("_time_text") == MESSAGE_PROPERTIES["occurred_at"], "header")
        .when(isnull("occurred_at"), "bad_date")
    )
    with_fields = with_leading_fields(lines, [*field_names, *further_fields])
    parsed = evaluate_once(
        with_fields, "occurred_at", parse_export_time(col("_time_text"))
    )
    return parsed.withColumns(flags).select(
        *lines.columns, *INCIDENT_COLUMNS, *further_fields, reason.alias("reason")
    )


def parse_valid_lines(
    lines: DataFrame, further_fields: Sequence[str] = ()
) -> DataFrame:
    """Return one incident per valid line, with the other input columns first. Duplicate lines and IDs are kept."""
    return (
        classify_lines(lines, further_fields)
        .filter(col("reason").isNull())
        .drop("line", "reason")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their ``reason`` and ``field_count``."""
    rejected = classify_lines(lines).filter(col("reason").isNotNull())
    return rejected.select(
        *lines.columns, "reason", size(split_fields(col("line"))).alias("field_count")
    )


def format_export_line() -> Column:
    """Format an incident as a line of exactly 15 fields that ``parse_valid_lines`` accepts.

    The incident must have a timestamp. Nulls become empty fields.
    """
    formatters = {
        "string": quote_if_needed,
        "timestamp_ntz": format_export_time,
        "boolean": lambda flag: flag.cast("string"),
    }
    return join_fields(
        formatters[dtype](col(column)) for column, dtype in INCIDENT_TYPES.items()
    )
