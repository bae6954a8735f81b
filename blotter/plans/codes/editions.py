"""Editions of the code file. Each is a full snapshot, effective from midnight on its ``valid_from`` date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from blotter.functions.clock import truncate_to_day
from blotter.functions.labels import DEFAULT_INDEX_CODE
from blotter.operators.joins import join_lookup
from blotter.sources.codes import (
    CodeEditions,
    parse_code_lines,
    load_valid_editions,
    with_effective_edition,
)
from blotter.sources.tables import read_table


def find_invalid_edition_lines(lines: DataFrame) -> DataFrame:
    """Return lines with too few fields, and complete lines whose code is duplicated within an edition."""
    keys = ["valid_from", "iucr"]
    entries = parse_code_lines(lines)
    duplicates = (
        entries.dropna(subset=["index_code"])
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
    )
    problem = when(isnull("index_code"), "too_few_fields").when(
        isnotnull("count"), "repeated_code"
    )
    return (
        join_lookup(entries, duplicates, keys)
        .select("line_id", *keys, problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def validate_code_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every line that would prevent an edition of the code file from loading."""
    return find_invalid_edition_lines(
        read_table(spark, data_dir, "offense_code_editions")
    )


def edition_changes(editions: CodeEditions, incidents: DataFrame) -> DataFrame:
    """Return the codes that each edition added, removed or reclassified, with the incident count for each code."""
    valid_from = col("valid_from")
    next_date = coalesce(
        *(when(valid_from < start, start) for start in editions.dates),
        lit(None).cast("date"),
    )
    old = editions.entries.select(
        next_date.alias("valid_from"), "iucr", col("index_code").alias("old_index_code")
    )
    new = editions.entries.withColumnRenamed("index_code", "new_index_code")
    change_type = (
        when(isnull("old_index_code"), "added")
        .when(isnull("new_index_code"), "removed")
        .when(col("old_index_code") != col("new_index_code"), "reclassified")
    )
    changes = (
        old.join(new, ["valid_from", "iucr"], "full")
        .filter(valid_from.isin(editions.dates[1:]) & change_type.isNotNull())
        .select(
            "valid_from",
            "iucr",
            change_type.alias("change_type"),
            "old_index_code",
            "new_index_code",
        )
    )
    changes_with_counts = changes.join(
        incidents.groupBy("iucr").count(), "iucr", "left"
    )
    return changes_with_counts.select(
        *changes.columns, zeroifnull("count").alias("incidents")
    )


def code_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each valid edition against the previous valid edition."""
    editions = load_valid_editions(read_table(spark, data_dir, "offense_code_editions"))
    return edition_changes(editions, read_table(spark, data_dir, "incidents"))


def enrich_as_of_occurrence(incidents: DataFrame, editions: CodeEditions) -> DataFrame:
    """Join each incident to the edition in effect on its date. Codes missing from it get the default index code."""
    index_code = coalesce("index_code", lit(DEFAULT_INDEX_CODE)).alias("index_code")
    enriched = with_effective_edition(
        incidents, truncate_to_day("occurred_at"), editions
    )
    return enriched.select("id", "occurred_at", "iucr", "valid_from", index_code)


def enrich_by_edition_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived incident with the index code in effect on the day it occurred."""
    editions = load_valid_editions(read_table(spark, data_dir, "offense_code_editions"))
    return enrich_as_of_occurrence(read_table(spark, data_dir, "incidents"), editions)
