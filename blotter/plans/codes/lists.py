"""Enrichment and comparison jobs for the stored code list and the current code file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lpad, trim, when, year

from blotter.functions.labels import is_index_offense
from blotter.functions.measures import TOTAL_COLUMN, percentage
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import most_frequent
from blotter.sources.codes import load_codes, read_code_file, with_index_code
from blotter.sources.replay import restore_text_files
from blotter.sources.tables import read_table

_CODE_LENGTH = 4


def load_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the code file into a validated lookup table from offense code to index code."""
    return read_code_file(
        spark, restore_text_files(read_table(spark, data_dir, "offense_code_lines"))
    )


def enrich_with_index_code(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per incident, with its index code and only the columns that the reports need."""
    enriched = with_index_code(incidents, codes)
    return enriched.select(
        "id",
        "district",
        "primary_type",
        "arrest",
        "domestic",
        "index_code",
        "occurred_at",
    )


def enrich_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each archived incident's index code, with a default for unknown codes."""
    return enrich_with_index_code(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )


def compare_code_lists(
    incidents: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Compute the index offense share under each list, and index offenses gained and lost, per year and district."""
    lookup = old_codes.select("iucr", col("index_code").alias("old")).join(
        new_codes.select("iucr", col("index_code").alias("new")), "iucr", "full"
    )
    was_index = is_index_offense("old")
    is_index = is_index_offense("new")
    total = count("*")
    return (
        join_lookup(incidents.dropna(subset=["occurred_at"]), lookup, ["iucr"])
        .groupBy(year("occurred_at").alias("calendar_year"), "district")
        .agg(
            total.alias(TOTAL_COLUMN),
            count_if(is_index & ~was_index).alias("gained"),
            count_if(was_index & ~is_index).alias("lost"),
            percentage(count_if(was_index), total).alias("pct_index_before"),
            percentage(count_if(is_index), total).alias("pct_index_after"),
        )
    )


def code_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each district's yearly index offense share would change if the code file replaced the stored list."""
    current = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    stored = read_table(spark, data_dir, "offense_codes")
    return compare_code_lists(read_table(spark, data_dir, "incidents"), stored, current)


def unlisted_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the offense codes, including null, that appear in ``incidents`` but not in ``codes``.

    ``suggested_iucr`` is the code after trimming and zero-padding, if that value exists in ``codes``.
    """
    usage = (
        incidents.groupBy("iucr", "primary_type")
        .agg(
            count("*").alias("uses"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
        .groupBy("iucr")
        .agg(
            F.sum("uses").alias("incidents"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            most_frequent("primary_type", "uses").alias("usual_type"),
        )
    )
    trimmed = trim("iucr")
    normalized = when(
        length(trimmed) < _CODE_LENGTH, lpad(trimmed, _CODE_LENGTH, "0")
    ).otherwise(trimmed)
    known_codes = codes.select(col("iucr").alias("suggested_iucr"))
    return usage.join(codes, "iucr", "left_anti").join(
        known_codes, normalized == col("suggested_iucr"), "left"
    )


def unknown_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that silently fall back to the default index code, with usage stats and a suggested correction."""
    return unlisted_codes(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )
