"""Validation, profiling and repair of the incident archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    size,
    substring,
    upper,
    when,
    year,
)

from blotter.functions.labels import (
    has_valid_district,
    has_text,
    is_digits,
    offense_type,
)
from blotter.operators.joins import join_skewed, join_lookup
from blotter.operators.ranking import most_frequent
from blotter.schemas import INCIDENT_TYPES, REQUIRED_COLUMNS
from blotter.sinks.parquet import write_table
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint, new_scratch_path


def with_rule_violations(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate incidents against the rules the district report relies on, listing failures in ``broken_rules``."""
    beat_mismatch = substring("beat", 1, 2) != substring("district", 2, 2)
    rules = {
        "missing_required": greatest(*(isnull(column) for column in REQUIRED_COLUMNS)),
        "unknown_code": isnull("is_listed"),
        "type_mismatch": offense_type() != col("listed_type"),
        "bad_district": ~has_valid_district(),
        "beat_outside_district": has_valid_district()
        & is_digits("beat", 4)
        & beat_mismatch,
    }
    code_lookup = codes.select(
        "iucr",
        lit(True).alias("is_listed"),
        upper("primary_description").alias("listed_type"),
    )
    violations = array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in rules.items())), ""
    )
    return join_lookup(incidents, code_lookup, ["iucr"]).select(
        *incidents.columns, violations.alias("broken_rules")
    )


def incident_rule_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archive and return one row per incident and violated rule.

    Writes the ``verdict=passed`` and ``verdict=quarantined`` partitions of ``output`` in a single pass.
    """
    validated = with_rule_violations(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )
    classified = validated.withColumn(
        "verdict", when(size("broken_rules") == 0, "passed").otherwise("quarantined")
    )
    written = write_table(
        classified, output or new_scratch_path(spark, "validated-incidents"), "verdict"
    )
    return written.filter(col("verdict") == "quarantined").select(
        "id", explode("broken_rules").alias("rule_name")
    )


def profile_text_columns(incidents: DataFrame) -> DataFrame:
    """Compute exact null, empty and distinct counts, and the most frequent value, per year and string column."""
    string_columns = [
        column for column, dtype in INCIDENT_TYPES.items() if dtype == "string"
    ]
    group_keys = ["calendar_year", "column_name"]
    value, count = col("value"), col("count")
    return (
        incidents.select(year("occurred_at").alias("calendar_year"), *string_columns)
        .unpivot("calendar_year", string_columns, "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent("value", "count").alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the archive per year, to detect gaps and changes in recording."""
    return profile_text_columns(read_table(spark, data_dir, "incidents"))


def propose_districts(incidents: DataFrame) -> DataFrame:
    """Impute ``filled_district`` for each incident whose district is not three digits, recording the ``method``.

    In priority order: restore leading zeros, use the beat's most frequent valid district, then use the block's.
    """

    def most_frequent_district(key: str) -> DataFrame:
        counts = (
            incidents.filter(has_text(key))
            .groupBy(key, "district")
            .count()
            .filter(has_valid_district())
        )
        return counts.groupBy(key).agg(
            most_frequent("district", "count").alias(f"{key}_district")
        )

    invalid = checkpoint(
        incidents.filter(~has_valid_district()).select(
            "id", "district", "beat", "block"
        )
    )
    with_beats = join_lookup(
        invalid, checkpoint(most_frequent_district("beat")), ["beat"]
    )
    with_blocks = join_skewed(
        with_beats, most_frequent_district("block"), ["block"], "left"
    )
    candidates = {
        "padded": when(is_digits("district", 1, 2), lpad("district", 3, "0")),
        "beat": col("beat_district"),
        "block": col("block_district"),
    }
    method = coalesce(
        *(when(district.isNotNull(), name) for name, district in candidates.items()),
        lit("none"),
    )
    imputed = coalesce(*candidates.values())
    return with_blocks.select(
        "id", "district", imputed.alias("filled_district"), method.alias("method")
    )


def fill_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacements for missing or malformed districts, so that they do not form spurious groups."""
    return propose_districts(read_table(spark, data_dir, "incidents"))
