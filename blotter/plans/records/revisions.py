"""Version history and time-to-arrest metrics derived from incident revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from blotter.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_div,
    micros_between,
)
from blotter.functions.labels import offense_type
from blotter.operators.ordered import (
    split_hot_groups,
    scan_groups,
    contains_position,
    compute_value_positions,
)
from blotter.schemas import ARRIVAL_ORDER
from blotter.sinks.parquet import write_table
from blotter.sources.messages import get_incident_revisions
from blotter.sources.tables import read_table
from blotter.workspace import new_scratch_path, materialize

# A change in any of these columns creates a new version.
VERSIONED_COLUMNS = ("occurred_at", "iucr", "arrest", "domestic", "district")


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per incident version, valid from its arrival until the next version's.

    A message creates a version if it differs from the previous message, even if it reverts to earlier values.
    """
    revisions = materialize(
        get_incident_revisions(messages, VERSIONED_COLUMNS), "revisions"
    )
    tracked_values = struct(*VERSIONED_COLUMNS)
    split_revisions = split_hot_groups(revisions, ["id"], ARRIVAL_ORDER)
    with_previous = scan_groups(
        split_revisions,
        ["id"],
        ARRIVAL_ORDER,
        previous={"earlier_values": tracked_values},
    )
    versions = scan_groups(
        with_previous.filter(~tracked_values.eqNullSafe(col("earlier_values"))),
        ["id"],
        ARRIVAL_ORDER,
        totals={"version_number": lit(1)},
        following={"valid_to": col("arrived_at")},
    )
    version_number = col("version_number").cast("int")
    valid_from = col("arrived_at").alias("valid_from")
    return versions.select(
        "id", version_number, valid_from, "valid_to", *VERSIONED_COLUMNS
    )


def incident_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each incident's versions with their validity periods, for point-in-time queries."""
    history = build_version_history(read_table(spark, data_dir, "incident_messages"))
    return write_table(history, output or new_scratch_path(spark, "version-history"))


def compute_time_to_arrest(messages: DataFrame) -> DataFrame:
    """Compute counts and time to the first arrest message, per type, for incidents first reported without an arrest.

    The offense type comes from the first message, and later retractions of an arrest are ignored. The median is exact.
    """
    first_revision = F.min(
        struct(*ARRIVAL_ORDER, "arrest", offense_type().alias("primary_type"))
    )
    open_incidents = (
        get_incident_revisions(messages, ["primary_type", "arrest"])
        .groupBy("id")
        .agg(
            first_revision.alias("first"),
            F.min(when(col("arrest"), col("arrived_at"))).alias("arrested_at"),
        )
        .filter(~col("first.arrest"))
        .select(
            "first.primary_type",
            micros_between(col("first.arrived_at"), col("arrested_at")).alias("wait"),
        )
    )
    wait_times = materialize(open_incidents, "waits")
    wait_hours = col("wait") / MICROS_PER_HOUR
    type_stats = wait_times.groupBy("primary_type").agg(
        count("*").alias("open_incidents"),
        count("wait").alias("later_arrested"),
        F.max(wait_hours).alias("max_hours"),
    )
    minute_bucket = floor_div(col("wait"), MICROS_PER_MINUTE)
    positions = compute_value_positions(
        wait_times.dropna(subset=["wait"]), ["primary_type"], "wait", minute_bucket
    )
    is_lower_median, is_upper_median = (
        contains_position(floor_div(col("later_arrested") + offset, 2))
        for offset in (1, 2)
    )
    return (
        type_stats.join(positions, "primary_type", "left")
        .groupBy(*type_stats.columns)
        .agg(
            avg(when(is_lower_median | is_upper_median, wait_hours)).alias(
                "median_hours"
            )
        )
        .select(
            "primary_type",
            "open_incidents",
            "later_arrested",
            "median_hours",
            "max_hours",
        )
    )


def time_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how quickly incidents are updated with an arrest, per offense type."""
    return compute_time_to_arrest(read_table(spark, data_dir, "incident_messages"))
