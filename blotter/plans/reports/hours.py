"""Incident reports by hour of day and hour of week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    hour,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from blotter.functions.labels import offense_type
from blotter.functions.measures import percentage
from blotter.operators.statements import INPUT_VIEW, run_statement
from blotter.sources.tables import read_table

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

HOUR_RANKING_SQL = f"""
    WITH busiest AS (
        SELECT hour(`Date`) AS hour_of_day, count(*) AS incidents
        FROM {INPUT_VIEW}
        GROUP BY hour_of_day
        ORDER BY incidents DESC, hour_of_day
        LIMIT {HOURS_PER_DAY}
    )
    SELECT *, row_number() OVER (ORDER BY incidents DESC, hour_of_day) AS ranking FROM busiest
"""


def query_incidents(incidents: DataFrame, statement: str) -> DataFrame:
    """Run SQL over incidents that have a timestamp, exposed as ``PCOLLECTION`` with ``occurred_at`` renamed to ``Date``.

    Identifiers are case-insensitive, so a statement can reference every column by its JSON property name.
    """
    return run_statement(
        incidents.dropna(subset=["occurred_at"]).withColumnRenamed(
            "occurred_at", "Date"
        ),
        statement,
    )


def sql_hour_ranking(
    spark: SparkSession, data_dir: str, statement: str = HOUR_RANKING_SQL
) -> DataFrame:
    """Run a SQL statement over the archive. The default ranks the hours of the day, busiest first."""
    return query_incidents(read_table(spark, data_dir, "incidents"), statement)


def build_weekly_heatmap(incidents: DataFrame) -> DataFrame:
    """Build 168 hourly rows per district (Monday is day 1). ``load_factor`` is the count divided by the district mean."""
    hour_of_week = weekday("occurred_at") * HOURS_PER_DAY + hour("occurred_at")
    district_counts = (
        incidents.dropna(subset=["occurred_at"])
        .groupBy("district", hour_of_week.alias("cell"))
        .agg(
            struct(
                count("*").alias("incidents"), count_if("arrest").alias("arrests")
            ).alias("counts")
        )
        .groupBy("district")
        .agg(
            map_from_entries(collect_list(struct("cell", "counts"))).alias("cells"),
            F.sum("counts.incidents").alias("total"),
        )
    )
    cell_counts = col("cells")[col("cell")]
    return district_counts.withColumn(
        "cell", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "district",
        (floor(col("cell") / HOURS_PER_DAY) + 1).cast("int").alias("day_of_week"),
        (col("cell") % HOURS_PER_DAY).alias("hour_of_day"),
        zeroifnull(cell_counts["incidents"]).alias("incidents"),
        zeroifnull(cell_counts["arrests"]).alias("arrests"),
        (HOURS_PER_WEEK * zeroifnull(cell_counts["incidents"]) / col("total")).alias(
            "load_factor"
        ),
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's full weekday-by-hour grid of incidents and arrests, for shift planning."""
    return build_weekly_heatmap(read_table(spark, data_dir, "incidents"))


def find_peak_hour_ranges(incidents: DataFrame, hours: int) -> DataFrame:
    """Find the busiest range of ``hours`` consecutive hours per beat and offense type.

    A range may wrap past midnight. Ties are broken by the earliest start hour.
    """
    if not 1 <= hours <= HOURS_PER_DAY:
        raise ValueError(f"a stretch lasts 1 to {HOURS_PER_DAY} hours")
    group_keys = ["beat", "primary_type"]
    range_counts = (
        incidents.dropna(subset=["occurred_at", *group_keys])
        .groupBy(
            "beat",
            offense_type().alias("primary_type"),
            hour("occurred_at").alias("hour"),
        )
        .count()
        .withColumn("hours_in", explode(sequence(lit(0), lit(hours - 1))))
        .groupBy(
            *group_keys,
            pmod(col("hour") - col("hours_in"), lit(HOURS_PER_DAY)).alias("start_hour"),
        )
        .agg(
            F.sum("count").alias("in_stretch"),
            F.sum(when(col("hours_in") == 0, col("count"))).alias("in_first_hour"),
        )
    )
    peak_count = F.max("in_stretch")
    total = F.sum("in_first_hour")
    return range_counts.groupBy(*group_keys).agg(
        max_by("start_hour", struct("in_stretch", -col("start_hour"))).alias(
            "start_hour"
        ),
        peak_count.alias("peak_incidents"),
        total.alias("incidents"),
        percentage(peak_count, total).alias("pct_in_peak"),
    )


def peak_hours_by_beat(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """Report the busiest consecutive hours of the day (four by default) for each beat and offense type."""
    return find_peak_hour_ranges(read_table(spark, data_dir, "incidents"), hours)
