"""Counts for public release, with small-cell suppression so that no count identifies an individual case."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from blotter.functions.clock import truncate_to_month
from blotter.functions.labels import has_text, offense_type
from blotter.operators.joins import join_skewed
from blotter.sinks.published import AtomicPublisher
from blotter.sources.tables import read_table
from blotter.workspace import scratch_tables, new_scratch_path

_LEVELS = ("block", "beat", "district")


def publish_counts(incidents: DataFrame, output: str, fewest: int) -> DataFrame:
    """Write counts per month and type to ``output/current`` for the finest areas with at least ``fewest`` incidents.

    Counts below the threshold roll up from block to beat, district and city. A citywide remainder that is still
    too small is suppressed. The scratch tables contain the unsuppressed counts and are deleted afterwards.
    """
    spark = incidents.sparkSession
    # Use a struct as the join key so that series with a null type still match.
    series_key = struct(
        truncate_to_month("occurred_at").alias("month_start"),
        offense_type().alias("primary_type"),
    )
    total = F.sum("count").alias("incidents")
    meets_threshold = col("incidents") >= fewest
    with scratch_tables(spark, "public-counts") as write_scratch:
        remaining = write_scratch(
            incidents.dropna(subset=["occurred_at"])
            .groupBy(series_key.alias("series"), *_LEVELS)
            .count()
        )
        released_counts = []
        for index, level in enumerate(_LEVELS):
            area_counts = (
                remaining.filter(has_text(level))
                .groupBy("series", level)
                .agg(total)
                .filter(meets_threshold)
            )
            released_counts.append(
                area_counts.select("series.*", lit(level), level, "incidents")
            )
            unreleased = join_skewed(
                remaining, area_counts.drop("incidents"), ["series", level], "left_anti"
            )
            remaining = write_scratch(
                unreleased.groupBy("series", *_LEVELS[index + 1 :]).agg(
                    F.sum("count").alias("count")
                )
            )
        city_counts = remaining.filter(col("count") >= fewest).select(
            "series.*", lit("city"), lit(None), "count"
        )
        counts = reduce(DataFrame.union, [*released_counts, city_counts])
        return AtomicPublisher(spark, output).publish_table(
            counts.toDF(
                "month_start", "primary_type", "area_level", "area", "incidents"
            )
        )


def release_public_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, fewest: int = 5
) -> DataFrame:
    """Publish monthly offense counts at the finest area level with at least ``fewest`` incidents."""
    incidents = read_table(spark, data_dir, "incidents")
    return publish_counts(
        incidents, output or new_scratch_path(spark, "released-counts"), fewest
    )
