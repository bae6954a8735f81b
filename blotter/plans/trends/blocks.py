"""Long-term trends per block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from blotter.functions.clock import truncate_to_day
from blotter.sources.tables import read_table


def compute_trend_scores(
    incidents: DataFrame, fewest: int, least_score: float
) -> DataFrame:
    """Score the trend in each block's share of citywide incidents, for blocks with at least ``fewest`` incidents.

    ``shift_days`` is the block's mean incident date minus the citywide mean, and ``trend_score`` is that
    difference in standard errors (based on Armitage, "Tests for linear trends in proportions", 1955). This needs
    only two aggregates per block and controls for any citywide trend.
    """
    valid_incidents = incidents.dropna(subset=["occurred_at", "block"]).withColumn(
        "day", unix_date(truncate_to_day("occurred_at"))
    )
    city_stats = valid_incidents.agg(
        struct(avg("day").alias("mean"), stddev_pop("day").alias("spread"))
    ).scalar()
    standard_error = city_stats["spread"] / sqrt("incidents")
    score = col("trend_score")
    trend = (
        when(score >= least_score, "rising")
        .when(score <= -least_score, "falling")
        .otherwise("steady")
    )
    return (
        valid_incidents.groupBy("block")
        .agg(count("*").alias("incidents"), avg("day").alias("mean_day"))
        .filter(col("incidents") >= fewest)
        .withColumn("shift_days", col("mean_day") - city_stats["mean"])
        .withColumn("trend_score", zeroifnull(try_divide("shift_days", standard_error)))
        .select("block", "incidents", "shift_days", "trend_score", trend.alias("trend"))
    )


def block_trends(
    spark: SparkSession, data_dir: str, fewest: int = 10, least_score: float = 3.0
) -> DataFrame:
    """Classify each block's share of citywide incidents as rising, falling or steady."""
    return compute_trend_scores(
        read_table(spark, data_dir, "incidents"), fewest, least_score
    )
