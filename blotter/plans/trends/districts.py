"""Short-term trends per district. Both jobs pre-aggregate incidents to daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    explode,
    lit,
    rank,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from blotter.functions.clock import truncate_to_day
from blotter.sources.tables import read_table

_DAYS_PER_WEEK = 7


def compute_daily_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per ``district`` and ``incident_date``. Days without incidents are omitted."""
    grouped = incidents.dropna(subset=["occurred_at"]).groupBy(
        "district", truncate_to_day("occurred_at").alias("incident_date")
    )
    return grouped.agg(F.count("*").alias("incidents"))


def compute_week_over_week(incidents: DataFrame) -> DataFrame:
    """Compare each seven-day total with the previous seven days. Districts with the same increase share a rank."""
    # A day counts toward the current week of windows starting 0-6 days earlier, and the previous week of the next seven.
    offset = col("offset")
    window_start = date_add("incident_date", offset).cast("timestamp_ntz")
    weekly_totals = (
        compute_daily_counts(incidents)
        .withColumn(
            "offset", explode(sequence(lit(1 - _DAYS_PER_WEEK), lit(_DAYS_PER_WEEK)))
        )
        .groupBy(window_start.alias("window_start"), "district")
        .agg(
            F.sum(when(offset <= 0, col("incidents")).otherwise(0)).alias(
                "total_crimes"
            ),
            F.sum(when(offset > 0, col("incidents")).otherwise(0)).alias(
                "previous_total"
            ),
        )
    )
    change = col("total_crimes") - col("previous_total")
    return weekly_totals.withColumns(
        {
            "rise": change,
            "pct_change": try_divide(100 * change, col("previous_total")),
            "ranking": rank().over(
                Window.partitionBy("window_start").orderBy(change.desc())
            ),
        }
    )


def district_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's seven-day total with the previous week and rank districts by the increase."""
    return compute_week_over_week(read_table(spark, data_dir, "incidents"))


def detect_daily_spikes(
    incidents: DataFrame, baseline_days: int, deviations: int, fewest: int
) -> DataFrame:
    """Return days whose count is at least ``fewest`` and more than ``deviations`` standard deviations above the mean.

    The baseline is the district's preceding ``baseline_days`` calendar days, with missing days counted as 0.
    Days without a full baseline are skipped. The comparison is scaled by the number of days to use exact
    integer arithmetic, so a count exactly at the threshold is never flagged as a spike.
    """
    daily_counts = compute_daily_counts(incidents)
    count = col("incidents").cast("decimal(13, 0)")
    baseline_window = (
        Window.partitionBy("district")
        .orderBy(unix_date("incident_date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_total = col("total").cast("decimal(16, 0)")
    scaled_deviation = (baseline_days * count - baseline_total).cast("decimal(17, 0)")
    scaled_variance = baseline_days * col("squares") - baseline_total * baseline_total
    first_day = incidents.agg(F.min("occurred_at").cast("date")).scalar()
    return (
        daily_counts.withColumn("total", zeroifnull(F.sum(count).over(baseline_window)))
        .withColumn("squares", zeroifnull(F.sum(count * count).over(baseline_window)))
        .filter(date_diff("incident_date", first_day) >= baseline_days)
        .filter(
            (count >= fewest)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > deviations**2 * scaled_variance)
        )
        .select(
            *daily_counts.columns,
            (baseline_total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )


def district_day_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    deviations: int = 3,
    fewest: int = 3,
) -> DataFrame:
    """Report days when a district's incident count spiked above its rolling baseline (four weeks by default)."""
    return detect_daily_spikes(
        read_table(spark, data_dir, "incidents"), baseline_days, deviations, fewest
    )
