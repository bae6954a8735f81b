"""Long-term trends per district and offense type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    make_date,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    year,
    zeroifnull,
)

from blotter.functions.clock import truncate_to_month
from blotter.functions.labels import offense_type
from blotter.sources.tables import read_table


def compute_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date counts per district and type for every month present in the table.

    Each group's counts are collected into a map with at most one entry per month, and missing months are zero-filled.
    Running totals cover all twelve months, since the prior year may have a month that the current year lacks.
    """
    group_keys = ["district", "primary_type"]
    with_month = incidents.dropna(subset=["occurred_at"]).withColumn(
        "month_start", truncate_to_month("occurred_at")
    )
    observed_months = (
        with_month.select("month_start")
        .distinct()
        .agg(collect_list("month_start"))
        .scalar()
    )
    month_spine = (
        with_month.groupBy(
            "district", offense_type().alias("primary_type"), "month_start"
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            map_from_entries(collect_list(struct("month_start", "count"))).alias(
                "counts"
            )
        )
        .withColumn("months", observed_months)
        .withColumn(
            "year",
            explode(array_distinct(transform("months", lambda month: year(month)))),
        )
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    month_start = make_date("year", "month", lit(1))
    current_count = zeroifnull(col("counts")[month_start])
    prior_year_count = zeroifnull(col("counts")[add_months(month_start, -12)])
    ytd_window = Window.partitionBy(*group_keys, "year").orderBy("month")
    ytd_change = col("year_to_date") - col("prior_year_to_date")
    return (
        month_spine.select(
            month_start.alias("month_start"),
            *group_keys,
            "year",
            "month",
            array_contains("months", month_start).alias("is_reported"),
            current_count.alias("incidents"),
            prior_year_count.alias("year_before"),
        )
        .withColumn("year_to_date", F.sum("incidents").over(ytd_window))
        .withColumn("prior_year_to_date", F.sum("year_before").over(ytd_window))
        .filter("is_reported")
        .withColumn(
            "pct_change", try_divide(100 * ytd_change, col("prior_year_to_date"))
        )
        .drop("year", "month", "is_reported", "year_before")
    )


def type_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date counts per district and offense type with the same period of the prior year."""
    return compute_year_over_year(read_table(spark, data_dir, "incidents"))
