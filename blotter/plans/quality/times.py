"""Data quality checks for recorded times of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, minute, second, try_divide

from blotter.functions.labels import offense_type
from blotter.functions.measures import percentage
from blotter.sources.tables import read_table


def rounding_by_hour(incidents: DataFrame) -> DataFrame:
    """Count incidents recorded ``on_the_hour`` (minute and second 0) per offense type and hour of day.

    ``excess`` is the count above that expected from the rounding rate of the type's other hours. A large
    value suggests a placeholder for unknown times. It is null if the other hours have no unrounded times.
    """
    is_on_the_hour = (minute("occurred_at") == 0) & (second("occurred_at") == 0)
    hourly_counts = (
        incidents.dropna(subset=["occurred_at"])
        .groupBy(
            offense_type().alias("primary_type"),
            hour("occurred_at").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("incidents"), count_if(is_on_the_hour).alias("on_the_hour")
        )
    )
    type_window = Window.partitionBy("primary_type")
    rounded = col("on_the_hour")
    exact = col("incidents") - rounded
    baseline_odds = try_divide(
        F.sum(rounded).over(type_window) - rounded,
        F.sum(exact).over(type_window) - exact,
    )
    return hourly_counts.withColumns(
        {
            "pct_on_the_hour": percentage(rounded, col("incidents")),
            "excess": rounded - exact * baseline_odds,
        }
    )


def hour_rounding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours, such as midnight, that are used as placeholders for unknown times and distort the hour ranking."""
    return rounding_by_hour(read_table(spark, data_dir, "incidents"))
