"""Estimate counts for recent days whose messages are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, date_sub, explode, lit, sequence

from blotter.functions.clock import truncate_to_day
from blotter.plans.timeliness.delays import (
    count_messages_by_delay,
    count_messages_where,
)
from blotter.sources.tables import read_table


def compute_nowcast(
    messages: DataFrame, open_days: int, history_days: int
) -> DataFrame:
    """Compute the ``reported`` message count and a ``nowcast`` per district for each of the last ``open_days`` days.

    The nowcast estimates a day's count once it is ``open_days`` old: the reported count plus the historical daily
    average of messages with a delay greater than that day's current age. The average covers up to ``history_days``
    days before the open period, limited by the available data. The as-of date is the latest arrival date.
    """
    arrival_day = truncate_to_day("arrived_at")
    as_of_date, span_days = messages.agg(
        F.max(arrival_day), date_diff(F.max(arrival_day), F.min(arrival_day))
    ).first()
    settled_days = min(history_days, max(0, (span_days or 0) + 1 - open_days))

    as_of_date = lit(as_of_date).cast("date")
    age = col("age")
    days_late = col("days_late")
    wait_days = col("wait")
    expected_late_count = count_messages_where(
        (age >= open_days) & (days_late > wait_days)
    ) / max(settled_days, 1)
    return (
        count_messages_by_delay(messages)
        .withColumn("age", date_diff(as_of_date, "incident_date"))
        .filter(age.between(0, open_days + settled_days - 1) & (days_late <= open_days))
        .withColumn("wait", explode(sequence(lit(0), lit(open_days - 1))))
        .groupBy("district", date_sub(as_of_date, wait_days).alias("incident_date"))
        .agg(
            count_messages_where(age == wait_days).alias("reported"),
            (count_messages_where(age == wait_days) + expected_late_count).alias(
                "nowcast"
            ),
        )
    )


def nowcast_district_daily_counts(
    spark: SparkSession, data_dir: str, open_days: int = 28, history_days: int = 91
) -> DataFrame:
    """Estimate daily district counts for the last ``open_days`` days, so reporting lag is not mistaken for a decline."""
    return compute_nowcast(
        read_table(spark, data_dir, "incident_messages"), open_days, history_days
    )
