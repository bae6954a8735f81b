"""Measure the trade-off between latency and completeness when waiting for late messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    when,
)

from blotter.functions.clock import truncate_to_day
from blotter.functions.measures import TOTAL_COLUMN, percentage
from blotter.operators.windows import SEVEN_DAYS_DAILY
from blotter.sources.messages import decode_valid_messages
from blotter.sources.tables import read_table
from blotter.streaming.lateness import ALLOWED_LATENESS


def count_messages_by_delay(messages: DataFrame) -> DataFrame:
    """Count valid messages per ``district``, ``incident_date`` and ``days_late`` (calendar days until arrival)."""
    incident_date = truncate_to_day("occurred_at")
    days_late = date_diff(truncate_to_day("arrived_at"), incident_date)
    return (
        decode_valid_messages(messages, ["occurred_at", "district"])
        .groupBy(
            "district",
            incident_date.alias("incident_date"),
            days_late.alias("days_late"),
        )
        .agg(count("*").alias("messages"))
    )


def count_messages_where(condition: Column) -> Column:
    """Return an aggregate that sums ``messages`` over the ``count_messages_by_delay`` rows matching ``condition``."""
    return F.sum(when(condition, col("messages")).otherwise(0))


def compute_lateness_losses(
    messages: DataFrame, allowed_days: Sequence[int]
) -> DataFrame:
    """Count the messages the report would drop per district for each allowed lateness.

    ``late_messages`` would miss at least one of their seven windows and ``lost_messages`` would miss all of them.
    ``pct_uncounted`` is the percentage by which the window totals would be undercounted.
    """
    windows_per_message = SEVEN_DAYS_DAILY.size.days
    dropped_windows = col("dropped")
    overdue_days = col("days_late") - col("allowed_days")
    return (
        count_messages_by_delay(messages)
        .withColumn("allowed_days", explode(lit(sorted(set(allowed_days)))))
        .withColumn(
            "dropped", greatest(lit(0), least(overdue_days, lit(windows_per_message)))
        )
        .groupBy("allowed_days", "district")
        .agg(
            F.sum("messages").alias("messages"),
            count_messages_where(dropped_windows > 0).alias("late_messages"),
            count_messages_where(dropped_windows == windows_per_message).alias(
                "lost_messages"
            ),
            percentage(
                F.sum(dropped_windows * col("messages")),
                windows_per_message * F.sum("messages"),
            ).alias("pct_uncounted"),
        )
    )


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    allowed_days: Sequence[int] = (0, 1, 7, 30, 90, 180, 365),
) -> DataFrame:
    """Measure the data loss from finalizing the district report sooner with a shorter allowed lateness."""
    return compute_lateness_losses(
        read_table(spark, data_dir, "incident_messages"), allowed_days
    )


def compute_settling_times(messages: DataFrame, percent: int) -> DataFrame:
    """Compare the total at window end with the final total, per window and district.

    ``days_to_settle`` is the number of whole days after window end until ``percent`` of the final total had arrived.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    group_keys = ["window_start", "window_end", "district"]
    wait_days = col("waited")
    delay_counts = count_messages_by_delay(messages).withColumn(
        "midnight", col("incident_date").cast("timestamp_ntz")
    )
    days_past_end = (
        date_diff("incident_date", truncate_to_day("window_end")) + col("days_late") + 1
    )
    group_window = Window.partitionBy(*group_keys)
    running_total = F.sum("messages").over(group_window.orderBy(wait_days))
    final_total = F.sum("messages").over(group_window)
    return (
        SEVEN_DAYS_DAILY.assign(delay_counts, "midnight")
        .withColumn("waited", greatest(days_past_end, lit(0)))
        .filter(wait_days <= ALLOWED_LATENESS.days)
        .withColumn("is_settled", 100 * running_total >= percent * final_total)
        .groupBy(*group_keys)
        .agg(
            count_messages_where(wait_days == 0).alias("on_time_crimes"),
            F.sum("messages").alias(TOTAL_COLUMN),
            percentage(count_messages_where(wait_days == 0), F.sum("messages")).alias(
                "pct_on_time"
            ),
            F.min(when(col("is_settled"), wait_days)).alias("days_to_settle"),
        )
    )


def district_report_settling(
    spark: SparkSession, data_dir: str, percent: int = 95
) -> DataFrame:
    """Report each seven-day total's completeness at window end and the days it takes to reach ``percent``."""
    return compute_settling_times(
        read_table(spark, data_dir, "incident_messages"), percent
    )
