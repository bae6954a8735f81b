"""Sessionization of events into runs, in which consecutive events are at most a given gap apart.

A run is a row of keys, ``first_at``, ``last_at`` and any number of counts. Partial runs from different subsets
of the data can be merged in any order into the runs of the full dataset. Unlike Spark's session windows, this
also returns runs that are still open, and no task sees more than a few rows per key and gap-length interval.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from blotter.operators.windows import format_duration


def build_partial_runs(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    /,
    **counts: Column,
) -> DataFrame:
    """Aggregate events into one partial run per key and time bucket. A bucket is ``gap`` long, so no run breaks in it."""
    return (
        events.groupBy(
            *keys, F.window(time_col, format_duration(gap))["start"].alias("_slot")
        )
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .drop("_slot")
    )


def merge_runs(runs: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's runs that overlap or are at most ``gap`` apart, summing their counts."""
    count_cols = [
        column
        for column in runs.columns
        if column not in (*keys, "first_at", "last_at")
    ]
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    merge_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        runs.withColumn("_breaks", col("first_at") > merge_cutoff)
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(column).alias(column) for column in count_cols),
        )
        .drop("_run")
    )
