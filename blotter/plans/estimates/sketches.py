"""Approximate distinct counts and quantiles from fixed-size sketches, and frequent items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from blotter.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    truncate_to_month,
)
from blotter.functions.labels import offense_type
from blotter.functions.measures import TOTAL_COLUMN
from blotter.operators.windows import SEVEN_DAYS_DAILY
from blotter.sources.messages import decode_valid_messages
from blotter.sources.tables import read_table

# HyperLogLog with 2 ** 14 registers has a standard error below 1%.
_HLL_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def window_distinct_counts(incidents: DataFrame) -> DataFrame:
    """Compute each district's exact seven-day total, with approximate distinct counts of blocks and case numbers.

    One HyperLogLog sketch is built per day, and each window unions its seven daily sketches.
    """
    distinct_cols = {"approx_blocks": "block", "approx_cases": "case_number"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_REGISTER_BITS
        )

    return SEVEN_DAYS_DAILY.aggregate(
        incidents,
        "occurred_at",
        ["district"],
        [
            count("*").alias(TOTAL_COLUMN),
            *(
                build_sketch(column).alias(name)
                for name, column in distinct_cols.items()
            ),
        ],
        [
            F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        ],
    )


def approx_window_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct blocks and cases per district and seven-day window."""
    return window_distinct_counts(read_table(spark, data_dir, "incidents"))


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from occurrence to arrival, in whole seconds, per arrival month and district."""
    delay = floor_div(
        micros_between(col("occurred_at"), col("arrived_at")), MICROS_PER_SECOND
    )
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        decode_valid_messages(messages, ["occurred_at", "district"])
        .withColumn("delay", delay)
        .groupBy(truncate_to_month("arrived_at").alias("month_start"), "district")
        .agg(
            count("*").alias("messages"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_seconds"),
        )
    )


def approx_reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how late messages arrive, to help tune the allowed lateness."""
    return delay_quantiles(read_table(spark, data_dir, "incident_messages"))


def frequent_block_offenses(incidents: DataFrame, one_in: int) -> DataFrame:
    """Return the (block, offense type) pairs that account for at least ``1 / one_in`` of incidents.

    Counts are pre-aggregated map-side, so the scan keeps the archive's full parallelism and a hot pair shuffles
    only one row per task. The counts are exact.
    """
    offenses = incidents.dropna(subset=["block", "primary_type"])
    counts = offenses.groupBy("block", offense_type().alias("primary_type")).agg(
        count("*").alias("approx_incidents")
    )
    counts_with_total = counts.withColumn(
        "total_incidents", counts.agg(F.sum("approx_incidents")).scalar()
    )
    return counts_with_total.filter(
        col("approx_incidents") * one_in >= col("total_incidents")
    )


def approx_frequent_block_offenses(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the heavy hitters: (block, offense type) pairs that account for a significant share of all incidents."""
    return frequent_block_offenses(read_table(spark, data_dir, "incidents"), one_in)
