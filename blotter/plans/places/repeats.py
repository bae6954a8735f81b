"""Repeat domestic incidents on the same block."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from blotter.operators.joins import join_skewed
from blotter.operators.ordered import split_hot_groups, scan_groups
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint


def earlier_on_block(incidents: DataFrame, lookback: timedelta) -> DataFrame:
    """For each incident, find the latest strictly earlier one on its block and count those within ``lookback``.

    Incidents are aggregated by block and timestamp. Each group adds its count to the block's timeline
    when it occurs and subtracts it when it leaves the lookback window, so a running total gives the
    recent count without a self-join.
    """
    keys = ["block", "occurred_at"]
    block_incidents = incidents.dropna(subset=keys).select("id", *keys)
    counts = checkpoint(
        block_incidents.groupBy(*keys).agg(
            count("*").alias("count"), F.max("id").alias("last_id")
        )
    )

    is_expiry = col("expires")
    timeline = counts.withColumn("expires", explode(lit([False, True]))).withColumns(
        {
            "at": when(is_expiry, col("occurred_at") + lit(lookback)).otherwise(
                col("occurred_at")
            ),
            "change": when(is_expiry, -col("count")).otherwise(col("count")),
        }
    )
    # Expiries sort last on ties, so an incident exactly ``lookback`` earlier still counts.
    order_by = ["at", "expires"]
    scanned = scan_groups(
        split_hot_groups(timeline, ["block"], order_by),
        ["block"],
        order_by,
        totals={"in_reach": col("change")},
        last_known={"previous": when(~is_expiry, struct("last_id", "at"))},
    )
    histories = scanned.filter(~is_expiry).select(
        *keys,
        col("previous.last_id").alias("previous_id"),
        col("previous.at").alias("previous_at"),
        (col("in_reach") - col("count")).alias("recent_count"),
    )
    return join_skewed(block_incidents, histories, keys).select(
        "id", *histories.columns
    )


def repeat_domestic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each domestic incident, summarize the prior domestic incidents on the same block."""
    domestic = read_table(spark, data_dir, "incidents").filter("domestic")
    return earlier_on_block(domestic, timedelta(days=30)).withColumnRenamed(
        "recent_count", "prior_30_days"
    )
