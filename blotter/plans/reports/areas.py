"""Incident reports by geographic area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, year

from blotter.functions.clock import truncate_to_month
from blotter.functions.labels import is_index_offense
from blotter.functions.measures import (
    sum_counters,
    count_incidents,
    percentage,
    rate_columns,
)
from blotter.operators.joins import join_null_safe, join_lookup
from blotter.operators.ranking import top_per_group
from blotter.sources.codes import with_index_code
from blotter.sources.tables import read_table

AREA_LEVELS = ("district", "beat", "ward", "community_area")


def compute_monthly_area_rates(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute monthly rates citywide and for each area at every level.

    Incidents are pre-aggregated per combination of areas, so only the counts are unpivoted across levels.
    """
    base_counts = (
        with_index_code(incidents.dropna(subset=["occurred_at"]), codes)
        .groupBy(truncate_to_month("occurred_at").alias("month_start"), *AREA_LEVELS)
        .agg(*count_incidents())
        .withColumn("city", lit(None).cast("string"))
    )
    levels = ["city", *AREA_LEVELS]
    id_columns = [column for column in base_counts.columns if column not in levels]
    group_keys = ["month_start", "area_level", "area"]
    area_counts = (
        base_counts.unpivot(id_columns, levels, "area_level", "area")
        .groupBy(*group_keys)
        .agg(*sum_counters())
    )
    return area_counts.select(*group_keys, *rate_columns())


def area_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly totals and rates for the city and every district, beat, ward and community area."""
    return compute_monthly_area_rates(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "offense_codes"),
    )


def get_top_index_offense_blocks(
    incidents: DataFrame, codes: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` blocks by index offenses per year and district, breaking ties by block ascending."""
    group_keys = ["calendar_year", "district"]
    index_codes = codes.filter(is_index_offense()).select("iucr")
    block_counts = (
        join_lookup(
            incidents.dropna(subset=["occurred_at", "block"]),
            index_codes,
            ["iucr"],
            "left_semi",
        )
        .groupBy(year("occurred_at").alias("calendar_year"), "district", "block")
        .agg(F.count("*").alias("index_crimes"))
    )
    totals = block_counts.groupBy(*group_keys).agg(F.sum("index_crimes").alias("total"))
    top_blocks = top_per_group(
        block_counts, group_keys, [desc("index_crimes"), "block"], count, "ranking"
    )
    share = percentage(col("index_crimes"), col("total")).alias("pct_of_district")
    return join_null_safe(top_blocks, totals, group_keys).select(
        *group_keys, "ranking", "block", "index_crimes", share
    )


def top_blocks_per_district(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report the ``count`` blocks with the most index offenses per district and year."""
    incidents = read_table(spark, data_dir, "incidents")
    return get_top_index_offense_blocks(
        incidents, read_table(spark, data_dir, "offense_codes"), count
    )
