"""Sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64, year

from blotter.operators.joins import join_null_safe
from blotter.operators.ranking import top_per_group
from blotter.sources.tables import read_table


def stratified_sample(incidents: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` incidents per year and district. ``weight`` is the number of incidents each represents.

    The incidents with the smallest hash of seed and id are selected. This gives a uniform sample within each
    stratum that is reproducible regardless of partitioning.
    """
    strata_cols = ["calendar_year", "district"]
    population = incidents.select(
        year("occurred_at").alias("calendar_year"), "district", "id"
    )
    sample = top_per_group(
        population, strata_cols, [xxhash64(lit(seed), "id"), "id"], size, "draw_number"
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    weighted = join_null_safe(sample, stratum_sizes, strata_cols).withColumn(
        "weight", weight
    )
    return weighted.select(*strata_cols, "draw_number", "id", "stratum_size", "weight")


def district_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw an equal-sized random sample from each district and year, for auditing how incidents were coded."""
    return stratified_sample(read_table(spark, data_dir, "incidents"), size, seed)
