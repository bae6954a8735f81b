"""Concentration of offense types across blocks and location types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    upper,
    zeroifnull,
)

from blotter.functions.labels import offense_type
from blotter.operators.joins import join_skewed
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint


def concentration(incidents: DataFrame) -> DataFrame:
    """Compute the fewest blocks covering half the incidents, top block share and Gini coefficient per offense type.

    Blocks are grouped by incident count (``level``) rather than sorted individually. n incidents produce
    fewer than sqrt(2n) distinct counts, so the running-sum windows stay small for any type.
    """
    histogram = (
        incidents.dropna(subset=["block"])
        .groupBy(offense_type().alias("primary_type"), "block")
        .agg(count("*").alias("level"))
        .groupBy("primary_type", "level")
        .agg(count("*").alias("blocks"), F.sum("level").alias("incidents"))
    )
    type_window = Window.partitionBy("primary_type")
    preceding_window = type_window.orderBy(desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative = histogram.withColumns(
        {
            "total": F.sum("incidents").over(type_window),
            "blocks_above": zeroifnull(F.sum("blocks").over(preceding_window)),
            "incidents_above": zeroifnull(F.sum("incidents").over(preceding_window)),
        }
    )
    blocks_needed = ceil(
        (col("total") - 2 * col("incidents_above")) / (2 * col("level"))
    )
    blocks_included = greatest(lit(0), least("blocks", blocks_needed))
    pairwise_diff = (col("incidents_above") - col("level") * col("blocks_above")).cast(
        "double"
    )
    return cumulative.groupBy("primary_type").agg(
        F.sum("incidents").alias("incidents"),
        F.sum("blocks").alias("blocks"),
        F.sum(blocks_included).alias("blocks_for_half"),
        (F.max("level") / F.sum("incidents")).alias("top_block_share"),
        (
            F.sum(pairwise_diff * col("blocks"))
            / (F.sum("blocks").cast("double") * F.sum("incidents"))
        ).alias("gini"),
    )


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each offense type is across blocks."""
    return concentration(read_table(spark, data_dir, "incidents"))


def location_lift(incidents: DataFrame) -> DataFrame:
    """Compare the count of each uppercased offense and location type pair with its expected count if independent."""
    pair_counts = checkpoint(
        incidents.dropna(subset=["primary_type", "location_description"])
        .groupBy(
            offense_type().alias("primary_type"),
            upper("location_description").alias("location_description"),
        )
        .agg(count("*").alias("incidents"))
    )
    with_marginals = pair_counts
    for column, total_column in (
        ("primary_type", "of_type"),
        ("location_description", "at_location"),
    ):
        totals = pair_counts.groupBy(column).agg(
            F.sum("incidents").cast("double").alias(total_column)
        )
        with_marginals = join_skewed(with_marginals, totals, [column])
    expected = (
        col("of_type")
        * col("at_location")
        / pair_counts.agg(F.sum("incidents")).scalar()
    )
    return with_marginals.select(
        *pair_counts.columns,
        (col("incidents") / col("at_location")).alias("share_at_location"),
        expected.alias("expected"),
        (col("incidents") / expected).alias("lift"),
    )


def type_location_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how over-represented each offense type is at each location type."""
    return location_lift(read_table(spark, data_dir, "incidents"))
