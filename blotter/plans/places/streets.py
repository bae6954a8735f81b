"""Proximity analysis of incidents along a street.

Only blocks like ``047XX S MAIN ST`` are included, and distance is the difference in block number. Each job
first aggregates the incidents into grid cells and then compares each cell with its few neighbours, so the
work does not depend on how many incidents the busiest block has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from blotter.functions.clock import (
    MICROS_PER_HOUR,
    truncate_to_day,
    epoch_micros,
    floor_div,
    bucket_ids_between,
)
from blotter.functions.labels import (
    block_number,
    has_numbered_block,
    is_at_school,
    is_narcotics,
    offense_type,
    street,
)
from blotter.operators.columns import prefix_keys_with_hash
from blotter.operators.components import connected_components
from blotter.operators.joins import join_skewed
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

# Offenses match if these columns are equal.
_MATCH_KEYS = ["primary_type", "street"]

# Cells are joined on tiles of this many block numbers and days, which bounds the rows per join key.
_TILE_BLOCKS = 16
_TILE_DAYS = 64


def _select_street_incidents(incidents: DataFrame) -> DataFrame:
    return (
        incidents.dropna(subset=["occurred_at", "primary_type"])
        .filter(has_numbered_block())
        .withColumns(
            {
                "primary_type": offense_type(),
                "street": street(),
                "number": block_number(),
            }
        )
    )


def near_repeats(incidents: DataFrame, max_blocks: int, max_days: int) -> DataFrame:
    """Count pairs of matching offenses by ``block_distance`` and ``day_gap``, up to the given limits.

    A cell is one block on one day. Pairs are counted by multiplying cell counts and are never materialized.
    """
    day = col("day")
    number = col("number")
    count = col("count")
    cells = (
        _select_street_incidents(incidents)
        .groupBy(
            *_MATCH_KEYS,
            "number",
            unix_date(truncate_to_day("occurred_at")).alias("day"),
        )
        .count()
    )

    def key_by_tile(df: DataFrame, *columns: Column) -> DataFrame:
        tile = struct(*_MATCH_KEYS, "block_tile", "day_tile")
        return df.select(
            xxhash64(tile).alias("tile_hash"), tile.alias("tile"), *columns
        )

    tiles_in_range = {
        "block_tile": explode(
            bucket_ids_between(number - max_blocks, number + max_blocks, _TILE_BLOCKS)
        ),
        "day_tile": explode(bucket_ids_between(day, day + max_days, _TILE_DAYS)),
    }
    own_tile = {
        "block_tile": floor_div(number, _TILE_BLOCKS),
        "day_tile": floor_div(day, _TILE_DAYS),
    }
    left = key_by_tile(cells.withColumns(tiles_in_range), number, day, count)
    right = key_by_tile(
        cells.withColumns(own_tile), struct(number, day, count).alias("other")
    )
    block_offset = col("other.number") - number
    day_gap = col("other.day") - day
    # Count each pair once: the left cell has the earlier day, with ties broken by the lower block number.
    is_ordered = (day_gap > 0) | ((day_gap == 0) & (block_offset >= 0))
    pair_count = when(
        (day_gap == 0) & (block_offset == 0), floor_div(count * (count - 1), 2)
    ).otherwise(count * col("other.count"))
    return (
        left.join(right.hint("merge"), ["tile_hash", "tile"])
        .filter(
            is_ordered & (day_gap <= max_days) & (F.abs(block_offset) <= max_blocks)
        )
        .groupBy(
            "tile.primary_type",
            F.abs(block_offset).alias("block_distance"),
            day_gap.alias("day_gap"),
        )
        .agg(F.sum(pair_count).alias("pair_count"))
        .filter(col("pair_count") > 0)
    )


def near_repeat_counts(
    spark: SparkSession, data_dir: str, max_blocks: int = 2, max_days: int = 14
) -> DataFrame:
    """Count pairs of same-type offenses by distance along the street and days apart, to show how repeats cluster."""
    return near_repeats(read_table(spark, data_dir, "incidents"), max_blocks, max_days)


def near_schools(
    offenses: DataFrame, incidents: DataFrame, max_blocks: int
) -> DataFrame:
    """Inner join ``offenses`` to the nearest school block within ``max_blocks``, breaking ties by lower number.

    A school block is one where any of ``incidents`` happened at a school.
    """
    school_blocks = (
        incidents.filter(is_at_school() & has_numbered_block()).groupBy("block").count()
    )
    school = struct(
        F.abs("step").alias("block_distance"),
        col("block").alias("school_block"),
        col("count").alias("school_incidents"),
    )
    nearest_schools = (
        school_blocks.withColumn(
            "step", explode(sequence(lit(-max_blocks), lit(max_blocks)))
        )
        .groupBy(
            street().alias("street"), (block_number() + col("step")).alias("number")
        )
        .agg(F.min(school).alias("school"))
    )
    street_offenses = offenses.filter(has_numbered_block()).select(
        "id", "block", street().alias("street"), block_number().alias("number")
    )
    return join_skewed(street_offenses, nearest_schools, ["street", "number"]).select(
        "id",
        "block",
        "school.school_block",
        "school.block_distance",
        "school.school_incidents",
    )


def narcotics_near_schools(
    spark: SparkSession, data_dir: str, max_blocks: int = 2
) -> DataFrame:
    """Find narcotics incidents within two blocks of a school on the same street."""
    incidents = read_table(spark, data_dir, "incidents")
    return near_schools(incidents.filter(is_narcotics()), incidents, max_blocks)


def _link_cells(incidents: DataFrame, max_hours: int) -> DataFrame:
    """Return a row per cell and lane, with the earlier cell it links to (``target``) and an ``is_linked`` flag.

    A cell is one block in one time slot of ``max_hours``, so its incidents are all connected. A lane is a pair of
    adjacent blocks, so each cell is in two. Links within a lane depend only on time, so a single lag is enough.
    """
    bucketed = _select_street_incidents(incidents).withColumn(
        "slot", floor_div(epoch_micros(col("occurred_at")), max_hours * MICROS_PER_HOUR)
    )
    cells = bucketed.groupBy(
        *prefix_keys_with_hash(*_MATCH_KEYS, "number", "slot")
    ).agg(
        F.min("id").alias("node"),
        F.count("*").alias("incidents"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )
    lane_window = Window.partitionBy(
        *prefix_keys_with_hash(*_MATCH_KEYS, "lane")
    ).orderBy("first_at", "number")

    def link_cutoff(frame_end: int) -> Column:
        latest = F.max("last_at").over(
            lane_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return latest + lit(timedelta(hours=max_hours))

    links_prev = col("first_at") <= link_cutoff(-1)
    links_next = lead("first_at").over(lane_window) <= link_cutoff(Window.currentRow)
    return (
        cells.select(*_MATCH_KEYS, "number", "node", "incidents", "first_at", "last_at")
        .withColumn("lane", explode(array("number", col("number") + 1)))
        .withColumns(
            {
                "target": when(links_prev, lag("node").over(lane_window)),
                "is_linked": links_prev | links_next,
            }
        )
        .drop("lane")
    )


def find_series(incidents: DataFrame, max_hours: int, fewest: int) -> DataFrame:
    """Find series of at least ``fewest`` matching offenses, each within one block and ``max_hours`` of another.

    Series are connected components of cells. A lane has at most two cells per slot, regardless of incident count.
    """
    cells = checkpoint(
        _link_cells(incidents, max_hours).filter(
            col("is_linked") | (col("incidents") >= fewest)
        )
    )
    edges = cells.dropna(subset=["target"]).withColumnRenamed("node", "source")
    return (
        cells.drop("target", "is_linked")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .groupBy(*_MATCH_KEYS, coalesce("component", "node"))
        .agg(
            F.min("node").alias("series_id"),
            F.sum("incidents").alias("incidents"),
            # Each link spans at most one block, so the block numbers in a series are contiguous.
            (F.max("number") - F.min("number") + 1).alias("blocks"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter(col("incidents") >= fewest)
        .select("series_id", *_MATCH_KEYS, "incidents", "blocks", "first_at", "last_at")
    )


def incident_series(
    spark: SparkSession, data_dir: str, max_hours: int = 72, fewest: int = 3
) -> DataFrame:
    """Find series of same-type offenses that move along a street from block to block over days."""
    return find_series(read_table(spark, data_dir, "incidents"), max_hours, fewest)
