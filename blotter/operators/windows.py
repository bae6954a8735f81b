"""Sliding event-time windows with the same semantics for batch and streaming."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    window,
    xxhash64,
)

from blotter.functions.clock import (
    MICROS_PER_SECOND,
    epoch,
    epoch_micros,
    floor_div,
    bucket_ids_between,
)
from blotter.operators.skew import get_shuffle_partitions
from blotter.session import session_settings
from blotter.settings import WINDOW_TASK_ROWS
from blotter.workspace import materialize

_SECOND = timedelta(seconds=1)
_WINDOWS_PER_TILE = 64


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // _SECOND} seconds"


@dataclass(frozen=True)
class SlidingWindows:
    """Windows ``[window_start, window_end)`` that start at every multiple of ``slide`` from 1970-01-01.

    These are tumbling windows when ``slide`` equals ``size``.
    """

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if (
            not _SECOND <= self.slide <= self.size
            or self.size % _SECOND
            or self.slide % _SECOND
        ):
            raise ValueError(
                "size and slide must be whole seconds, with 0 < slide <= size"
            )

    def assign(self, df: DataFrame, time_col: str) -> DataFrame:
        """Emit each row once per window that contains its timestamp. Rows with a null timestamp are dropped."""
        windowed = df.withColumn(
            "_window",
            window(time_col, format_duration(self.size), format_duration(self.slide)),
        )
        bounds = {
            "window_start": col("_window.start"),
            "window_end": col("_window.end"),
        }
        return windowed.withColumns(bounds).drop("_window")

    def aggregate(
        self,
        df: DataFrame,
        time_col: str,
        keys: Sequence[str],
        partial_aggs: Sequence[Column],
        merge_aggs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate a batch DataFrame by window and key, without duplicating input rows for each window.

        ``partial_aggs`` pre-aggregate each time slice shared by overlapping windows, and ``merge_aggs`` combine
        slices into windows (Li et al., "No pane, no gain", 2005). A slice is shuffled once per tile (a block of
        consecutive windows) and only then exploded into its windows, which also spreads a hot key across tasks.

        ``df`` is read once more to estimate the number of slices, so it should be cheap to compute or materialized.
        """
        size, slide = (
            duration // _SECOND * MICROS_PER_SECOND
            for duration in (self.size, self.slide)
        )
        slice_start = window(
            time_col, format_duration(timedelta(microseconds=math.gcd(size, slide)))
        )["start"]
        slice_ids = df.select(xxhash64(slice_start, *keys).alias("id"))
        slice_count = slice_ids.agg(approx_count_distinct("id")).first()[0]
        slices = _materialize_slices(
            df.groupBy(slice_start.alias("_slice"), *keys).agg(*partial_aggs),
            slice_count,
        )

        # The window with ID n starts n slides after the epoch.
        first_id = floor_div(col("_slice") - size, slide) + 1
        last_id = floor_div(col("_slice"), slide)
        tile_start = col("_tile") * _WINDOWS_PER_TILE
        window_ids = sequence(
            greatest(first_id, tile_start),
            least(last_id, tile_start + _WINDOWS_PER_TILE - 1),
        )
        tile_ids = bucket_ids_between(first_id, last_id, _WINDOWS_PER_TILE)
        tiled = slices.withColumn("_slice", epoch_micros(col("_slice"))).withColumn(
            "_tile", explode(tile_ids)
        )
        merged = (
            _repartition_tiles(
                tiled, keys, slice_count * math.ceil(self.size / self.slide)
            )
            .withColumn("_number", explode(window_ids))
            .groupBy(*keys, "_tile", "_number")
            .agg(*merge_aggs)
        )
        start = epoch() + col("_number") * lit(self.slide)
        bounds = [
            start.alias("window_start"),
            (start + lit(self.size)).alias("window_end"),
        ]
        return merged.select(*bounds, "*").drop("_tile", "_number")


def _materialize_slices(slices: DataFrame, slice_count: int) -> DataFrame:
    """Materialize ``slices`` with more shuffle partitions if the session has too few for ``slice_count``.

    Repartitioning the input instead would shuffle unaggregated rows and send all rows of a hot slice to one task.
    """
    spark = slices.sparkSession
    num_tasks = math.ceil(slice_count / WINDOW_TASK_ROWS.get(spark))
    if num_tasks <= get_shuffle_partitions(spark):
        return slices
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        return materialize(slices, "slices")


def _repartition_tiles(
    tiled: DataFrame, keys: Sequence[str], exploded_row_count: int
) -> DataFrame:
    """Repartition slices into enough tasks for the ``exploded_row_count`` rows that they will produce.

    Spark would size partitions by the slices' compressed size, a small fraction of the memory their windows need,
    and would never use more than the session's shuffle partitions.
    """
    spark = tiled.sparkSession
    num_tasks = math.ceil(exploded_row_count / WINDOW_TASK_ROWS.get(spark))
    if num_tasks <= 1:
        return tiled.repartition(*keys, "_tile")
    return tiled.repartition(
        max(num_tasks, get_shuffle_partitions(spark)), *keys, "_tile"
    )


SEVEN_DAYS_DAILY = SlidingWindows(size=timedelta(days=7), slide=timedelta(days=1))
