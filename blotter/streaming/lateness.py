"""Late data handling, watermarks and state eviction.

Lateness is based on arrival time: a message counts toward a window if it arrived before the window's
end plus the allowed lateness. This depends only on the message, so results are independent of batch
sizes, restarts and processing time.

The watermark also tracks arrival time. If it tracked event time, a single message dated far in the
future would close every window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blotter.functions.clock import from_instant, to_instant
from blotter.operators.windows import SlidingWindows, format_duration

ALLOWED_LATENESS = timedelta(days=365)

# Extra state retention, since one topic partition may lag behind another while a backlog is consumed.
PARTITION_LAG = timedelta(days=7)

EXPIRY_COLUMN = "expiry"
_WATERMARK_COLUMN = "arrival_clock"

# Spark's watermark starts at the Unix epoch and drops earlier rows, so timestamps are shifted forward by this offset.
_WATERMARK_OFFSET = timedelta(days=3000 * 365)


def assign_open_windows(
    incidents: DataFrame, windows: SlidingWindows, lateness: timedelta
) -> DataFrame:
    """Explode each decoded message into one row per event-time window that was still open when it arrived."""
    with_cutoff = incidents.withColumn(
        "_closed_until", col("arrived_at") - lit(lateness)
    )
    windowed = windows.assign(with_cutoff, "occurred_at")
    return windowed.filter(col("window_end") > col("_closed_until")).drop(
        "_closed_until"
    )


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a ``timestamp_ntz`` literal, which is null if there are no values."""
    return _collect_timestamp_literal(df, F.max(column))


def get_min_timestamp(df: DataFrame, column: str) -> Column:
    """Return the column's minimum as a ``timestamp_ntz`` literal, which is null if there are no values."""
    return _collect_timestamp_literal(df, F.min(column))


def _collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    return lit(df.agg(aggregate.cast("string")).first()[0]).cast("timestamp_ntz")


def should_retain_window(stream_time: Column, lateness: timedelta) -> Column:
    """Return whether a job managing its own state must retain a window once arrivals have reached ``stream_time``."""
    return stream_time.isNull() | (
        col("window_end") > stream_time - lit(lateness + PARTITION_LAG)
    )


def with_arrival_watermark(messages: DataFrame, delay: timedelta) -> DataFrame:
    """Add a watermark that trails the latest arrival time by ``delay``."""
    return messages.withColumn(
        _WATERMARK_COLUMN, _to_watermark_time(col("arrived_at"))
    ).withWatermark(_WATERMARK_COLUMN, format_duration(delay))


def with_expiry(df: DataFrame, expiry_time: Column) -> DataFrame:
    """Add ``EXPIRY_COLUMN``. State grouped by it is finalized once the watermark reaches ``expiry_time``.

    Spark compares the watermark with the column that carries the watermark metadata, so that metadata is copied over.
    """
    return df.select(
        "*",
        _to_watermark_time(expiry_time).alias(
            EXPIRY_COLUMN, metadata=df.schema[_WATERMARK_COLUMN].metadata
        ),
    ).drop(_WATERMARK_COLUMN)


def get_expiry_time() -> Column:
    """Return the original timestamp passed to ``with_expiry``."""
    return from_instant(col(EXPIRY_COLUMN)) - lit(_WATERMARK_OFFSET)


def _to_watermark_time(timestamp: Column) -> Column:
    return to_instant(timestamp + lit(_WATERMARK_OFFSET))
