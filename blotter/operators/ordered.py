"""Running totals and lag/lead values within groups that may be too large for one task.

A window function sorts a whole group in one task. Here a group is split into consecutive *chunks*. The window
runs within each chunk, and a one-row summary per chunk carries totals and lag/lead values across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.operators.skew import hot_key_condition, get_hot_key_splits
from blotter.workspace import checkpoint

_CHUNK_COLUMN = "_piece"


def split_groups_by(df: DataFrame, chunk_id: Column) -> DataFrame:
    """Split all groups by ``chunk_id``, which must be non-null and non-decreasing in sort order (e.g. a minute bucket).

    Use this for a few large groups of distinct values, where ``chunk_id`` bounds the size of each chunk.
    """
    return df.withColumn(_CHUNK_COLUMN, zeroifnull(chunk_id))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split hot-key groups into evenly sized chunks and leave the other groups unsplit.

    Use this for many groups of unknown size. Rows that tie on ``order_by`` may land in different chunks, so they
    must be exact duplicates. ``df`` is read up to three times, so it should be cheap to compute or materialized.
    """
    unsplit = df.withColumn(_CHUNK_COLUMN, lit(None).cast("int"))
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return unsplit
    # The row IDs and the sampled range bounds are both nondeterministic, so checkpoint each before using it.
    numbered = checkpoint(
        df.filter(is_hot).withColumn("_number", monotonically_increasing_id())
    )
    partitioned = numbered.repartitionByRange(
        get_hot_key_splits(df.sparkSession), *keys, *order_by, "_number"
    )
    chunked = checkpoint(
        partitioned.withColumn(_CHUNK_COLUMN, spark_partition_id()).drop("_number")
    )
    return unsplit.filter(~is_hot).unionByName(chunked)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    last_known: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group window columns to ``df``, which must come from ``split_groups_by`` or ``split_hot_groups``.

    Each mapping pairs an output column name with an expression: ``totals`` gives its running sum including the
    current row, ``previous`` its lag and ``following`` its lead (null at group boundaries), and ``last_known``
    its last non-null value before the current row. The result keeps its chunk column, so it can be filtered
    and scanned again.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    # Wrap values in a struct to distinguish an adjacent row with a null value from no adjacent row.
    lags = {
        name: struct(value.alias("value")) for name, value in previous.items()
    } | dict(last_known or {})
    leads = {name: struct(value.alias("value")) for name, value in following.items()}

    # The join and the window share one shuffle on these keys. The hash sorts fast, and struct equality is null-safe.
    chunk_key = {
        "_piece_hash": xxhash64(*keys, _CHUNK_COLUMN),
        "_piece_key": struct(*keys, _CHUNK_COLUMN),
    }
    carryover_df = _compute_chunk_carryover(
        df, keys, order_by, totals, lags, leads
    ).withColumns(chunk_key)
    joined = df.withColumns(chunk_key).join(
        carryover_df.select(*chunk_key, "_carried"), list(chunk_key), "left"
    )

    # Partitioning by the chunk column too lets a later scan's summaries skip the unsplit groups.
    window = Window.partitionBy(*chunk_key, _CHUNK_COLUMN).orderBy(*order_by)
    carryover = col("_carried")
    results = {}
    for name, value in totals.items():
        results[name] = zeroifnull(
            F.sum(value).over(_frame_up_to(window, 0))
        ) + zeroifnull(carryover[name])
    for name, value in lags.items():
        results[name] = coalesce(
            last(value, ignorenulls=True).over(_frame_up_to(window, -1)),
            carryover[name],
        )
    for name, value in leads.items():
        results[name] = coalesce(lead(value).over(window), carryover[name])
    for name in (*previous, *following):
        results[name] = results[name]["value"]
    return joined.withColumns(results).drop(*chunk_key, "_carried")


def _compute_chunk_carryover(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    lags: Mapping[str, Column],
    leads: Mapping[str, Column],
) -> DataFrame:
    """Return a ``_carried`` struct per chunk: sums and last values of earlier chunks, and first values of the next."""
    sort_key = struct(*order_by)
    summaries = (
        df.filter(col(_CHUNK_COLUMN).isNotNull())
        .groupBy(*keys, _CHUNK_COLUMN)
        .agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in lags.items()
            ),
            *(min_by(value, sort_key).alias(name) for name, value in leads.items()),
        )
    )
    window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    carryover = struct(
        *(F.sum(name).over(_frame_up_to(window, -1)).alias(name) for name in totals),
        *(
            last(name, ignorenulls=True).over(_frame_up_to(window, -1)).alias(name)
            for name in lags
        ),
        *(lead(name).over(window).alias(name) for name in leads),
    )
    return summaries.select(*keys, _CHUNK_COLUMN, carryover.alias("_carried"))


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, chunk_id: Column
) -> DataFrame:
    """Compute the range of 1-based positions that each distinct value occupies in its sorted group.

    Returns the keys, the value, ``first_position`` and ``last_position``. This gives exact medians and
    n-th values without holding a group in memory. ``chunk_id`` buckets the value; see ``split_groups_by``.
    """
    value_counts = split_groups_by(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies")), chunk_id
    )
    cumulative = scan_groups(
        value_counts, keys, [value_col], totals={"last_position": col("_copies")}
    )
    first_position = col("last_position") - col("_copies") + 1
    return cumulative.select(
        *keys, value_col, first_position.alias("first_position"), "last_position"
    )


def contains_position(position: Column) -> Column:
    """Check whether the position range of a ``compute_value_positions`` row contains ``position``."""
    return position.between(col("first_position"), col("last_position"))
