"""Latest-row and top-N selection per group. Both operators reduce each group map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when


def latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return the full latest row per key by ``order_by``. ``aggregates`` are computed over all of the key's rows."""
    value_cols = [
        column for column in df.columns if column != key and column not in aggregates
    ]
    return (
        df.groupBy(key)
        .agg(
            max_by(struct(*value_cols), struct(*order_by)).alias("_latest"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select(key, "_latest.*", *aggregates)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark also applies this filter before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls. Ties resolve to the smallest value."""
    return F.min(
        when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col)))
    )[value_col]
