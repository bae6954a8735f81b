"""Range filters for data skipping when looking up a few keys in a sorted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode, left, length, lit

# A soft limit: it is checked against an approximate distinct count, which can be off by a few percent.
_MAX_RANGES = 100
# Keys are grouped by prefix after trimming this many trailing characters. The last option puts all in one group.
_SUFFIX_TRIM_LENGTHS = [0, 2, 3, 4, 6, 2**30]


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that covers every string ``key`` in ``df`` with a bounded number of tight ranges.

    On a table sorted by the key, Parquet skips the row groups and pages outside these ranges.
    """
    prefix = left(key, length(key) - col("dropped"))
    candidates = df.select(
        key, explode(lit(_SUFFIX_TRIM_LENGTHS)).alias("dropped")
    ).dropna()
    prefix_counts = candidates.groupBy("dropped").agg(
        approx_count_distinct(prefix).alias("stems")
    )
    trim_length = (
        prefix_counts.filter(col("stems") <= _MAX_RANGES)
        .agg(F.min("dropped"))
        .first()[0]
    )
    groups = candidates.filter(col("dropped") == trim_length).groupBy(prefix)
    return _in_any_range(
        col(key),
        groups.agg(F.min(key).alias("low"), F.max(key).alias("high")).collect(),
    )


def _in_any_range(value: Column, ranges: Sequence[Row]) -> Column:
    if len(ranges) <= 1:
        return value.between(ranges[0].low, ranges[0].high) if ranges else lit(False)
    return _in_any_range(value, ranges[::2]) | _in_any_range(value, ranges[1::2])
