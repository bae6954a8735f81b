"""Small query optimizations that reduce compute cost without changing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, xxhash64


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` once per row regardless of how the column is used.

    Predicate pushdown inlines a projected expression into the filter, which would parse a line once per
    condition. The optimizer never inlines the output of a generator such as ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def prefix_keys_with_hash(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of the grouping keys to speed up sort-based grouping.

    Spark sorts fastest when rows differ in the first eight bytes of the first key. Strings like street names rarely do.
    """
    return [xxhash64(*keys), *keys]
