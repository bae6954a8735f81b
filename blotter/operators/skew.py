"""Data skew detection: finding hot keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from blotter.settings import HOT_KEY_ROWS

# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 100
_MAX_HOT_KEYS = 2000
_MIN_HOT_KEY_SPLITS = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which operators use to scale their salts, chunks and buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_splits(spark: SparkSession) -> int:
    """Return the number of splits for hot-key rows. Splits are hash-partitioned, so many are needed to balance load."""
    return max(_MIN_HOT_KEY_SPLITS, 4 * get_shuffle_partitions(spark))


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none.

    Key sizes are estimated from a sample. The predicate only affects how work is distributed, never the
    results. At most two keys per shuffle partition are selected, so any other key holds less than half
    of an average partition.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(min(2 * get_shuffle_partitions(spark), _MAX_HOT_KEYS))
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None
