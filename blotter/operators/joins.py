"""Joins against lookup tables that have one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from blotter.operators.skew import (
    hot_key_condition,
    get_hot_key_splits,
    get_shuffle_partitions,
)
from blotter.settings import BROADCAST_BYTES

_ROW_OVERHEAD_BYTES = 32
_STREAM_SALTS = 32
_MAX_SALTS = 1024


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast threshold."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table that is expected to be small, such as a code list.

    The lookup table's size is checked first. If it is small enough, it is broadcast and ``df`` is not shuffled.
    Otherwise hot keys are salted. For a stream, hot keys cannot be known in advance, so all keys are salted.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if df.isStreaming:
        return _salted_join(df, lookup_df, keys, how, lit(_STREAM_SALTS))
    return join_skewed(df, lookup_df, keys, how)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table that grows with the data, salting only the hot keys in ``df``.

    Detecting hot keys takes an extra scan of ``df``, so it should be materialized or cheap to recompute.
    """
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = min(get_hot_key_splits(df.sparkSession), _MAX_SALTS)
    return _salted_join(df, lookup_df, keys, how, when(is_hot, num_salts).otherwise(1))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on grouping keys with null-safe equality, so null keys match each other."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_right_{key}")) for key in keys]
    return left.join(right, join_conditions, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows from ``updates_df`` into ``target_df`` and add an ``outcome``: inserted, updated or kept.

    Both inputs have one row per key, so the join has no hot keys.
    """
    payload = struct(*(column for column in target_df.columns if column != key))
    old_df = target_df.select(key, payload.alias("_old"))
    new_df = updates_df.select(key, payload.alias("_new"))
    outcome = (
        when(isnull("_old"), "inserted")
        .when(isnull("_new"), "kept")
        .otherwise("updated")
    )
    merged_df = old_df.join(new_df, key, "full").withColumn(
        "_current", coalesce("_new", "_old")
    )
    return merged_df.select(key, "_current.*", outcome.alias("outcome"))


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    """Join by spreading each key's rows over ``num_salts`` buckets and replicating its lookup row to each bucket.

    The salt is a hash of the row and its partition id, which spreads out duplicate rows. It is deterministic, so a
    retried task assigns the same salts.
    """
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    )
    if df.isStreaming:
        # Queries with little state start with few shuffle partitions, which must not limit this join's parallelism.
        salted_df = salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, "_salt"
        )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
