import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    repeat,
    sha2,
    spark_partition_id,
    when,
)

from blotter.operators.joins import (
    can_broadcast,
    join_null_safe,
    join_skewed,
    join_lookup,
)
from blotter.operators.skew import hot_key_condition
from blotter.session import session_settings
from blotter.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support.compare import rows
from tests.support.records import make_df


@pytest.fixture
def table(spark):
    return make_df(
        spark,
        "key string, label string",
        [("hot", "H"), ("cold", "C"), ("unused", "U"), (None, "null")],
    )


def test_broadcast_depends_on_measured_size(table, set_limit):
    set_limit(BROADCAST_BYTES, 1000)
    assert can_broadcast(table)
    assert not can_broadcast(table.withColumn("label", repeat("label", 1000)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, table, set_limit, how):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(HOT_KEY_ROWS, 10)
    keys = ["hot"] * 50 + [None] * 20 + ["cold", "missing"]
    facts_df = make_df(
        spark, "key string, value int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    assert rows(join_lookup(facts_df, table, ["key"], how)) == rows(
        facts_df.join(table, "key", how)
    )


def test_hot_key_condition_matches_only_large_groups(spark):
    facts_df = spark.range(150_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key")
    )
    assert rows(facts_df.filter(hot_key_condition(facts_df, ["key"])).distinct()) == [
        (-1,)
    ]
    assert hot_key_condition(facts_df.filter("key >= 0"), ["key"]) is None


def test_skewed_join_spreads_hot_key_across_partitions(spark):
    facts_df = spark.range(600_000).select(
        least("id", lit(9)).alias("key"), sha2(F.hex("id"), 256).alias("text")
    )
    joined_df = join_skewed(
        facts_df, spark.range(10).toDF("key").hint("merge"), ["key"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("text").alias("size")
    )
    sizes = [size for (size,) in rows(partition_sizes_df, "size")]
    assert sum(sizes) == 600_000
    assert max(sizes) < 200_000


def test_salted_stream_lookup_keeps_parallelism_with_single_state_partition(
    spark, table, set_limit, tmp_path
):
    set_limit(BROADCAST_BYTES, 0)
    spark.range(1000).withColumn("key", lit("hot")).write.parquet(f"{tmp_path}/facts")
    facts_df = spark.readStream.schema("id bigint, key string").parquet(
        f"{tmp_path}/facts"
    )
    joined_df = join_lookup(facts_df, table.hint("merge"), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        writer.start(f"{tmp_path}/joined").awaitTermination()
    output_df = spark.read.parquet(f"{tmp_path}/joined")
    assert rows(output_df, "id", "label") == [(i, "H") for i in range(1000)]
    assert output_df.select("task").distinct().count() > 4


def test_null_safe_join_matches_null_keys(spark, table):
    keys_df = make_df(spark, "key string", [(None,), ("hot",), ("",)])
    assert rows(join_null_safe(keys_df, table, ["key"], "left")) == [
        (None, "null"),
        ("", None),
        ("hot", "H"),
    ]
