import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from blotter.sources.topic import from_kafka_records, build_kafka_options
from tests.support.compare import rows
from tests.support.records import at


@pytest.fixture
def records(spark):
    """Return synthetic rows in Spark's Kafka source format, with two offsets in each of six partitions."""
    return spark.range(0, 12, numPartitions=6).select(
        lit(b"007").alias("key"),
        lit("é".encode()).alias("value"),
        (col("id") / 2).cast("int").alias("partition"),
        (col("id") % 2).alias("offset"),
        expr("TIMESTAMP '2023-03-12 02:30:00Z'").alias("timestamp"),
        lit(0).alias("timestampType"),
    )


def test_topic_is_read_from_earliest_offset():
    assert build_kafka_options("broker:9092", "crimes", messages_per_batch=500) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "crimes",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_are_converted_to_messages_with_unique_ids(records):
    messages_df = from_kafka_records(records)
    assert len(set(rows(messages_df, "message_id"))) == 12
    assert set(rows(messages_df, "arrived_at", "message_key", "payload")) == {
        (at("2023-03-12 02:30"), "007", "é")
    }


@pytest.mark.parametrize(("bound", "tasks"), [(None, 6), (2, 2), (1024, 6)])
def test_read_parallelism_respects_limit(records, bound, tasks):
    partition_ids = rows(from_kafka_records(records, bound), spark_partition_id())
    assert (len(partition_ids), len(set(partition_ids))) == (12, tasks)


def test_parallelism_limit_must_be_positive(records):
    with pytest.raises(ValueError, match="at least 1"):
        from_kafka_records(records, 0)
