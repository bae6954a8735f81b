"""Run a message job against a live Kafka topic."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.topic import (
    from_kafka_records,
    read_broker_records,
    build_kafka_options,
)
from blotter.streaming.job import MessageJob

# Takes Kafka source options and returns a stream with the schema of Spark's Kafka source.
RecordReader = Callable[[SparkSession, Mapping[str, str]], DataFrame]


def consume_topic(
    job: MessageJob,
    servers: str,
    topic: str,
    *,
    max_parallel_reads: int | None = None,
    messages_per_batch: int | None = None,
    interval: str | None = None,
    read_records: RecordReader = read_broker_records,
) -> DataFrame:
    """Run ``job`` on a topic from its earliest offset, with at most ``max_parallel_reads`` concurrent read tasks.

    With an ``interval``, run continuously. Otherwise, process the available messages and return the job's result.
    """
    records = read_records(
        job.spark, build_kafka_options(servers, topic, messages_per_batch)
    )
    job.run(from_kafka_records(records, max_parallel_reads), interval)
    return job.read()
