"""Tests for the live-topic job, using a file source in place of the Kafka broker."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from blotter.functions.clock import to_instant
from blotter.sources.topic import read_capture_stream
from blotter.streaming.district_report import ClosedWindows, DistrictReport
from blotter.streaming.live_topic import consume_topic
from tests.support.compare import rows
from tests.support.records import codes, write_message_file, make_message, make_payload


@pytest.fixture
def options_seen():
    return {}


@pytest.fixture
def produce(tmp_path, options_seen):
    """Return a helper that publishes messages with producer timestamps to a fake topic and runs a job to consume them."""

    def read_records(spark, options):
        options_seen.update(options)
        return read_capture_stream(spark, str(tmp_path)).select(
            col("message_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
            col("topic_partition").alias("partition"),
            col("partition_offset").alias("offset"),
            to_instant(col("arrived_at")).alias("timestamp"),
            lit(0).alias("timestampType"),
        )

    def produce_and_consume(job, *messages, **kwargs):
        write_message_file(tmp_path, messages)
        return consume_topic(
            job, "broker:9092", "crimes", read_records=read_records, **kwargs
        )

    return produce_and_consume


def test_subscribes_to_topic_from_earliest_offsets(spark, produce, options_seen):
    messages = [make_message(i, "2023-01-11", make_payload()) for i in range(3)]
    totals_df = produce(
        DistrictReport(codes(spark)),
        *messages,
        max_parallel_reads=1,
        messages_per_batch=500
    )
    assert rows(totals_df, "total_crimes") == [(3,)] * 7
    assert options_seen == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "crimes",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_report_quarantines_far_future_timestamp_and_counts_lagging_partition(
    spark, produce
):
    report = DistrictReport(codes(spark))
    produce(
        report,
        make_message(1, "2999-01-01", make_payload()),
        make_message(2, "2025-06-01", make_payload()),
    )
    totals_df = produce(
        report, make_message(0, "2023-01-11", make_payload()) | {"topic_partition": 1}
    )
    assert rows(totals_df, "total_crimes") == [(1,)] * 7
    assert rows(report.read_quarantine(), "partition_offset", "reason") == [
        (1, "bad_timestamp")
    ]


def test_closed_windows_wait_for_lagging_partition_and_ignore_far_future_timestamp(
    spark, produce
):
    job = ClosedWindows(codes(spark), lag=timedelta(days=30))
    leading_messages = [
        make_message(1, "2023-01-11", make_payload()),
        make_message(2, "2024-01-20", None),
        make_message(3, "2999-01-01", None),
    ]
    assert rows(produce(job, *leading_messages)) == []
    lagging_message = make_message(0, "2024-01-10", make_payload()) | {
        "topic_partition": 1
    }
    assert (
        rows(
            produce(job, lagging_message, make_message(4, "2024-03-01", None)),
            "total_crimes",
        )
        == [(2,)] * 7
    )
