import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from blotter.operators.runs import merge_runs, build_partial_runs
from blotter.operators.skew import get_shuffle_partitions
from blotter.operators.windows import SEVEN_DAYS_DAILY, SlidingWindows
from blotter.settings import WINDOW_TASK_ROWS
from tests.support.compare import rows
from tests.support.records import at, make_df

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events_df = make_df(spark, "time timestamp_ntz", [(at("2023-03-14"),), (None,)])
    starts = [at("2023-03-08") + day * DAY for day in range(7)]
    windowed_df = SEVEN_DAYS_DAILY.assign(events_df, "time")
    assert rows(windowed_df, "window_start", "window_end") == [
        (start, start + 7 * DAY) for start in starts
    ]


@pytest.mark.parametrize(("size", "slide"), [(168, 24), (10, 4), (5, 5)])
def test_slice_aggregation_matches_full_window_counts(spark, size, slide):
    epoch = at("1970-01-01")
    hours = random.Random(3).choices(range(-300, 300), k=200)
    events_df = make_df(
        spark, "time timestamp_ntz", [(epoch + hour * HOUR,) for hour in hours]
    )
    windows = SlidingWindows(size * HOUR, slide * HOUR)

    counts_df = windows.aggregate(
        events_df,
        "time",
        [],
        [count("*").alias("events")],
        [F.sum("events").alias("events")],
    )

    starts = (
        start
        for hour in hours
        for start in range(hour - size + 1, hour + 1)
        if start % slide == 0
    )
    assert dict(rows(counts_df, "window_start", "events")) == Counter(
        epoch + start * HOUR for start in starts
    )


@pytest.mark.parametrize("key_count", [300, 3000])
def test_partition_size_stays_bounded_as_key_count_grows(spark, set_limit, key_count):
    set_limit(WINDOW_TASK_ROWS, 1000)
    keys = [None, *range(1, key_count)]
    events_df = make_df(
        spark,
        "key int, time timestamp_ntz",
        [(key, at("2023-03-14")) for key in keys] * 2,
    )
    partial_aggs = [count("*").alias("events")]
    merge_aggs = [F.sum("events").alias("events")]

    counts_df = SEVEN_DAYS_DAILY.aggregate(
        events_df, "time", ["key"], partial_aggs, merge_aggs
    )

    actual = counts_df.withColumn("task", spark_partition_id()).collect()
    expected = Counter(
        (key, at("2023-03-08") + day * DAY, 2) for key in keys for day in range(7)
    )
    assert (
        Counter((row.key, row.window_start, row.events) for row in actual) == expected
    )
    assert max(Counter(row.task for row in actual).values()) < 1500


def test_slice_aggregation_scales_beyond_session_shuffle_partitions(spark, set_limit):
    set_limit(WINDOW_TASK_ROWS, 200)
    original_partitions = get_shuffle_partitions(spark)
    events_df = make_df(
        spark,
        "key int, time timestamp_ntz",
        [(key, at("2023-03-14")) for key in range(4000)] * 2,
    )
    partial_aggs = [count("*").alias("events"), spark_partition_id().alias("task")]
    merge_aggs = [F.max("events").alias("events"), F.max("task").alias("task")]

    actual = (
        SlidingWindows(DAY, DAY)
        .aggregate(events_df, "time", ["key"], partial_aggs, merge_aggs)
        .collect()
    )

    assert sorted((row.key, row.events) for row in actual) == [
        (key, 2) for key in range(4000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 300
    assert get_shuffle_partitions(spark) == original_partitions


@pytest.mark.parametrize(
    ("size", "slide"),
    [(DAY, 2 * DAY), (DAY, timedelta(0)), (DAY, timedelta(seconds=1.5))],
)
def test_rejects_invalid_slide_duration(size, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(size, slide)


def test_merging_per_batch_runs_matches_full_input(spark):
    def build_runs(*hours):
        events_df = make_df(
            spark,
            "key int, time timestamp_ntz",
            [(1, at("2023-03-11") + hour * HOUR) for hour in hours],
        )
        return merge_runs(
            build_partial_runs(events_df, ["key"], "time", DAY, events=count("*")),
            ["key"],
            DAY,
        )

    merged_df = merge_runs(
        build_runs(0, 24, 72, 97).union(build_runs(5, 48, 97)), ["key"], DAY
    )
    assert rows(merged_df, "first_at", "last_at", "events") == [
        (at("2023-03-11"), at("2023-03-14"), 5),
        (at("2023-03-15 01:00"), at("2023-03-15 01:00"), 2),
    ]
