from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import to_date

from blotter.plans.quality.times import rounding_by_hour
from blotter.plans.timeliness.delays import (
    compute_lateness_losses,
    compute_settling_times,
)
from blotter.plans.timeliness.nowcast import compute_nowcast
from blotter.plans.trends.blocks import compute_trend_scores
from blotter.plans.trends.districts import detect_daily_spikes
from tests.support.compare import rows
from tests.support.records import (
    at,
    make_df,
    make_incidents_df,
    make_message,
    make_payload,
)


def timestamp_for_day(day_offset):
    return at("2023-01-01 12:00") + timedelta(days=day_offset)


def make_delayed_messages_df(spark, days_and_delays):
    messages = (
        make_message(
            i,
            timestamp_for_day(event_day + delay),
            make_payload(Date=str(timestamp_for_day(event_day))),
        )
        for i, (event_day, delay) in enumerate(days_and_delays)
    )
    return make_df(spark, "incident_messages", messages)


def test_count_equal_to_threshold_is_not_a_spike(spark):
    baseline_offsets = [day for day in range(0, 28, 2) for _ in range(2)]
    incidents = [
        {"district": district, "occurred_at": timestamp_for_day(day)}
        for district, last_day_count in (("on the limit", 4), ("above", 5))
        for day in baseline_offsets + [28] * last_day_count
    ]
    spikes_df = detect_daily_spikes(
        make_incidents_df(spark, *incidents), baseline_days=28, deviations=3, fewest=3
    )
    assert rows(spikes_df) == [("above", date(2023, 1, 29), 5, 1.0, 1.0)]


def test_block_trends_are_relative_to_citywide_mean(spark):
    days_by_block = {
        "early": range(20),
        "even": range(100),
        "late": range(80, 100),
        "rare": [99],
    }
    incidents = (
        {"block": block, "occurred_at": timestamp_for_day(day)}
        for block in days_by_block
        for day in days_by_block[block]
    )
    trends_df = compute_trend_scores(
        make_incidents_df(spark, *incidents), fewest=10, least_score=3.0
    )
    city_mean_day = fmean(day for days in days_by_block.values() for day in days)
    assert rows(trends_df, "block", "shift_days", "trend") == [
        ("early", pytest.approx(9.5 - city_mean_day), "falling"),
        ("even", pytest.approx(49.5 - city_mean_day), "steady"),
        ("late", pytest.approx(89.5 - city_mean_day), "rising"),
    ]


def test_placeholder_midnight_timestamps_are_reported_as_excess(spark):
    times = ["00:00"] * 7 + ["00:10"] * 2 + ["15:00"] + ["15:20"] * 2
    hourly_df = rounding_by_hour(
        make_incidents_df(
            spark, *({"occurred_at": f"2023-01-10 {time}"} for time in times)
        )
    )
    assert rows(
        hourly_df.filter("hour_of_day = 0"), "incidents", "on_the_hour", "excess"
    ) == [(9, 7, 6.0)]


def test_shorter_allowed_lateness_drops_more_data(spark):
    messages_df = make_delayed_messages_df(spark, [(0, -2), (0, 0), (0, 3), (0, 10)])
    assert rows(compute_lateness_losses(messages_df, [0, 3, 10])) == [
        (0, "001", 4, 2, 1, 35.71),
        (3, "001", 4, 1, 1, 25.0),
        (10, "001", 4, 0, 0, 0.0),
    ]


def test_later_windows_have_shorter_settling_times(spark):
    settling_df = compute_settling_times(
        make_delayed_messages_df(spark, [(0, 0), (0, 2), (0, 400)]), percent=95
    )
    metrics = [
        row[1:]
        for row in rows(
            settling_df,
            "window_end",
            "on_time_crimes",
            "total_crimes",
            "days_to_settle",
        )
    ]
    assert metrics == [(1, 2, 2), (1, 2, 1), *[(2, 2, 0)] * 5]


def test_nowcast_corrects_for_late_arriving_messages(spark):
    delays = (0, 0, 1, 3, 6)
    messages_df = make_delayed_messages_df(
        spark, [(event_day, delay) for event_day in range(30) for delay in delays]
    )
    estimates_df = compute_nowcast(
        messages_df.filter(to_date("arrived_at") <= timestamp_for_day(29).date()),
        open_days=7,
        history_days=91,
    )
    assert rows(estimates_df, "incident_date", "reported", "nowcast") == [
        (timestamp_for_day(23 + offset).date(), reported, len(delays))
        for offset, reported in enumerate([5, 4, 4, 4, 3, 3, 2])
    ]
