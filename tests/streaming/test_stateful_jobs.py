from datetime import date

from blotter.sources.topic import read_capture_stream
from blotter.streaming.activity import BlockBursts, FeedSilences
from blotter.streaming.code_refresh import CountsByEdition
from blotter.streaming.deduplication import DeduplicatedCounts
from blotter.streaming.revisions import CorrectedDailyRates
from blotter.streaming.surges import SurgeAlerts, compute_surge_thresholds
from tests.support.compare import rows
from tests.support.records import (
    at,
    codes,
    write_message_file,
    make_df,
    make_incidents_df,
    make_message,
    make_payload,
)


def test_late_message_merges_two_sessions_into_a_burst(spark, feed):
    def make_message_for_day(day):
        return make_message(
            day, "2023-01-20", make_payload(Date=f"2023-01-{day} 12:00:00")
        )

    job = BlockBursts(spark)
    assert rows(feed(job, make_message_for_day(10), make_message_for_day(12))) == []
    bursts_df = feed(job, make_message_for_day(11))
    assert rows(bursts_df, "first_at", "last_at", "reports") == [
        (at("2023-01-10 12:00"), at("2023-01-12 12:00"), 3)
    ]


def test_feed_silence_stays_open_until_sender_resumes(spark, feed):
    job = FeedSilences(spark)
    messages = [
        make_message(1, "2023-01-01", None),
        make_message(2, "2023-01-02", None),
        make_message(3, "2023-01-03 01:59", None, None),
    ]
    assert rows(feed(job, *messages)) == [("001", at("2023-01-02"), None, 25)]
    assert rows(feed(job, make_message(4, "2023-01-04", None))) == [
        ("001", at("2023-01-02"), at("2023-01-04"), 48)
    ]


def test_duplicates_are_detected_until_allowed_lateness_expires(spark, feed):
    job = DeduplicatedCounts(spark)
    feed(
        job,
        make_message(1, "2021-01-01", make_payload()),
        make_message(2, "2024-01-09", make_payload(Ward="9", Arrest=True)),
    )
    feed(job, make_message(3, "2024-01-10", None))
    counts_df = feed(
        job,
        make_message(4, "2024-01-10 11:59", make_payload()),
        make_message(5, "2024-01-10 12:00", make_payload(Ward="8")),
    )
    assert rows(counts_df) == [(date(2023, 1, 10), "001", 2, 1)]
    assert all(spark.conf.get(key, None) is None for key in job.settings)


def test_revision_retracts_previous_version_from_aggregates(spark, feed):
    job = CorrectedDailyRates(codes(spark))
    original_message = make_message(1, "2023-01-11", make_payload())
    assert rows(feed(job, original_message), "district", "pct_index") == [
        ("001", 100.0)
    ]
    revised_rows = rows(
        feed(
            job,
            make_message(
                2, "2023-01-12", make_payload(District="002", IUCR="0220", Arrest=True)
            ),
        )
    )
    assert revised_rows == [(date(2023, 1, 10), "002", 1, 100.0, 0.0, 0.0, 0.0)]
    assert rows(feed(job, original_message)) == revised_rows


def test_surge_threshold_is_strictly_above_150_percent_of_weekly_baseline(spark):
    baseline_incidents = [{"occurred_at": f"2022-01-0{day}"} for day in (1, 2, 3, 7)]
    other_incidents = [
        {"occurred_at": "2022-01-02", "district": "quiet"},
        {"occurred_at": None, "district": "undated"},
    ]
    assert rows(
        compute_surge_thresholds(
            make_incidents_df(spark, *baseline_incidents, *other_incidents)
        )
    ) == [("001", 7), ("quiet", 3)]


def test_alert_fires_once_when_threshold_is_reached(spark, feed):
    def make_messages(*days):
        return (make_message(day, f"2023-01-{day}", make_payload()) for day in days)

    job = SurgeAlerts(make_df(spark, "district string, threshold bigint", [("001", 3)]))
    assert rows(feed(job, *make_messages(11))) == []
    alerts = rows(feed(job, *make_messages(14, 13, 12)), "alerted_at")
    assert (
        alerts
        == rows(feed(job, *make_messages(15, 16, 17)), "alerted_at")
        == [(at("2023-01-13"),)] * 7
    )


def test_running_stream_loads_new_edition_and_skips_invalid_one(spark, tmp_path):
    edition_rows = []
    job = CountsByEdition(
        spark, lambda: make_df(spark, "offense_code_editions", edition_rows)
    )
    with job.running(read_capture_stream(spark, str(tmp_path)), "100 milliseconds") as (
        query,
    ):
        for month, line in ((1, "0110,A,B,I"), (2, "0110,short"), (3, "0110,A,B,N")):
            edition_rows.append((month, date(2023, month, 1), line))
            write_message_file(
                tmp_path, [make_message(month, f"2023-0{month}-15", make_payload())]
            )
            query.processAllAvailable()
    assert rows(job.read()) == [
        (date(2023, 1, 1), "001", 2, 2, 0),
        (date(2023, 3, 1), "001", 1, 0, 0),
    ]
