from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from blotter.operators.windows import SlidingWindows
from blotter.sources.topic import read_capture_stream
from blotter.streaming.decoding import LateMessages
from blotter.streaming.district_report import (
    ClosedWindows,
    DistrictReport,
    PublishedReport,
)
from blotter.streaming.panes import ReportPanes
from tests.support.compare import rows, read_text_lines
from tests.support.records import (
    at,
    codes,
    write_message_file,
    make_message,
    make_payload,
)

DAILY_WINDOWS = SlidingWindows(timedelta(days=1), timedelta(days=1))


def test_late_message_re_emits_full_totals_for_open_windows(spark, tmp_path, feed):
    report = DistrictReport(codes(spark), str(tmp_path / "report"))
    feed(
        report,
        make_message(1, "2023-01-10 13:00", make_payload()),
        make_message(2, "2023-01-10 13:00", make_payload(District="002")),
    )
    totals_df = feed(
        report, make_message(3, "2024-01-12", make_payload(Arrest=True, IUCR="9999"))
    )

    windows = rows(totals_df.filter("district = '001'"), "window_end", "total_crimes")
    assert [total for _, total in windows] == [1, 1, *[2] * 5]
    assert len(read_text_lines(tmp_path / "report/lines/batch=0")) == 14
    assert len(read_text_lines(tmp_path / "report/lines/batch=1")) == 5
    assert read_text_lines(
        tmp_path / "report/lines/batch=1/window=20230110T000000"
    ) == [
        "[2023-01-10T00:00:00.000Z : 2023-01-17T00:00:00.000Z] 001 : totalCrimes=2, percentageArrests=50.0, "
        "percentageDomestic=0.0, percentageFBI=50.0, percentageNarcotics=0.0"
    ]


def test_late_message_audit_counts_dropped_windows(spark, feed):
    arrival_times = [
        "2024-01-10 23:59:59.999999",
        "2024-01-11",
        "2024-01-12",
        "2030-01-01",
    ]
    late_df = feed(
        LateMessages(spark),
        *(
            make_message(i, arrived_at, make_payload())
            for i, arrived_at in enumerate(arrival_times)
        )
    )
    assert rows(late_df, "message_id", "dropped_windows") == [(1, 1), (2, 2), (3, 7)]


def test_far_future_event_time_does_not_close_windows(spark, feed):
    report = DistrictReport(codes(spark), windows=DAILY_WINDOWS)
    feed(
        report,
        make_message(1, "2023-01-10 13:00", make_payload(Date="2099-01-01 00:00:00")),
    )
    feed(report, make_message(2, "2023-01-10 14:00", make_payload()))
    totals_df = feed(report, make_message(3, "2023-01-10 15:00", make_payload()))
    assert rows(totals_df, "window_start", "total_crimes") == [
        (at("2023-01-10"), 2),
        (at("2099-01-01"), 1),
    ]


@pytest.mark.parametrize("job_type", [DistrictReport, ClosedWindows])
def test_counts_pre_epoch_messages(spark, feed, job_type):
    job = job_type(codes(spark), windows=DAILY_WINDOWS)
    feed(job, make_message(1, "1969-06-02", make_payload(Date="1969-06-01 12:00:00")))
    totals_df = feed(
        job,
        make_message(2, "1969-06-03", make_payload(Date="1969-06-01 13:00:00")),
        make_message(3, "1971-01-01", None),
    )
    assert rows(totals_df, "window_start", "total_crimes") == [(at("1969-06-01"), 2)]


def test_published_report_overwrites_only_changed_windows(spark, tmp_path, feed):
    def get_files_by_window():
        return {
            path.parent.name: path.name
            for path in (tmp_path / "out").rglob("part-*.txt")
        }

    job = PublishedReport(codes(spark), str(tmp_path / "out"), DAILY_WINDOWS)
    payloads = [
        make_payload(),
        make_payload(District="a\r\nb"),
        make_payload(District=None, Date="2023-01-09 00:00:00"),
    ]
    future_message = make_message(3, "2999-01-01", None)
    feed(
        job,
        future_message,
        *(make_message(i, "2023-01-11", payload) for i, payload in enumerate(payloads))
    )
    files_before = get_files_by_window()
    feed(job, make_message(4, "2023-01-12", make_payload()))

    assert [
        files_before[window] == name
        for window, name in sorted(get_files_by_window().items())
    ] == [True, False]
    assert [
        line.split("] ")[1].split(",")[0]
        for line in read_text_lines(tmp_path / "out/report")
    ] == [
        "null : totalCrimes=1",
        "001 : totalCrimes=2",
        "a  b : totalCrimes=1",
    ]
    assert len(list((tmp_path / "out").rglob("part-*.txt"))) == 2


def test_running_report_quarantines_invalid_messages_and_continues(spark, tmp_path):
    report = DistrictReport(codes(spark), windows=DAILY_WINDOWS)
    with report.running(
        read_capture_stream(spark, str(tmp_path)), "100 milliseconds"
    ) as queries:
        # The second payload is intentionally truncated.
        for i, payload in enumerate([make_payload(), '{"ID', make_payload()]):
            write_message_file(tmp_path, [make_message(i, "2023-01-11", payload)])
            for query in queries:
                query.processAllAvailable()
    assert not spark.streams.active
    assert rows(report.read(), "total_crimes") == [(2,)]
    assert rows(report.read_quarantine()) == [(1, 0, 1, "not_json_object", '{"ID')]


def test_strict_report_stops_all_queries_on_invalid_message(spark, tmp_path):
    write_message_file(tmp_path, [make_message(1, "2023-01-11", None)])
    with pytest.raises(
        StreamingQueryException, match="message 1 is invalid: no_payload"
    ):
        DistrictReport(codes(spark), strict=True).run(
            read_capture_stream(spark, str(tmp_path)), "100 milliseconds"
        )
    assert not spark.streams.active


def test_window_is_published_when_any_arrival_reaches_its_closing_time(spark, feed):
    job = ClosedWindows(codes(spark))
    just_before_close = make_message(2, "2024-01-10 23:59:59.999999", make_payload())
    assert (
        rows(
            feed(job, make_message(1, "2023-01-11", make_payload()), just_before_close)
        )
        == []
    )
    closed_df = feed(job, make_message(3, "2024-01-11", None))
    assert rows(closed_df, "window_end", "closed_at", "total_crimes") == [
        (at("2023-01-11"), at("2024-01-11"), 2)
    ]


def test_emits_one_pane_at_window_end_and_one_per_late_message(spark, feed):
    job = ReportPanes(codes(spark), windows=DAILY_WINDOWS)
    assert (
        rows(
            feed(
                job,
                make_message(1, "2023-01-10 13:00", make_payload()),
                make_message(2, "2023-01-10 14:00", make_payload()),
            )
        )
        == []
    )
    assert rows(feed(job, make_message(3, "2023-01-11", None)), "timing") == [
        ("ON_TIME",)
    ]
    late_message = make_message(4, "2023-01-11", make_payload(Arrest=True))
    panes_df = feed(
        job, late_message, late_message, make_message(5, "2024-01-11", make_payload())
    )
    assert rows(panes_df, "pane_index", "timing", "total_crimes", "pct_arrests") == [
        (0, "ON_TIME", 2, 0.0),
        (1, "LATE", 3, 33.33),
        (2, "LATE", 4, 50.0),
    ]
