"""Tests that streaming jobs match their SQL definitions across restarts, crashes and batch sizes."""

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.catalog import JOB_REGISTRY
from blotter.settings import REPLAY_BATCH_BYTES
from blotter.sinks import folders
from blotter.sources.codes import load_codes
from blotter.sources.replay import OrderedReplay
from blotter.sources.tables import read_table
from blotter.sources.text import read_line_stream
from blotter.streaming.activity import BlockBursts, FeedSilences
from blotter.streaming.code_refresh import CountsByEdition
from blotter.streaming.decoding import DeadLetters, DecodedIncidents, LateMessages
from blotter.streaming.deduplication import DeduplicatedCounts
from blotter.streaming.district_report import (
    ClosedWindows,
    DistrictReport,
    PublishedReport,
)
from blotter.streaming.export_counts import ExportCounts
from blotter.streaming.panes import ReportPanes
from blotter.streaming.revisions import CorrectedDailyRates, CurrentIncidents
from blotter.streaming.surges import SurgeAlerts, compute_surge_thresholds
from tests.support.compare import assert_matches_sql, rows
from tests.support.records import at, write_message_file, make_line, make_message

MESSAGE_JOBS = [
    name
    for name in JOB_REGISTRY
    if name.startswith("stream_") and name != "stream_export_folder_counts"
]
ORDERED_JOBS = [
    "stream_block_bursts",
    "stream_closed_windows",
    "stream_deduplicated_counts",
    "stream_district_report",
    "stream_report_panes",
    "stream_surge_alerts",
]


@pytest.fixture
def new_job(spark, odd_dir, tmp_path):
    """Return a factory that creates a new job on the same output directory, simulating a process restart."""
    load_table = partial(read_table, spark, odd_dir)
    output_dir = str(tmp_path / "output")
    job_factories = {
        "stream_block_bursts": lambda: BlockBursts(spark, output_dir),
        "stream_closed_windows": lambda: ClosedWindows(
            load_codes(load_table("offense_code_lines")), output_dir
        ),
        "stream_code_refresh": lambda: CountsByEdition(
            spark, partial(load_table, "offense_code_editions"), output_dir
        ),
        "stream_corrected_daily_rates": lambda: CorrectedDailyRates(
            load_table("offense_codes"), output_dir
        ),
        "stream_decode_messages": lambda: DecodedIncidents(spark, output_dir),
        "stream_deduplicated_counts": lambda: DeduplicatedCounts(spark, output_dir),
        "stream_district_report": lambda: DistrictReport(
            load_codes(load_table("offense_code_lines")), output_dir
        ),
        "stream_feed_silences": lambda: FeedSilences(spark, output_dir),
        "stream_late_message_audit": lambda: LateMessages(spark, output_dir),
        "stream_publish_report": lambda: PublishedReport(
            load_codes(load_table("offense_code_lines")), output_dir
        ),
        "stream_rejected_messages": lambda: DeadLetters(spark, output_dir),
        "stream_report_panes": lambda: ReportPanes(
            load_codes(load_table("offense_code_lines")), output_dir
        ),
        "stream_surge_alerts": lambda: SurgeAlerts(
            compute_surge_thresholds(load_table("incidents")), output_dir
        ),
        "stream_upsert_incidents": lambda: CurrentIncidents(spark, output_dir),
    }
    return lambda name: job_factories[name]()


def simulate_crash_before_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_outlier_arrival_time_does_not_skew_replay_periods(spark, tmp_path, set_limit):
    arrival_times = [
        at("2099-01-01"),
        *(at("2023-01-01") + timedelta(minutes=minute) for minute in range(999)),
    ]
    write_message_file(
        tmp_path / "capture",
        [
            make_message(i, arrived_at, None)
            for i, arrived_at in enumerate(arrival_times)
        ],
    )
    set_limit(
        REPLAY_BATCH_BYTES, folders.size(spark, str(tmp_path / "capture")) // 4 + 1
    )
    OrderedReplay(spark, str(tmp_path / "capture"), str(tmp_path))
    by_period = spark.read.parquet(str(tmp_path / "waiting")).groupBy("period")
    _, counts, starts, ends = zip(
        *rows(by_period.agg(count("*"), F.min("arrived_at"), F.max("arrived_at")))
    )
    assert counts == pytest.approx([200] * 5, abs=40)
    assert all(end < next_start for end, next_start in zip(ends, starts[1:]))


@pytest.mark.parametrize(
    "name",
    ["stream_decode_messages", "stream_export_folder_counts", "stream_report_panes"],
)
def test_replay_is_idempotent(spark, odd_dir, tmp_path, set_limit, name):
    JOB_REGISTRY[name](spark, odd_dir, str(tmp_path))
    set_limit(REPLAY_BATCH_BYTES, 10_000)
    assert_matches_sql(JOB_REGISTRY[name](spark, odd_dir, str(tmp_path)), name, odd_dir)


def test_export_files_are_counted_exactly_once_after_crash_regardless_of_age(
    spark, tmp_path
):
    def ingest_file(file_name, modified_at, *lines):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / file_name).write_text("\n".join(lines))
        os.utime(tmp_path / "inbox" / file_name, (at(modified_at).timestamp(),) * 2)
        job = ExportCounts(spark, str(tmp_path / "output"))
        job.catch_up(read_line_stream(spark, str(tmp_path / "inbox")))
        return rows(job.read())

    assert ingest_file(
        "a.csv",
        "2024-01-01",
        "header",
        make_line(),
        make_line(location_description="SCHOOL"),
    ) == [(12, 2, 1, 0)]
    simulate_crash_before_last_commit(tmp_path / "output")
    assert ingest_file(
        "b.csv", "2023-01-01", make_line(location_description='"SCHOOL, PRIVATE"')
    ) == [(12, 3, 1, 1)]
