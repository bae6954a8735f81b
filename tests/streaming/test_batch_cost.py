"""Check that state size and data read per micro-batch do not grow with the stream's history."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.operators.pruning import build_key_range_filter
from blotter.sinks.table import VersionedTable, make_sum_merge
from blotter.streaming.activity import BlockBursts
from blotter.streaming.district_report import ClosedWindows
from blotter.streaming.panes import ReportPanes
from blotter.streaming.surges import SurgeAlerts
from tests.support.compare import rows
from tests.support.records import codes, make_df, make_message, make_payload


def make_message_for_year(year):
    return make_message(
        year, f"{year}-01-20", make_payload(Date=f"{year}-01-10 12:00:00")
    )


def test_closed_windows_are_evicted_from_state_store_and_totals_are_retained(
    spark, feed
):
    job = ClosedWindows(codes(spark))
    assert (
        rows(
            feed(job, make_message_for_year(2020), make_message_for_year(2023)),
            "total_crimes",
        )
        == [(1,)] * 7
    )
    assert (
        spark.read.format("statestore").load(f"{job.output}/checkpoints/table").count()
        == 7
    )


@pytest.mark.parametrize("state", ["counters", "counts"])
def test_closed_windows_are_evicted_from_pane_and_surge_state(
    spark, tmp_path, feed, state
):
    thresholds_df = make_df(spark, "district string, threshold bigint", [("001", 1)])
    output_dir = tmp_path / "output"
    job = (
        ReportPanes(codes(spark), str(output_dir))
        if state == "counters"
        else SurgeAlerts(thresholds_df, str(output_dir))
    )
    feed(
        job,
        make_message_for_year(2017),
        make_message_for_year(2020),
        make_message_for_year(2023),
    )
    assert feed(job, make_message(0, "2023-01-21", None)).count() == 21
    latest_state_df = spark.read.parquet(str(max((output_dir / state).glob("v*"))))
    assert rows(latest_state_df, F.year("window_start")) == [(2023,)] * 7


def test_expired_sessions_are_evicted_from_state_and_bursts_are_retained(
    spark, tmp_path, feed
):
    job = BlockBursts(spark, str(tmp_path / "output"))
    feed(
        job,
        make_message_for_year(2019),
        *[make_message_for_year(2020)] * 3,
        *[make_message_for_year(2022)] * 2,
    )
    message_before_cutoff = make_message(
        1, "2023-01-11 11:59", make_payload(Date="2022-01-11 12:00:00")
    )
    assert rows(feed(job, message_before_cutoff), F.year("first_at"), "reports") == [
        (2020, 3),
        (2022, 3),
    ]
    latest_state_df = spark.read.parquet(
        str(max((tmp_path / "output/runs").glob("v*")))
    )
    assert rows(latest_state_df, F.year("first_at"), "reports") == [(2022, 3)]


def test_bursts_appear_exactly_once_after_crash_while_closing_sessions(
    spark, feed, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    job = BlockBursts(spark)
    rows_before_crash = rows(feed(job, *[make_message_for_year(2020)] * 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(VersionedTable, "replace", raise_os_error)
        feed(job, make_message_for_year(2023))
    assert len(rows_before_crash) == 1
    assert rows(job.read()) == rows_before_crash
    assert (
        rows(feed(BlockBursts(spark, job.output), make_message_for_year(2024)))
        == rows_before_crash
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a versioned table with one million IDs and a second version that increments the counts for two of them."""
    table = VersionedTable(
        spark,
        str(tmp_path_factory.mktemp("history")),
        "id string, n bigint",
        make_sum_merge("id"),
        "id",
    )
    table.append(
        spark.range(10**6, 2 * 10**6).selectExpr("string(id) AS id", "1L AS n"), 0
    )
    table.append(
        make_df(spark, "id string, n bigint", [("1999998", 1), ("1999999", 2)]), 1
    )
    return table


def test_key_range_filter_prunes_history_scan_for_small_batch(spark, history):
    batch_df = make_df(
        spark,
        "id string",
        [("1999999",), *((str(2 * 10**6 + offset),) for offset in range(500))],
    )
    matched_df = history.read_unmerged().filter(build_key_range_filter(batch_df, "id"))
    assert sorted(map(tuple, matched_df.collect())) == [("1999999", 1), ("1999999", 2)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 200_000


def test_read_reaggregates_only_updated_keys(history):
    totals_df = history.read().agg(count("*"), F.sum("n"))
    assert tuple(totals_df.collect()[0]) == (10**6, 10**6 + 3)
    assert (
        "LeftAnti, BuildRight"
        in totals_df._jdf.queryExecution().executedPlan().toString()
    )
