"""Validate sketches and samples against exact results computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from statistics import fmean

import pytest

from blotter.definitions import get_sql_definition
from blotter.plans.estimates.sampling import district_audit_sample, stratified_sample
from blotter.plans.estimates.sketches import (
    approx_frequent_block_offenses,
    approx_reporting_delay_quantiles,
    approx_window_distinct_blocks,
    window_distinct_counts,
)
from blotter.sources.tables import read_table
from tests.support.compare import rows, run_sql
from tests.support.records import make_incidents_df


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive(data_dir):
    return run_sql(data_dir, "FROM incidents").to_pylist()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, archive):
    windows = defaultdict(list)
    for row in (row for row in archive if row["occurred_at"]):
        for days_back in range(7):
            windows[
                datetime.combine(row["occurred_at"], time())
                - timedelta(days=days_back),
                row["district"],
            ].append(row)

    estimates = rows(approx_window_distinct_blocks(spark, data_dir))

    assert len(estimates) == len(windows)
    for start, _, district, total, blocks, cases in estimates:
        assert total == len(windows[start, district])
        for column, estimate in (("block", blocks), ("case_number", cases)):
            exact = len({row[column] for row in windows[start, district]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_counts_handle_large_window(spark):
    replicated_df = make_incidents_df(spark, {"block": None}).selectExpr(
        "*", "explode(sequence(1, 300000)) AS number"
    )
    incidents_df = replicated_df.selectExpr(
        "* EXCEPT (case_number)", "string(number % 200000) AS case_number"
    )
    estimates_df = window_distinct_counts(incidents_df)
    actual = rows(estimates_df, "total_crimes", "approx_blocks", "approx_cases")
    assert actual == [(300_000, 0, pytest.approx(200_000, rel=0.03))] * 7


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(
        data_dir, get_sql_definition("stream_decode_messages")
    ).to_pylist():
        delay = (row["arrived_at"] - row["occurred_at"]) // timedelta(seconds=1)
        groups[row["arrived_at"].date().replace(day=1), row["district"]].append(delay)

    estimates = rows(approx_reporting_delay_quantiles(spark, data_dir))

    assert len(estimates) == len(groups)
    for month, district, count, *quantiles, max_delay in estimates:
        delays = sorted(groups[month, district])
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        rank_tolerance = 0.005 * count + 1
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert delay in delays
            assert (
                bisect_left(delays, delay) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(delays, delay) + rank_tolerance
            )


@pytest.mark.parametrize("one_in", [20, 1000])
def test_frequent_pairs_match_exact_counts(spark, data_dir, archive, one_in):
    valid_rows = [
        row
        for row in archive
        if row["block"] is not None and row["primary_type"] is not None
    ]
    counts = Counter((row["block"], row["primary_type"].upper()) for row in valid_rows)
    expected = [
        (*pair, count, len(valid_rows))
        for pair, count in counts.items()
        if count * one_in >= len(valid_rows)
    ]
    assert rows(approx_frequent_block_offenses(spark, data_dir, one_in)) == sorted(
        expected
    )


def test_sample_is_drawn_uniformly_from_every_stratum(spark, data_dir, archive):
    strata = defaultdict(list)
    draws = defaultdict(list)
    relative_ranks = []
    for row in sorted(archive, key=lambda row: row["id"]):
        strata[row["occurred_at"] and row["occurred_at"].year, row["district"]].append(
            row["id"]
        )

    sample = rows(district_audit_sample(spark, data_dir))

    for year, district, draw_number, incident_id, size, weight in sample:
        assert (size, weight) == (len(strata[year, district]), size / min(size, 50))
        draws[year, district].append(draw_number)
        relative_ranks.append((strata[year, district].index(incident_id) + 0.5) / size)
    assert draws == {
        stratum: list(range(1, min(len(ids), 50) + 1))
        for stratum, ids in strata.items()
    }
    assert len({row[3] for row in sample}) == len(sample)
    assert abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    incidents_df = read_table(spark, odd_dir, "incidents")
    sample = rows(stratified_sample(incidents_df, size=5, seed=1))
    assert sample == rows(
        stratified_sample(incidents_df.repartition(5), size=5, seed=1)
    )
    assert sample != rows(stratified_sample(incidents_df, size=5, seed=2))
