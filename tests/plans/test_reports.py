from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.operators.windows import SlidingWindows
from blotter.plans.reports.hours import (
    find_peak_hour_ranges,
    query_incidents,
    build_weekly_heatmap,
)
from blotter.plans.reports.window_rates import (
    block_window_rates,
    restated_district_report,
    compute_window_percentages,
)
from blotter.sources.tables import read_table
from tests.support.compare import rows
from tests.support.records import (
    at,
    make_incident,
    make_incidents_df,
    make_line,
    make_message,
    make_payload,
    write_dataset,
)


def test_computes_custom_percentages_over_tumbling_windows(spark):
    incidents_df = make_incidents_df(
        spark,
        {"location_description": "PARK"},
        {},
        {"location_description": None},
        {"ward": None},
    )
    conditions = {"pct_outdoors": col("location_description").isin("PARK", "STREET")}
    report_df = compute_window_percentages(
        incidents_df,
        ["ward"],
        conditions,
        SlidingWindows(timedelta(hours=6), timedelta(hours=6)),
    )
    window_bounds = (at("2023-01-10 12:00"), at("2023-01-10 18:00"))
    assert report_df.columns == [
        "window_start",
        "window_end",
        "ward",
        "total_crimes",
        "pct_outdoors",
    ]
    assert rows(report_df) == [
        (*window_bounds, None, 1, 100.0),
        (*window_bounds, "1", 3, 66.67),
    ]


def test_windows_per_incident_equals_size_divided_by_slide(spark, odd_dir):
    report_df = block_window_rates(
        spark, odd_dir, key="beat", size_days=6, slide_days=2
    )
    incident_count = (
        read_table(spark, odd_dir, "incidents")
        .dropna(subset=["beat", "occurred_at"])
        .count()
    )
    assert report_df.agg(F.sum("total_crimes")).first()[0] == 3 * incident_count


def test_sql_query_excludes_null_timestamps_and_drops_temp_view(spark):
    incidents_df = make_incidents_df(spark, {}, {"occurred_at": None})
    with pytest.raises(AnalysisException):
        query_incidents(incidents_df, "SELECT nothing FROM PCOLLECTION")
    result_df = query_incidents(
        incidents_df, "SELECT ID, Primary_Type, day(`date`) FROM PCOLLECTION"
    )
    assert rows(result_df) == [("1", "THEFT", 10)]
    assert not spark.catalog.tableExists("PCOLLECTION")


def test_peak_hour_range_wraps_past_midnight_and_breaks_ties_by_earliest_start(spark):
    incidents_df = make_incidents_df(
        spark, *({"occurred_at": f"2023-01-10 {hour:02}:30"} for hour in (23, 0, 12))
    )
    assert rows(find_peak_hour_ranges(incidents_df, hours=4)) == [
        ("0111", "THEFT", 21, 2, 3, 66.67)
    ]


def test_weekly_heatmap_starts_on_monday_and_includes_every_hour(spark):
    heatmap_df = build_weekly_heatmap(
        make_incidents_df(spark, {"occurred_at": "2023-01-15 23:59", "district": None})
    )
    assert heatmap_df.count() == 168
    assert rows(heatmap_df.filter("incidents > 0")) == [(None, 7, 23, 1, 0, 168.0)]


def test_restatement_prefers_stream_then_export_then_archive_and_replaces_previous_report(
    spark, tmp_path
):
    def restate(**tables):
        report_df = restated_district_report(
            spark, write_dataset(tmp_path, **tables), str(tmp_path / "report")
        )
        return dict(rows(report_df.groupBy("district").sum("total_crimes")))

    incidents = [
        make_incident(id=incident_id, district="archive") for incident_id in "123"
    ]
    assert restate(incidents=incidents) == {"archive": 21}
    assert restate(
        incidents=incidents,
        incident_lines=[
            (1, "a.csv", make_line(id="2", district="")),
            (2, "a.csv", make_line(id="3", district="export")),
        ],
        incident_messages=[
            make_message(1, "2023-01-11", make_payload(ID="3", District="stream"))
        ],
    ) == {"archive": 7, None: 7, "stream": 7}
