"""Check the physical plan properties that jobs rely on to perform at scale."""

import re

import pytest

from blotter.catalog import JOB_REGISTRY
from blotter.functions.measures import METRIC_INPUT_COLUMNS
from blotter.plans.reports.schools import filter_school_incidents
from blotter.sources.export import parse_valid_lines
from blotter.sources.messages import decode_valid_messages
from blotter.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with automatic broadcast joins disabled."""

    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_formatted_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("enrich_incidents", 2, 0),
        ("district_window_rates", 2, 2),
        ("area_rate_rollup", 2, 2),
        ("hour_of_week_profile", 1, 2),
        ("incident_column_profile", 1, 2),
        ("reconcile_export_and_stream", 2, 2),
        ("near_repeat_counts", 1, 4),
        ("message_offset_gaps", 1, 5),
        ("top_blocks_per_district", 2, 5),
    ],
)
def test_job_plan_has_expected_scan_and_shuffle_counts(
    spark, sample_dir, plan_of, name, scans, shuffles
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(JOB_REGISTRY[name](spark, sample_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (scans, shuffles)
    assert (
        count_plan_nodes(
            plan, "(?:CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)"
        )
        == 0
    )


def test_district_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(JOB_REGISTRY["district_window_rates"](spark, sample_dir))
    archive_schema = re.search(r"ReadSchema: struct<(occurred_at.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", archive_schema)) == set(METRIC_INPUT_COLUMNS)


def test_school_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(filter_school_incidents(read_table(spark, sample_dir, "incidents")))
    assert "StringContains(location_description,SCHOOL)" in plan


def test_raw_text_is_parsed_once_despite_downstream_filters(spark, sample_dir, plan_of):
    condition = "arrest AND district = '001' AND hour(occurred_at) = 3"
    messages_df = decode_valid_messages(
        read_table(spark, sample_dir, "incident_messages")
    ).filter(condition)
    lines_df = parse_valid_lines(
        read_table(spark, sample_dir, "incident_lines")
    ).filter(condition)
    assert plan_of(messages_df).count("from_json(") == 1
    assert plan_of(lines_df).count("split(concat_ws(") == 1
    assert plan_of(lines_df).count("regexp_extract_all(") == 2
    assert plan_of(lines_df).count("try_cast(") == 1


def test_frequent_block_offenses_preserves_scan_parallelism(spark, sample_dir, plan_of):
    plan = plan_of(JOB_REGISTRY["approx_frequent_block_offenses"](spark, sample_dir))
    assert "partial_count" in plan
    assert count_plan_nodes(plan, "Coalesce") == 0
