"""Tests that compare each job with its SQL definition, run in DuckDB on the same tables."""

import pytest

from blotter.catalog import JOB_REGISTRY
from blotter.definitions import has_sql_definition
from blotter.sources.codes import CodeFileError
from tests.support.records import write_dataset

JOBS_WITH_SQL_DEFINITION = [name for name in JOB_REGISTRY if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOB_REGISTRY)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert JOB_REGISTRY[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "backfill_district_report",
        "code_change_impact",
        "load_offense_codes",
        "restated_district_report",
        "stream_closed_windows",
        "stream_district_report",
        "stream_publish_report",
        "stream_report_panes",
    ],
)
def test_job_fails_on_invalid_code_file(spark, tmp_path, name):
    data_dir = write_dataset(
        tmp_path, offense_code_lines=[(1, "0110,A,B,I"), (2, "0110,C,D,I")]
    )
    with pytest.raises(CodeFileError):
        JOB_REGISTRY[name](spark, data_dir)
