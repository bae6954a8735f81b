import json

import pytest

from blotter.catalog import JOB_REGISTRY
from blotter.cli import main
from blotter.streaming.export_counts import ExportCounts
from tests.support.compare import rows, read_text_lines
from tests.support.records import (
    write_message_file,
    make_line,
    make_message,
    make_payload,
)

pytestmark = pytest.mark.usefixtures("spark")

LAST_WINDOW = (
    "[2023-01-10T00:00:00.000Z : 2023-01-17T00:00:00.000Z] 001 : totalCrimes=3, percentageArrests=33.33, "
    "percentageDomestic=0.0, percentageFBI=100.0, percentageNarcotics=0.0"
)


@pytest.fixture
def export(tmp_path):
    lines = [
        "ID,Case_Number,Date",
        make_line(
            occurred_at="01/10/2023 12:05:00 AM",
            location_description='"SCHOOL, PRIVATE"',
            arrest="true",
        ),
        make_line(location_description="SCHOOL BUS"),
        make_line(location_description="SCHOOL BUS"),
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    return tmp_path / "export.csv"


@pytest.fixture
def code_file(tmp_path):
    (tmp_path / "codes.csv").write_text("0110,THEFT,PLAIN,I\n")
    return tmp_path / "codes.csv"


def run(*args):
    main([str(arg) for arg in args])


def test_hour_and_school(export, tmp_path):
    run("hour-and-school", export, tmp_path / "out")
    assert len(list((tmp_path / "out/hours").glob("part-*"))) == 1
    assert read_text_lines(tmp_path / "out/hours") == ["12: 2", "0: 1"]
    assert read_text_lines(tmp_path / "out/schools") == ["PUBLIC: 2", "PRIVATE: 1"]


def test_watch_export(spark, export, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("counts")
    run("watch-export", export.parent, output_dir)
    assert rows(ExportCounts(spark, str(output_dir)).read()) == [
        (0, 1, 0, 1),
        (12, 2, 2, 0),
    ]


def test_backfill_and_stream_write_the_same_report(export, code_file, tmp_path):
    write_message_file(
        tmp_path / "inbox",
        [make_message(i, "2023-01-11", make_payload(Arrest=i == 0)) for i in range(3)],
    )
    run(
        "district-report",
        code_file,
        tmp_path / "stream",
        "--capture",
        tmp_path / "inbox",
    )
    run("backfill", export, code_file, tmp_path / "backfill")
    assert read_text_lines(tmp_path / "stream/lines") == read_text_lines(
        tmp_path / "backfill"
    )
    assert read_text_lines(tmp_path / "backfill/window=20230110T000000") == [
        LAST_WINDOW
    ]


def test_sql(export, tmp_path):
    statement = "SELECT Arrest AS arrested, count(*) AS n FROM PCOLLECTION GROUP BY 1 ORDER BY n"
    run("sql", export, statement, tmp_path / "out")
    result = [json.loads(line) for line in read_text_lines(tmp_path / "out")]
    assert result == [{"arrested": True, "n": 1}, {"arrested": False, "n": 2}]


def test_run_with_parameters(spark, odd_dir, tmp_path):
    run(
        "run",
        "lateness_tradeoff",
        odd_dir,
        "--set",
        "allowed_days=2,14",
        "--result",
        tmp_path / "out",
    )
    assert set(rows(spark.read.parquet(str(tmp_path / "out")), "allowed_days")) == {
        (2,),
        (14,),
    }


def test_lists_all_jobs_with_descriptions(capsys):
    run("jobs")
    output_lines = capsys.readouterr().out.splitlines()
    assert [heading.partition("(")[0] for heading in output_lines[::2]] == list(
        JOB_REGISTRY
    )
    assert all(description.endswith(".") for description in output_lines[1::2])


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("sise=3", "no parameter 'sise'"), ("size=x", "not a value")],
)
def test_invalid_parameter_is_reported(odd_dir, capsys, assignment, complaint):
    with pytest.raises(SystemExit, match="2"):
        run("run", "district_audit_sample", odd_dir, "--set", assignment)
    assert complaint in capsys.readouterr().err


def test_invalid_code_file_is_reported_before_writing_output(
    export, code_file, tmp_path, capsys
):
    code_file.write_text("0110,THEFT\n")
    with pytest.raises(SystemExit, match="2"):
        run("backfill", export, code_file, tmp_path / "out")
    assert "too_few_fields at '0110'" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
