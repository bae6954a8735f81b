from blotter.schemas import INCIDENT_COLUMNS, MESSAGE_PROPERTIES
from blotter.sources.export import (
    parse_valid_lines,
    format_export_line,
    get_rejected_lines,
)
from blotter.sources.tables import read_table
from tests.support.compare import rows
from tests.support.records import make_df, make_incident, make_line


def make_lines_df(spark, *lines):
    return make_df(spark, "line_id bigint, line string", list(enumerate(lines)))


def test_parsing_preserves_raw_values_and_ignores_extra_fields(spark):
    raw_values = {"id": "", "description": '"A, ""B"""', "district": " 7 "}
    parsed_df = parse_valid_lines(
        make_lines_df(
            spark, make_line(**raw_values, arrest="TRUE", domestic="") + ',1,"(2, 3)"'
        )
    )
    assert rows(parsed_df, *INCIDENT_COLUMNS) == [
        tuple(make_incident(**raw_values, arrest=True, domestic=False).values())
    ]


def test_rejected_lines_get_first_matching_reason(spark):
    # All lines except the last are intentionally malformed.
    lines_df = make_lines_df(
        spark,
        "",
        make_line().rpartition(",")[0],
        "ID,Case_Number,Date",
        ",".join(MESSAGE_PROPERTIES.values()),
        make_line(occurred_at="yesterday") + ",,",
        make_line(description='"OPEN'),
        make_line(),
    )
    assert rows(get_rejected_lines(lines_df), "line_id", "reason", "field_count") == [
        (0, "too_few_fields", 1),
        (1, "too_few_fields", 14),
        (2, "too_few_fields", 3),
        (3, "header", 15),
        (4, "bad_date", 17),
        (5, "too_few_fields", 9),
    ]
    assert rows(parse_valid_lines(lines_df), "line_id") == [(6,)]


def test_exported_lines_round_trip_through_parser(spark, odd_dir):
    incidents_df = read_table(spark, odd_dir, "incidents").dropna(
        subset=["occurred_at"]
    )
    parsed_df = parse_valid_lines(
        incidents_df.select(format_export_line().alias("line"))
    )
    columns = ["id", "occurred_at", "arrest", "fbi_code"]
    assert rows(parsed_df, *columns) == [
        (incident_id, occurred_at.replace(microsecond=0), bool(arrest), fbi_code or "")
        for incident_id, occurred_at, arrest, fbi_code in rows(incidents_df, *columns)
    ]
