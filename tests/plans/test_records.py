import json

import pytest

from blotter.plans.records.archive import (
    DailyTotals,
    upsert_export_into_archive,
    upsert_lines,
)
from blotter.plans.records.duplicates import group_into_events
from blotter.plans.records.publishing import (
    export_incident_csv,
    publish_incident_messages,
)
from blotter.plans.records.recovery import rejoin_broken_records, repair_messages
from blotter.plans.records.revisions import (
    compute_time_to_arrest,
    build_version_history,
)
from blotter.schemas import INCIDENT_COLUMNS, MESSAGE_PROPERTIES, REQUIRED_COLUMNS
from blotter.settings import HOT_KEY_ROWS
from blotter.sinks.table import VersionedTable
from blotter.sources.messages import decode_valid_messages
from blotter.sources.tables import read_table
from tests.support.compare import assert_matches_sql, rows, read_text_lines
from tests.support.records import (
    at,
    codes,
    make_df,
    make_incidents_df,
    make_line,
    make_message,
    make_payload,
)


def test_export_upsert_is_idempotent(spark, odd_dir, tmp_path):
    upsert_export_into_archive(spark, odd_dir, str(tmp_path))
    merged_df = upsert_export_into_archive(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, "upsert_export_into_archive", odd_dir)
    assert rows(spark.read.parquet(str(tmp_path / "current"))) == rows(merged_df)
    remerged_df = upsert_lines(
        merged_df.drop("outcome"), read_table(spark, odd_dir, "incident_lines")
    )
    assert rows(remerged_df, *INCIDENT_COLUMNS) == rows(merged_df, *INCIDENT_COLUMNS)


def test_file_is_ingested_exactly_once_when_retried_after_failure(
    spark, tmp_path, monkeypatch
):
    def ingest_files(*file_names):
        lines_df = make_df(
            spark,
            "incident_lines",
            [(line_id, name, make_line()) for line_id, name in enumerate(file_names)],
        )
        DailyTotals(spark, str(tmp_path)).add_files(lines_df, codes(spark))

    def raise_os_error(*_):
        raise OSError("made-up failure")

    totals = DailyTotals(spark, str(tmp_path))
    totals.start_from(make_incidents_df(spark, {}), codes(spark))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(VersionedTable, "update", raise_os_error)
        ingest_files("a.csv", "a.csv")
    ingest_files("a.csv", "a.csv", "b.csv")
    assert rows(totals.read(), "district", "total_crimes", "index_crimes") == [
        ("001", 4, 4)
    ]


def test_exported_csv_files_match_returned_lines(spark, odd_dir, tmp_path):
    lines_df = export_incident_csv(spark, odd_dir, str(tmp_path / "csv"))
    assert sorted(read_text_lines(tmp_path / "csv")) == [
        line for (line,) in rows(lines_df, "line")
    ]


def test_published_messages_round_trip_to_archive_rows(spark, odd_dir):
    published_df = publish_incident_messages(spark, odd_dir)
    complete_df = read_table(spark, odd_dir, "incidents").dropna(
        subset=REQUIRED_COLUMNS
    )
    expected_rows = [
        (*row[:2], row[2].replace(microsecond=0), *row[3:]) for row in rows(complete_df)
    ]
    assert rows(decode_valid_messages(published_df.select("payload"))) == expected_rows
    for incident_id, key, payload in rows(published_df):
        record = json.loads(payload)
        assert (record["ID"], record.get("District"), type(record["Arrest"])) == (
            incident_id,
            key,
            bool,
        )
        assert set(record) <= set(MESSAGE_PROPERTIES.values())
        assert "\n" not in payload


def test_events_are_connected_components_over_both_link_types(spark):
    incidents_df = make_incidents_df(
        spark,
        {"id": "9", "case_number": "A", "block": "X"},
        {"id": "8", "case_number": "A", "block": "Y"},
        {"id": "10", "case_number": "B", "block": "Y"},
        {"id": "7", "case_number": "B", "block": None},
        {"id": "5", "case_number": "", "block": None},
        {"id": "6", "case_number": "", "block": None},
    )
    linked_rows = [(incident_id, "10", 4) for incident_id in ("7", "8", "9", "10")]
    assert rows(group_into_events(incidents_df)) == sorted(
        [*linked_rows, ("5", "5", 1), ("6", "6", 1)]
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    first_arrival = at("2023-01-11")
    second_arrival = at("2023-01-12")
    messages = [
        make_message(1, first_arrival, make_payload()),
        make_message(1, first_arrival, make_payload()),
        make_message(2, first_arrival, make_payload(Description="NOT VERSIONED")),
        make_message(3, second_arrival, make_payload(District=None)),
        make_message(4, second_arrival, make_payload()),
    ]
    versions_df = build_version_history(make_df(spark, "incident_messages", messages))
    assert rows(
        versions_df, "version_number", "valid_from", "valid_to", "district"
    ) == [
        (1, first_arrival, second_arrival, "001"),
        (2, second_arrival, second_arrival, None),
        (3, second_arrival, None, "001"),
    ]


def test_median_time_to_arrest_averages_middle_values_for_even_count(spark):
    initial_reports = [
        make_message(incident_id, "2023-01-11", make_payload(ID=incident_id))
        for incident_id in (0, 1, 2, 5, 20)
    ]
    arrests = [
        make_message(
            100 + hours,
            f"2023-01-11 {hours:02}:00",
            make_payload(ID=hours, Arrest=True),
        )
        for hours in (1, 2, 5, 20)
    ]
    assert rows(
        compute_time_to_arrest(
            make_df(spark, "incident_messages", initial_reports + arrests)
        )
    ) == [("THEFT", 5, 4, 3.5, 20.0)]


@pytest.mark.parametrize("id_step", [1, 10**12])
def test_record_fragments_are_rejoined_only_when_consecutive_in_same_file(
    spark, set_limit, id_step
):
    set_limit(HOT_KEY_ROWS, 3)
    head, tail = make_line(description='"TWO\nLINES"').split("\n")
    file_lines = [
        ("a", head),
        ("c", ""),
        ("a", tail),
        ("a", head),
        ("b", tail),
        ("b", head),
        ("b", make_line()),
        ("b", tail),
    ]
    line_rows = [
        (1 + index * id_step, *file_line) for index, file_line in enumerate(file_lines)
    ]
    rejoined_df = rejoin_broken_records(make_df(spark, "incident_lines", line_rows))
    assert rows(rejoined_df, "line_id", "description", "district") == [
        (1, '"TWO LINES"', "001")
    ]


def test_messages_are_repaired_only_when_fix_is_unambiguous(spark):
    # All payloads except the last are intentionally malformed.
    payloads = [
        make_payload(Date="2023-01-10T21:05:00"),
        make_payload(Date="1/10/2023 9:05:00 PM", Primary_Type=None),
        make_payload(without=["Primary_Type"]),
        make_payload(without=["Primary_Type"], IUCR="9999"),
        make_payload(Date="2023-01-10"),
        make_payload(Date="2023-01-10T21:05:00", Arrest=None),
        make_payload(),
    ]
    messages_df = make_df(
        spark,
        "incident_messages",
        [make_message(i, "2023-01-11", payload) for i, payload in enumerate(payloads)],
    )
    repaired_df = repair_messages(
        messages_df,
        make_df(spark, "iucr string, primary_description string", [("0110", "Fraud")]),
    )
    assert rows(
        repaired_df,
        "message_id",
        "occurred_at",
        "primary_type",
        "time_repaired",
        "type_repaired",
    ) == [
        (0, at("2023-01-10 21:05"), "THEFT", True, False),
        (1, at("2023-01-10 21:05"), "FRAUD", True, True),
        (2, at("2023-01-10 12:00"), "FRAUD", False, True),
    ]
