"""Check jobs against hand-computed results on small datasets with ties, nulls and boundary values."""

from datetime import date

import pytest

from blotter.catalog import JOB_REGISTRY
from tests.support.compare import rows
from tests.support.records import (
    at,
    make_incident,
    make_line,
    make_message,
    make_payload,
    write_dataset,
)

CODES = [
    ("0110", "Theft", "PLAIN", "I", True),
    ("0220", None, "PLAIN", "N", True),
    ("0330", "THEFT", "X", "i", True),
]
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given incidents and any additional tables.

    Each incident is a dict of overrides to the default record. IDs are assigned sequentially from 1.
    """

    def run_job(job_name, *incident_overrides, output=(), **tables):
        incidents = [
            make_incident(**{"id": str(i), **overrides})
            for i, overrides in enumerate(incident_overrides, 1)
        ]
        return JOB_REGISTRY[job_name](
            spark,
            write_dataset(tmp_path, incidents=incidents, offense_codes=CODES, **tables),
            *output,
        )

    return run_job


def test_area_rollup_distinguishes_null_area_from_city_total(run):
    month_end_incident = {
        "occurred_at": "2023-01-31 23:59:59.999999",
        "district": None,
        "iucr": "0330",
        "arrest": None,
    }
    incidents = [
        {"arrest": True},
        {"primary_type": "narcotics"},
        month_end_incident,
        {"occurred_at": None},
    ]
    overall_metrics = (3, 33.33, 0.0, 66.67, 33.33)
    assert rows(run("area_rate_rollup", *incidents)) == [
        (JANUARY, "beat", "0111", *overall_metrics),
        (JANUARY, "city", None, *overall_metrics),
        (JANUARY, "community_area", "2", *overall_metrics),
        (JANUARY, "district", None, 1, 0.0, 0.0, 0.0, 0.0),
        (JANUARY, "district", "001", 2, 50.0, 0.0, 100.0, 50.0),
        (JANUARY, "ward", "1", *overall_metrics),
    ]


def test_top_blocks_break_ties_by_code_point_and_are_limited_to_ten(run):
    incidents = [{"block": block} for block in "zzaABCDEFGHI"] + [
        {"block": None},
        {"block": "a", "iucr": "0330"},
    ]
    assert rows(
        run("top_blocks_per_district", *incidents),
        "ranking",
        "block",
        "index_crimes",
        "pct_of_district",
    ) == [
        (1, "z", 2, 16.67),
        *((rank, block, 1, 8.33) for rank, block in enumerate("ABCDEFGHI", 2)),
    ]


def test_school_share_uses_all_district_incidents_as_denominator(run):
    locations = [
        "SCHOOL, PRIVATE",
        "PRESCHOOL",
        "SCHOOL, private",
        "school",
        "PRIVATE HOME",
        None,
    ]
    incidents = [
        {"location_description": location, "arrest": location == "PRESCHOOL"}
        for location in locations
    ]
    assert rows(run("school_rates_by_district", *incidents)) == [
        (2023, "001", "PRIVATE", 1, 0.0, 0.0, 100.0, 0.0, 16.67),
        (2023, "001", "PUBLIC", 2, 50.0, 0.0, 100.0, 0.0, 33.33),
    ]


def make_edition_rows(**lines_by_month):
    month_starts = {"january": JANUARY, "february": FEBRUARY, "march": MARCH}
    dated_lines = [
        (month_starts[month], line)
        for month, lines in lines_by_month.items()
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(dated_lines, 1)]


def test_duplicate_code_check_is_per_edition_and_ignores_short_lines(run):
    edition_rows = make_edition_rows(
        january=["1,A,B,I", "1,A,B,I", '2,"A,B",I', "2,,,", ""], february=["1,A,B,I"]
    )
    assert rows(run("validate_code_editions", offense_code_editions=edition_rows)) == [
        (1, JANUARY, "1", "repeated_code"),
        (2, JANUARY, "1", "repeated_code"),
        (3, JANUARY, "2", "too_few_fields"),
        (5, JANUARY, "", "too_few_fields"),
    ]


def test_edition_changes_skip_invalid_edition(run):
    edition_rows = make_edition_rows(
        january=["0110,A,B,I", "0220,A,B,I", "0330,A,B,N"],
        february=["0110,short"],
        march=["110,A,B,I", "0220,A,B,I ", "0330,C,D,N"],
    )
    assert rows(
        run(
            "code_edition_changes",
            {},
            {"occurred_at": None},
            offense_code_editions=edition_rows,
        )
    ) == [
        (MARCH, "0110", "removed", "I", None, 2),
        (MARCH, "0220", "reclassified", "I", "I ", 0),
        (MARCH, "110", "added", None, "I", 0),
    ]


def test_code_change_counts_gains_and_losses_separately(run):
    incidents = [
        {"iucr": code} for code in ("0110", "0220", "0220", "0330", None, "9999")
    ]
    impact_df = run(
        "code_change_impact",
        *incidents,
        offense_code_lines=[(1, "0220,A,B,I"), (2, '0330,A,B,"I"')],
    )
    assert rows(impact_df) == [(2023, "001", 6, 2, 1, 16.67, 33.33)]


def test_unknown_code_correction_is_suggested_only_if_in_lookup_table(run):
    incidents = [
        {},
        {"iucr": " 110 ", "primary_type": "a", "occurred_at": "2022-05-01"},
        {"iucr": " 110 ", "primary_type": "B"},
        {"iucr": "01100", "occurred_at": None},
        {"iucr": None, "primary_type": None, "occurred_at": None},
    ]
    assert rows(run("unknown_offense_codes", *incidents)) == [
        (None, 1, None, None, None, None),
        (" 110 ", 2, at("2022-05-01"), at("2023-01-10 12:00"), "B", "0110"),
        ("01100", 1, None, None, "THEFT", None),
    ]


def test_reclassification_compares_first_and_last_versions(run):
    code_histories = {
        "down": ["0110", "0220"],
        "back": ["0110", "0220", "0110"],
        "up": [None, "0110"],
        "once": ["0110"],
    }
    payloads = [
        make_payload(ID=incident_id, IUCR=code)
        for incident_id, history in code_histories.items()
        for code in history
    ]
    messages = [
        make_message(i, "2023-01-11", payload) for i, payload in enumerate(payloads)
    ]
    assert rows(run("reclassification_audit", incident_messages=messages)) == [
        ("001", 4, 3, 2, 1, 1, 33.33)
    ]


def test_each_incident_passes_or_is_quarantined_with_violated_rules(
    spark, tmp_path, run
):
    incidents = [
        {},
        {"arrest": None, "iucr": None},
        {"primary_type": "THEFT "},
        {"district": "1"},
        {"beat": "0211"},
        {"iucr": "0220", "beat": "211"},
    ]
    assert rows(
        run("incident_rule_violations", *incidents, output=[str(tmp_path / "out")])
    ) == [
        ("2", "missing_required"),
        ("2", "unknown_code"),
        ("3", "type_mismatch"),
        ("4", "bad_district"),
        ("5", "beat_outside_district"),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "out/verdict=passed")), "id", "beat"
    ) == [("1", "0111"), ("6", "211")]


def test_column_profile_distinguishes_null_from_empty_string(run):
    incidents = [
        {"block": block, "ward": None, "occurred_at": None}
        for block in ("é😀", "é😀", "", "", "a", None)
    ]
    profile_df = run("incident_column_profile", *incidents)
    assert profile_df.count() == 12
    assert rows(profile_df.filter("column_name IN ('block', 'ward')")) == [
        (None, "block", 6, 1, 2, 3, 2, "", 2),
        (None, "ward", 6, 6, 0, 0, None, None, 0),
    ]


def test_missing_district_is_imputed_by_first_matching_rule(run):
    reference_rows = [
        {"district": "003"},
        {"district": "002"},
        {"district": "003", "beat": ""},
    ]
    rows_to_impute = [
        {"district": "7"},
        {"district": None},
        {"district": "x", "beat": ""},
    ]
    rows_to_impute.append({"district": "", "beat": None, "block": None})
    assert rows(run("fill_missing_districts", *reference_rows, *rows_to_impute)) == [
        ("4", "7", "007", "padded"),
        ("5", None, "002", "beat"),
        ("6", "x", "003", "block"),
        ("7", "", None, "none"),
    ]


def test_file_audit_detects_duplicate_lines_within_and_across_files(run):
    file_lines = [
        ("a", "ID,Date"),
        ("a", make_line()),
        ("a", make_line()),
        ("b", make_line()),
        ("c", "ID,Date"),
        ("c", ""),
    ]
    file_lines.append(("b", make_line(id="", occurred_at="1/2/2023 12:00:00 AM")))
    noon = at("2023-01-10 12:00")
    assert rows(
        run(
            "export_file_audit",
            incident_lines=[(line_id, *row) for line_id, row in enumerate(file_lines)],
        )
    ) == [
        ("a", 3, 2, 1, 1, 1, noon, noon),
        ("b", 2, 2, 0, 1, 1, at("2023-01-02"), noon),
        ("c", 2, 0, 2, 0, 0, None, None),
    ]


def test_reconciliation_compares_latest_versions_and_treats_null_as_empty(run):
    lines = [
        make_line(id="1", iucr="old"),
        make_line(id="1", district=""),
        make_line(id="2", iucr="110", arrest="true"),
        make_line(id="3"),
    ]
    payloads = [
        make_payload(ID="1", District=None),
        make_payload(ID="2"),
        make_payload(ID="4"),
        make_payload(ID=""),
    ]
    differences_df = run(
        "reconcile_export_and_stream",
        incident_lines=[(line_id, "a", line) for line_id, line in enumerate(lines)],
        incident_messages=[
            make_message(10 + i, "2023-01-11", payload)
            for i, payload in enumerate(payloads)
        ],
    )
    assert rows(differences_df) == [
        ("2", "differs", 2, 11, "iucr,arrest"),
        ("3", "only_export", 3, None, None),
        ("4", "only_stream", None, 12, None),
    ]


def test_schema_drift_lists_top_level_types_and_deduplicates_redeliveries(run):
    first_arrival = at("2023-01-05")
    second_arrival = at("2023-01-31 23:59")
    redelivered = make_message(
        1, second_arrival, '{"ID": 7, "Arrest": "true", "id": {"Ward": []}}'
    )
    messages = [
        redelivered,
        redelivered,
        make_message(2, first_arrival, '{"I\\u0044": 1.5, "Arrest": null}'),
        make_message(3, first_arrival, "[1]"),
    ]
    assert rows(run("message_schema_drift", incident_messages=messages)) == [
        (JANUARY, "Arrest", "null", 1, first_arrival, True),
        (JANUARY, "Arrest", "string", 1, second_arrival, True),
        (JANUARY, "ID", "number", 2, first_arrival, True),
        (JANUARY, "id", "object", 1, second_arrival, False),
    ]


def test_offset_gaps_are_detected_per_topic_partition(run):
    arrivals = [
        (5, "2023-01-01"),
        (6, "2023-01-03"),
        (6, "2023-01-02"),
        (9, "2023-01-04"),
        (10**9, "2023-01-05"),
    ]
    messages = [
        make_message(offset, arrived_at, None) for offset, arrived_at in arrivals
    ]
    messages.append(make_message(7, "2023-01-01", None) | {"topic_partition": 1})
    assert rows(run("message_offset_gaps", incident_messages=messages)) == [
        (0, 7, 8, 2, at("2023-01-02"), at("2023-01-04")),
        (0, 10, 10**9 - 1, 10**9 - 10, at("2023-01-04"), at("2023-01-05")),
    ]


def test_tied_weekly_increases_share_rank_and_windows_extend_past_last_incident(run):
    district_days = [
        ("a", "03"),
        ("a", "10"),
        ("a", "16"),
        (None, "10"),
        ("b", "09"),
        ("b", "17"),
    ]
    weekly_df = run(
        "district_week_over_week",
        *(
            {"district": district, "occurred_at": f"2023-01-{day}"}
            for district, day in district_days
        ),
    )
    assert [row[1:] for row in rows(weekly_df) if row[0] == at("2023-01-10")] == [
        (None, 1, 0, 1, None, 1),
        ("a", 2, 1, 1, 100.0, 1),
        ("b", 0, 1, -1, -100.0, 3),
    ]
    assert rows(weekly_df)[-1] == (at("2023-01-24"), "b", 0, 1, -1, -100.0, 1)


def test_year_to_date_totals_carry_over_months_without_incidents(run):
    incidents = [
        {"occurred_at": "2022-01-15"},
        {"occurred_at": "2022-01-31", "primary_type": "theft"},
        {"occurred_at": "2022-12-31", "primary_type": None},
        {"occurred_at": "2023-02-01"},
    ]
    assert rows(run("type_year_over_year", *incidents).drop("district")) == [
        (date(2022, 1, 1), None, 0, 0, 0, None),
        (date(2022, 1, 1), "THEFT", 2, 2, 0, None),
        (date(2022, 12, 1), None, 1, 1, 0, None),
        (date(2022, 12, 1), "THEFT", 0, 2, 0, None),
        (FEBRUARY, None, 0, 0, 0, None),
        (FEBRUARY, "THEFT", 1, 1, 2, -50.0),
    ]


def test_lift_is_case_insensitive_and_excludes_incomplete_incidents(run):
    pairs = [("a", "x"), ("A", "X"), ("B", "X"), ("B", "Y"), (None, "X"), ("A", None)]
    lift_df = run(
        "type_location_lift",
        *(
            {"primary_type": primary_type, "location_description": location}
            for primary_type, location in pairs
        ),
    )
    assert [row[:3] for row in rows(lift_df)] == [
        ("A", "X", 2),
        ("B", "X", 1),
        ("B", "Y", 1),
    ]
    expected = [(2 / 3, 1.5, 4 / 3), (1 / 3, 1.5, 2 / 3), (1.0, 0.5, 2.0)]
    assert [row[3:] for row in rows(lift_df)] == [
        pytest.approx(row) for row in expected
    ]


def test_nearest_school_is_within_two_blocks_and_ties_prefer_lower_block_number(run):
    schools = [
        {"block": f"0{block_number}XX OAK", "location_description": "SCHOOL"}
        for block_number in (10, 10, 14)
    ]
    blocks = ["012XX OAK", "016XX OAK", "017XX OAK", "010XX OAK ", "10XX OAK"]
    offenses = [{"block": block, "primary_type": "Narcotics"} for block in blocks]
    school_offense = {
        "block": "000XX ELM",
        "primary_type": "NARCOTICS",
        "location_description": "SCHOOL",
    }
    assert rows(run("narcotics_near_schools", *schools, *offenses, school_offense)) == [
        ("4", "012XX OAK", "010XX OAK", 2, 2),
        ("5", "016XX OAK", "014XX OAK", 2, 1),
        ("9", "000XX ELM", "000XX ELM", 0, 1),
    ]


def test_density_uses_latest_line_per_incident_and_exclusive_radius(run):
    lines = [
        make_line(id="1") + ",9,9",
        make_line(id="1") + ",0,0",
        make_line(id="2") + ",0,0",
        make_line(id="2"),
        make_line(id="3") + ", 0,0",
    ]
    line_rows = [(line_id, "a", line) for line_id, line in enumerate(lines)]
    density = {
        (x, y): metrics
        for x, y, *metrics in rows(
            run("incident_density_map", incident_lines=line_rows)
        )
    }
    assert set(density) == {(x, y) for x in (-250, 0, 250) for y in (-250, 0, 250)}
    assert density[0, 0] == pytest.approx([1, 3.8197186])
    assert density[-250, 250] == pytest.approx([1, 3.8197186 / 4])


def test_small_counts_roll_up_to_larger_areas_and_remainder_below_five_is_suppressed(
    run,
):
    incidents = [{"block": "busy"}] * 5 + [{"block": "quiet"}] * 4 + [{"block": ""}] * 5
    incidents += [{"block": None, "beat": str(beat)} for beat in range(6)] + [
        {"primary_type": "RARE"}
    ] * 4
    incidents += [
        {"primary_type": None, "block": None, "beat": "", "district": None}
    ] * 5
    assert rows(run("release_public_counts", *incidents)) == [
        (JANUARY, None, "city", None, 5),
        (JANUARY, "THEFT", "beat", "0111", 9),
        (JANUARY, "THEFT", "block", "busy", 5),
        (JANUARY, "THEFT", "district", "001", 6),
    ]
