import random
from datetime import timedelta

import pytest

from blotter.plans.places.concentration import concentration
from blotter.plans.places.repeats import earlier_on_block
from blotter.plans.places.streets import find_series, near_repeats
from tests.support.compare import rows
from tests.support.records import at, make_incidents_df


def test_find_series_matches_brute_force(spark):
    rng = random.Random(4)
    points = {
        str(incident_id): (rng.randrange(12), 12 * rng.randrange(-90, 90))
        for incident_id in range(200)
    }

    def to_timestamp(hours):
        return at("1970-01-01") + timedelta(hours=hours)

    def is_near(left_id, right_id):
        return (
            abs(points[left_id][0] - points[right_id][0]) <= 1
            and abs(points[left_id][1] - points[right_id][1]) <= 72
        )

    groups = []
    for incident_id in points:
        adjacent_groups = [
            group
            for group in groups
            if any(is_near(incident_id, other_id) for other_id in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {incident_id}.union(*adjacent_groups)
        ]
    expected = []
    for group in (group for group in groups if len(group) >= 3):
        block_numbers, hours = zip(
            *(points[incident_id] for incident_id in group), strict=True
        )
        expected.append(
            (
                min(group),
                "THEFT",
                "OAK",
                len(group),
                len(set(block_numbers)),
                to_timestamp(min(hours)),
                to_timestamp(max(hours)),
            )
        )

    incidents = [
        {
            "id": incident_id,
            "block": f"{block_number:03}XX OAK",
            "occurred_at": to_timestamp(hours),
        }
        for incident_id, (block_number, hours) in points.items()
    ]
    assert len(expected) > 5
    assert rows(
        find_series(make_incidents_df(spark, *incidents), max_hours=72, fewest=3)
    ) == sorted(expected)


def test_counts_pairs_on_skewed_block_without_materializing_them(spark):
    replicated_df = make_incidents_df(spark, {}).selectExpr(
        "*", "explode(sequence(1, 200000)) AS copy"
    )
    assert rows(near_repeats(replicated_df, max_blocks=2, max_days=14)) == [
        ("THEFT", 0, 0, 200_000 * 199_999 // 2)
    ]


def test_lookback_includes_boundary_and_excludes_simultaneous_incidents(spark):
    times = ["2023-03-01", "2023-03-01", "2023-03-31", "2023-03-31 00:00:00.000001"]
    history_df = earlier_on_block(
        make_incidents_df(spark, *({"occurred_at": time} for time in times)),
        timedelta(days=30),
    )
    assert rows(history_df, "id", "previous_id", "recent_count") == [
        ("1", None, 0),
        ("2", None, 0),
        ("3", "2", 2),
        ("4", "3", 1),
    ]


def test_gini_matches_pairwise_definition(spark):
    counts = [4, 4, 4, 2, 1, 1]
    incidents_df = make_incidents_df(
        spark,
        *(
            {"block": str(block)}
            for block, count in enumerate(counts)
            for _ in range(count)
        ),
    )
    gini = sum(abs(x - y) for x in counts for y in counts) / (
        2 * len(counts) * sum(counts)
    )
    assert rows(concentration(incidents_df)) == [
        ("THEFT", 16, 6, 2, 0.25, pytest.approx(gini))
    ]
