import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    sequence,
    zeroifnull,
)

from blotter.operators.ordered import (
    split_groups_by,
    split_hot_groups,
    scan_groups,
    contains_position,
    compute_value_positions,
)
from blotter.operators.ranking import latest_per_key, most_frequent, top_per_group
from blotter.settings import HOT_KEY_ROWS
from tests.support.compare import rows
from tests.support.records import make_df

PARTITIONERS = {
    "by value": lambda df: split_groups_by(df, floor(col("place") / 7)),
    "hot groups": lambda df: split_hot_groups(df, ["key"], ["place"]),
}


@pytest.mark.parametrize("cut", PARTITIONERS)
def test_scan_of_split_groups_matches_window_functions(spark, set_limit, cut):
    set_limit(HOT_KEY_ROWS, 50)
    rng = random.Random(1)
    keys = rng.choices(["hot", None, "a", "b"], weights=[10, 5, 1, 1], k=400)
    records = [
        (key, position, rng.choice([None, 1, 5, -2]))
        for position, key in enumerate(keys)
    ]
    events_df = make_df(spark, "key string, place int, value bigint", records)
    value = col("value")
    window = Window.partitionBy("key").orderBy("place")

    scanned_df = scan_groups(
        PARTITIONERS[cut](events_df),
        ["key"],
        ["place"],
        totals={"sum": value},
        previous={"lag": value},
        following={"lead": value},
    )

    window_exprs = [
        zeroifnull(F.sum(value).over(window)),
        lag(value).over(window),
        lead(value).over(window),
    ]
    assert rows(scanned_df, "place", "sum", "lag", "lead") == rows(
        events_df, "place", *window_exprs
    )

    rescanned_df = scan_groups(
        scanned_df, ["key"], ["place"], last_known={"known": value}
    )
    last_non_null = last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert rows(rescanned_df, "place", "known") == rows(
        events_df, "place", last_non_null
    )


def test_duplicate_rows_are_split_and_numbered_consecutively(spark, set_limit):
    set_limit(HOT_KEY_ROWS, 50)
    split_df = split_hot_groups(
        make_df(spark, "key string, place int", [("hot", 1)] * 1000), ["key"], ["place"]
    )
    numbered_df = scan_groups(split_df, ["key"], ["place"], totals={"number": lit(1)})
    assert max(rows(split_df.groupBy(*split_df.columns).count(), "count")) < (100,)
    assert rows(numbered_df, "number") == [(number,) for number in range(1, 1001)]


def test_value_positions_match_sorted_order(spark):
    values = [5, -3, 5, 40, 5, 12, -3]
    values_df = make_df(
        spark, "key string, value int", [(None, value) for value in values]
    )
    positions_df = compute_value_positions(
        values_df, ["key"], "value", floor(col("value") / 10)
    )
    nth_values_df = positions_df.withColumn(
        "n", explode(sequence(lit(0), lit(9)))
    ).filter(contains_position(col("n")))
    assert rows(nth_values_df, "n", "value") == list(enumerate(sorted(values), 1))


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    history = [("a", 1, 9, "x"), ("a", 2, 1, "y"), ("a", 2, 2, None)]
    versions_df = make_df(spark, "id string, day int, serial int, note string", history)
    assert rows(
        latest_per_key(versions_df, "id", ["day", "serial"], first_day=F.min("day"))
    ) == [("a", 2, 2, None, 1)]


def test_top_per_group_and_most_frequent_value(spark):
    counts_df = make_df(
        spark,
        "key int, name string, uses int",
        [(1, None, 9), (1, "b", 3), (1, "a", 3), (2, None, 1)],
    )
    top_df = top_per_group(counts_df, ["key"], [desc("uses"), "name"], 2, "place")
    assert rows(top_df, "key", "place", "name") == [
        (1, 1, None),
        (1, 2, "a"),
        (2, 1, None),
    ]
    assert rows(counts_df.groupBy("key").agg(most_frequent("name", "uses"))) == [
        (1, "a"),
        (2, None),
    ]
