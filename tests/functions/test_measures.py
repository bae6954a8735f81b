import math

from pyspark.sql.functions import col, expr, lit

from blotter.functions import measures
from blotter.functions.labels import school_type
from tests.support.compare import rows
from tests.support.records import at, make_df


def test_percentages_are_rounded_half_up(spark):
    pairs = [(part, total) for total in range(1, 201) for part in range(total + 1)]
    counts_df = make_df(spark, "part bigint, total bigint", pairs)
    result = rows(counts_df.select("*", measures.percentage(col("part"), col("total"))))
    assert result == sorted(
        (part, total, math.floor(part / total * 10000 + 0.5) / 100)
        for part, total in pairs
    )
    assert (23, 160, 14.38) in result


def test_percentage_is_zero_when_total_is_zero(spark):
    assert spark.range(1).select(measures.percentage(lit(0), lit(0))).first()[0] == 0.0


def test_rate_columns_count_only_matching_incidents(spark):
    incidents_df = make_df(
        spark,
        "arrest boolean, domestic boolean, index_code string, primary_type string",
        [
            (True, True, "I", "Narcotics"),
            (True, False, "i", "NARCOTICS "),
            (True, True, "I ", "X"),
            (None,) * 4,
        ],
    )
    assert rows(
        incidents_df.agg(*measures.count_incidents()).select(*measures.rate_columns())
    ) == [(4, 75.0, 50.0, 25.0, 25.0)]


def test_format_report_line(spark):
    report_df = make_df(
        spark, "window_start timestamp_ntz, district string", [(at("2023-01-05"), None)]
    ).withColumns(
        {
            "window_end": expr("window_start + INTERVAL 7 DAYS"),
            "total_crimes": lit(24),
            "pct_arrests": lit(0.0),
            "pct_domestic": lit(12.5),
            "pct_index": lit(33.33),
            "pct_narcotics": lit(100.0),
        }
    )
    assert report_df.select(measures.format_report_line()).first()[0] == (
        "[2023-01-05T00:00:00.000Z : 2023-01-12T00:00:00.000Z] null : totalCrimes=24, percentageArrests=0.0, "
        "percentageDomestic=12.5, percentageFBI=33.33, percentageNarcotics=100.0"
    )


def test_school_type_classifies_locations(spark):
    expected = {
        "SCHOOL BUS": "PUBLIC",
        "PRESCHOOL, private": "PUBLIC",
        "PRIVATE SCHOOL": "PRIVATE",
        "PRIVATE school": None,
        None: None,
    }
    locations_df = make_df(
        spark, "location_description string", [(location,) for location in expected]
    )
    assert dict(rows(locations_df.select("*", school_type()))) == expected
