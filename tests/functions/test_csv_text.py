from itertools import product

from pyspark.sql.functions import col, lit

from blotter.functions.csv_text import (
    join_fields,
    parse_flag,
    quote_if_needed,
    split_fields,
)
from blotter.sources.text import with_leading_fields
from tests.support.compare import rows
from tests.support.records import make_df

ALL_SHORT_LINES = [
    "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
]


def reference_split(line):
    split_points = [
        pos
        for pos, char in enumerate(line)
        if char == "," and line[pos:].count('"') % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in zip(
            [-1, *split_points], [*split_points, len(line)], strict=True
        )
    ]


def make_lines_df(spark, lines):
    return make_df(spark, "line string", [(line,) for line in lines])


def test_split_fields_matches_reference_for_all_short_lines(spark):
    split_df = make_lines_df(spark, ALL_SHORT_LINES).select(
        "line", split_fields(col("line"))
    )
    assert dict(rows(split_df)) == {
        line: reference_split(line) for line in ALL_SHORT_LINES
    }


def test_leading_fields_match_prefix_of_full_split(spark):
    heavily_quoted = ["".join(chars) for chars in product(',"', repeat=12)]
    lines = [*ALL_SHORT_LINES, *heavily_quoted, 'a\nb,"c\n,d",e']
    split_df = with_leading_fields(
        make_lines_df(spark, lines), ["first", "second", "third"]
    )
    assert rows(split_df) == [
        (line, *reference_split(line), None, None)[:4] for line in sorted(lines)
    ]


def test_split_fields_handles_very_long_line(spark):
    long_field = '"' + 'é, ""🚓"" ' * 100_000 + '"'
    split_df = make_lines_df(spark, [f"a,{long_field},z"]).select(
        split_fields(col("line"))
    )
    assert split_df.first()[0] == ["a", long_field, "z"]


def test_parse_flag_matches_only_case_insensitive_true(spark):
    flags_df = make_lines_df(
        spark, ["true", "TRUE", "tRuE", "t", "1", "yes", " true", "", "false"]
    )
    assert rows(flags_df.filter(parse_flag(col("line")))) == [
        ("TRUE",),
        ("tRuE",),
        ("true",),
    ]


def test_joined_fields_are_quoted_only_where_needed(spark):
    fields = [" plain ", "a,b", '"q"', None, "", "x\r\ny"]
    line = join_fields(quote_if_needed(lit(field).cast("string")) for field in fields)
    assert spark.range(1).select(line).first()[0] == ' plain ,"a,b","""q""",,,x  y'
