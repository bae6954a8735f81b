from datetime import date

import pytest
from pyspark.sql.functions import col

from blotter.sources.codes import (
    CodeFileError,
    read_code_file,
    load_valid_editions,
    with_effective_edition,
    with_index_code,
)
from tests.support.compare import rows
from tests.support.records import make_df


def test_code_file_is_read_verbatim_and_only_once(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        'IUCR,GROUP,WORDING,INDEX\n0110,A,"B, C",I,true\n110,A,B,"I"\n0220,A,B,\n'
    )
    codes_df = read_code_file(spark, str(path))
    path.write_text("changed")
    assert rows(codes_df) == [
        ("0110", "I"),
        ("0220", ""),
        ("110", '"I"'),
        ("IUCR", "INDEX"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("0110,A,B\n", "too_few_fields at '0110'"),
        ("0110,A,B,I\n\n0220,A,B,N\n", "too_few_fields at ''"),
        ("0110,A,B,I\n0110,A,B,I\n", "repeated_code at '0110'"),
    ],
)
def test_invalid_code_file_raises_error(spark, tmp_path, text, complaint):
    path = tmp_path / "codes.csv"
    path.write_text(text)
    with pytest.raises(CodeFileError, match=complaint):
        read_code_file(spark, str(path))


def test_index_code_lookup_uses_exact_match_or_default(spark):
    codes_df = make_df(
        spark,
        "iucr string, index_code string",
        [("0110", "I"), ("0220", "i"), ("0330", None), ("0440", "")],
    )
    expected = {
        "0110": "I",
        "110": "N",
        "0110 ": "N",
        "0220": "i",
        "0330": "N",
        "0440": "",
        None: "N",
    }
    incidents_df = make_df(spark, "iucr string", [(code,) for code in expected])
    assert dict(rows(with_index_code(incidents_df, codes_df))) == expected


def test_invalid_edition_falls_back_to_previous_valid_edition(spark):
    first_date = date(2021, 1, 1)
    invalid_edition_date = date(2022, 1, 1)
    last_date = date(2023, 1, 1)
    edition_rows = [
        (1, first_date, "0110,A,B,I"),
        (2, invalid_edition_date, "0110,A,B,N"),
        (3, invalid_edition_date, "short"),
        (4, last_date, "0220,A,B,I"),
    ]
    editions = load_valid_editions(
        make_df(spark, "offense_code_editions", edition_rows)
    )
    lookup_keys = [
        (day, "0110")
        for day in (
            None,
            date(2020, 12, 31),
            first_date,
            invalid_edition_date,
            last_date,
        )
    ]
    lookup_keys_df = make_df(spark, "day date, iucr string", lookup_keys)
    assert rows(
        with_effective_edition(lookup_keys_df, col("day"), editions),
        "day",
        "valid_from",
        "index_code",
    ) == [
        (None, None, None),
        (date(2020, 12, 31), None, None),
        (first_date, first_date, "I"),
        (invalid_edition_date, first_date, "I"),
        (last_date, last_date, None),
    ]
