import pytest
from pyspark.errors import SparkRuntimeException

from blotter.sources.messages import (
    classify_messages,
    decode_valid_messages,
    with_properties,
)
from tests.support.compare import rows
from tests.support.records import make_df, make_message, make_payload

# These payloads are intentionally malformed.
NON_OBJECT_PAYLOADS = [
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    f"[{make_payload()}]",
    make_payload()[:-1],
    make_payload().replace('"', "'"),
    make_payload() + " x",
    make_payload() + "}",
    make_payload() + "]",
    make_payload() + make_payload(),
    make_payload() + "," + make_payload(),
    make_payload() + ',"more":{}',
    make_payload()[:-1] + ",}",
    make_payload()[:-1] + ',"X":NaN}',
    make_payload()[:-1] + ',"X":007}',
    make_payload()[:-1] + ',"X":"raw\ttab"}',
    make_payload()[:-1] + ',"X":"\\q"}',
    make_payload()[:-1] + "/* note */}",
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "incident_messages",
        [make_message(i, "2023-01-11", payload) for i, payload in enumerate(payloads)],
    )


def test_invalid_messages_get_first_matching_reason(spark):
    expected = {
        None: "no_payload",
        "": "no_payload",
        **dict.fromkeys(NON_OBJECT_PAYLOADS, "not_json_object"),
        "{}": "bad_date",
        make_payload(Date=None, Arrest=None): "bad_date",
        make_payload(Date=1673352000): "bad_date",
        make_payload(without=["Date"], date="2023-01-10 12:00:00"): "bad_date",
        make_payload(
            without=["Date"], Inner={"Date": "2023-01-10 12:00:00"}
        ): "bad_date",
        make_payload(Arrest=None): "missing_field",
        make_payload(without=["Domestic"]): "missing_field",
        make_payload(without=["Primary_Type"], primary_type="THEFT"): "missing_field",
    }
    assert (
        dict(
            rows(
                classify_messages(make_messages_df(spark, expected)),
                "payload",
                "reason",
            )
        )
        == expected
    )


def test_valid_json_edge_cases_are_accepted(spark):
    payloads = [
        f" \n{make_payload()}\t\r\n",
        make_payload(Description='a } and a "], too'),
        make_payload(Inner={"deep": [{"er": {}}]}, fault="none"),
        make_payload(without=["ID", "District"], Primary_Type=""),
    ]
    assert decode_valid_messages(make_messages_df(spark, payloads)).count() == len(
        payloads
    )


def test_decoding_casts_numbers_to_strings_and_accepts_string_booleans(spark):
    payloads = [
        make_payload(ID=7, District=12345678901234567890, Arrest="TRUE", Domestic=True),
        make_payload(ID=' é"\n🚓', without=["District"], Arrest=1, Domestic="yes"),
    ]
    assert rows(
        decode_valid_messages(make_messages_df(spark, payloads)),
        "message_id",
        "id",
        "district",
        "arrest",
        "domestic",
    ) == [
        (0, "7", "12345678901234567890", True, True),
        (1, ' é"\n🚓', None, False, False),
    ]


def test_properties_are_extracted_only_from_valid_json_objects(spark):
    assert rows(
        with_properties(
            make_messages_df(spark, ["{}", *NON_OBJECT_PAYLOADS, None, ""])
        ),
        "message_id",
    ) == [(0,)]


def test_strict_mode_error_identifies_invalid_message(spark):
    assert rows(
        classify_messages(make_messages_df(spark, [make_payload()]), strict=True),
        "reason",
    ) == [(None,)]
    with pytest.raises(SparkRuntimeException, match="message 1 is invalid: bad_date"):
        classify_messages(
            make_messages_df(spark, [make_payload(), "{}"]), strict=True
        ).collect()
