from datetime import timedelta

from pyspark.sql.functions import col

from blotter.functions import clock
from tests.support.compare import rows
from tests.support.records import at, make_df


def apply(spark, func, data_type, values):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(rows(input_df.select("value", func(col("value")).alias("result"))))


def test_parse_export_time_parses_valid_timestamps(spark):
    expected = {
        "01/31/2023 09:05:00 PM": at("2023-01-31 21:05"),
        "1/2/2022 3:4:5 pm": at("2022-01-02 15:04:05"),
        "12/12/2022 12:12:12 AM": at("2022-12-12 00:12:12"),
        "12/31/2022 12:00:00 pM": at("2022-12-31 12:00"),
        "12/31/9999 11:59:59 PM": at("9999-12-31 23:59:59"),
        "02/29/2024 01:12:00 AM": at("2024-02-29 01:12"),
        "03/12/2023 02:30:00 AM": at("2023-03-12 02:30"),
    }
    assert apply(spark, clock.parse_export_time, "string", expected) == expected


def test_parse_export_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        "02/29/2023 01:00:00 AM",
        "13/01/2023 01:00:00 AM",
        "00/01/2023 01:00:00 AM",
        "01/02/2022 13:04:05 PM",
        "01/02/2022 00:04:05 AM",
        "01/02/2022 03:60:05 AM",
        "01/02/2022 03:04:60 AM",
        "01/02/22 03:04:05 AM",
        "01/02/2022 03:04:05",
        " 01/02/2022 03:04:05 AM",
        "01/02/2022 03:04:05 AM\n",
        "٠١/02/2022 03:04:05 AM",
        "2022-01-02 03:04:05",
        "",
        None,
    ]
    assert apply(
        spark, clock.parse_export_time, "string", invalid_inputs
    ) == dict.fromkeys(invalid_inputs)


def test_parse_message_time_requires_exact_format(spark):
    invalid_inputs = [
        "2023-1-05 10:00:00",
        "2023-01-05T10:00:00",
        "2023-01-05 10:00:00.0",
        "2023-02-30 10:00:00",
    ]
    invalid_inputs += ["2023-01-05 24:00:00", "2023-01-05 10:00:00 ", "2023-01-05"]
    expected = {
        "2023-03-12 02:30:00": at("2023-03-12 02:30"),
        **dict.fromkeys(invalid_inputs),
    }
    assert apply(spark, clock.parse_message_time, "string", expected) == expected


def test_format_export_time_handles_every_hour_and_drops_fractional_seconds(spark):
    timestamps = [
        at("2023-03-12 00:07:08.999999") + timedelta(hours=hour) for hour in range(24)
    ]
    expected = {ts: f"{ts:%m/%d/%Y %I:%M:%S %p}" for ts in timestamps}
    assert (
        apply(spark, clock.format_export_time, "timestamp_ntz", timestamps) == expected
    )


def test_instant_round_trip_preserves_timestamps_in_dst_gaps_and_overlaps(spark):
    timestamps = [
        at("2023-03-12 02:30"),
        at("2023-11-05 01:30"),
        at("1969-12-31 23:59:59.999999"),
    ]
    round_tripped = apply(
        spark,
        lambda ts: clock.from_instant(clock.to_instant(ts)),
        "timestamp_ntz",
        timestamps,
    )
    assert round_tripped == {ts: ts for ts in timestamps}


def test_floor_div_matches_python_floor_division(spark):
    numbers = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    quotients = apply(
        spark, lambda number: clock.floor_div(number, 7), "bigint", numbers
    )
    assert quotients == {number: number // 7 for number in numbers}
