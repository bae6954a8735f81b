"""Column expressions for timestamps without a time zone.

Incident times are local wall-clock times, so they are ``timestamp_ntz`` throughout. Spark's
``date_format``, ``date_trunc`` and ``timestampdiff`` convert such values through the session time zone and
shift those that fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Export timestamp, e.g. 01/31/2023 09:05:00 PM. Every number except the year may be a single digit.
_EXPORT_TIME_REGEX = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) ((?:0?[1-9]|1[0-2]):\d\d?:\d\d?) [AaPp][Mm]\z"
)
_PADDED_EXPORT_TIME_LENGTH = len("01/31/2023 09:05:00 PM")

# Message timestamp, e.g. 2023-01-31 21:05:00.
_MESSAGE_TIME_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    """Return 1970-01-01 00:00 as a ``timestamp_ntz`` literal."""
    return start_of_day(date(1970, 1, 1))


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, _microsecond_interval())


def epoch_micros(time: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(epoch(), time)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond double precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bucket_ids_between(start: Column, end: Column, bucket_size: int) -> Column:
    """Return the ids of the buckets covering ``[start, end]``, where bucket 0 covers ``[0, bucket_size - 1]``."""
    return sequence(floor_div(start, bucket_size), floor_div(end, bucket_size))


def to_instant(time: Column) -> Column:
    """Convert ``time`` to an instant, interpreting it as UTC. Watermarks do not support ``timestamp_ntz``."""
    return timestamp_micros(epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert ``instant`` to its UTC wall-clock time as ``timestamp_ntz``."""
    return epoch() + _microsecond_interval() * unix_micros(instant)


def truncate_to_day(col_name: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(truncate_to_day(col_name), "month")


def parse_export_time(text: Column) -> Column:
    """Parse an export timestamp, returning null unless all of ``text`` is a valid timestamp.

    Reordering to year-first and casting is much faster than parsing with the pattern ``M/d/yyyy h:m:s a``.
    """
    month = text.substr(1, 2)
    day = text.substr(4, 2)
    year = text.substr(7, 4)
    hms = text.substr(11, 9)
    unadjusted_ts = (
        when(
            octet_length(text) == _PADDED_EXPORT_TIME_LENGTH,
            concat(concat_ws("-", year, month, day), hms),
        )
        .otherwise(regexp_replace(text, _EXPORT_TIME_REGEX, "$3-$1-$2 $4"))
        .try_cast("timestamp_ntz")
    )
    is_pm = text.contains("P") | text.contains("p")
    is_hour_12 = text.contains(" 12:")
    half_day_offset = is_pm.cast("int") - is_hour_12.cast("int")
    return when(
        text.rlike(_EXPORT_TIME_REGEX),
        unadjusted_ts + half_day_offset * lit(timedelta(hours=12)),
    )


def parse_message_time(text: Column) -> Column:
    """Parse a message timestamp, returning null unless all of ``text`` is a valid timestamp."""
    return when(text.rlike(_MESSAGE_TIME_REGEX), text.try_cast("timestamp_ntz"))


def format_export_time(time: Column) -> Column:
    """Format ``time`` as an export timestamp, zero-padded and without fractional seconds."""
    iso, hour = time.cast("string"), F.hour(time)
    date_part = concat_ws("/", iso.substr(6, 2), iso.substr(9, 2), iso.substr(1, 4))
    hms = concat(lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0"), iso.substr(14, 6))
    return concat(date_part, lit(" "), hms, when(hour < 12, " AM").otherwise(" PM"))


def format_window_bound(time: Column) -> Column:
    """Format a whole-second timestamp as ISO 8601, e.g. 2023-01-05T00:00:00.000Z."""
    return concat(replace(time.cast("string"), lit(" "), lit("T")), lit(".000Z"))
