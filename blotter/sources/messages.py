"""Convert between JSON messages and typed incidents.

A message is valid if its ``payload`` is a single standard JSON object whose Date is a valid timestamp and whose
Primary_Type, Arrest and Domestic are not null. Property names are case-sensitive. Unknown properties are
ignored and missing ones are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    greatest,
    isnotnull,
    isnull,
    lit,
    raise_error,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from blotter.functions.clock import MESSAGE_TIME_FORMAT, parse_message_time
from blotter.functions.csv_text import parse_flag
from blotter.functions.labels import has_text
from blotter.operators.columns import evaluate_once
from blotter.schemas import (
    ARRIVAL_ORDER,
    INCIDENT_COLUMNS,
    INCIDENT_TYPES,
    MESSAGE_PROPERTIES,
    REQUIRED_COLUMNS,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first JSON value in ``text``, since ``from_json`` ignores trailing content.

    Fast path: the only closing brace is the last character. Otherwise, wrap the text in a JSON array with its own
    hash appended as a sentinel. The sentinel is the second element only if there is no trailing content.
    """
    ends_at_first_brace = text.startswith("{") & (get(split(text, r"\}", 2), 1) == "")
    sentinel = xxhash64(text).cast("string")
    second_element = get_json_object(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "$[1]"
    )
    return when(ends_at_first_brace, True).otherwise(second_element == sentinel)


def _with_parsed_payload(messages: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` with ``schema`` into a ``_parsed`` column. Use ``_is_parsed`` to check that it succeeded."""
    parsed = from_json(text, f"{schema}, fault string", _STRICT_JSON_OPTIONS)
    return evaluate_once(
        messages, "_parsed", when(_has_no_trailing_content(col("payload")), parsed)
    )


def _is_parsed() -> Column:
    return isnotnull("_parsed") & isnull("_parsed.fault")


def with_properties(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload is a single JSON object, valid incident or not, and add a ``properties`` map."""
    wrapped_payload = concat(lit('{"properties":'), "payload", lit("}"))
    parsed = _with_parsed_payload(
        messages, wrapped_payload, "properties map<string, variant>"
    )
    return (
        parsed.filter(_is_parsed())
        .select(*messages.columns, "_parsed.properties")
        .dropna(subset=["properties"])
    )


def classify_messages(
    messages: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS, strict: bool = False
) -> DataFrame:
    """Add the incident ``columns`` and a rejection ``reason`` (null for valid messages).

    Selecting fewer columns speeds up decoding; the whole payload is validated either way.
    If ``strict`` is set, an invalid message fails the query.
    """
    columns_to_parse = [
        column
        for column in INCIDENT_COLUMNS
        if column in columns or column in REQUIRED_COLUMNS
    ]
    # Read every property as a string to accept both true and "true" for flags, and both 7 and "7" for IDs.
    schema = ", ".join(
        f"{MESSAGE_PROPERTIES[column]} string" for column in columns_to_parse
    )
    raw_values = {
        column: col(f"_parsed.{MESSAGE_PROPERTIES[column]}")
        for column in columns_to_parse
    }
    parsers = {
        "string": lambda text: text,
        "timestamp_ntz": parse_message_time,
        "boolean": parse_flag,
    }
    typed_values = {
        column: parsers[INCIDENT_TYPES[column]](text)
        for column, text in raw_values.items()
    }
    reason = (
        when(~has_text("payload"), "no_payload")
        .when(~_is_parsed(), "not_json_object")
        .when(isnull("occurred_at"), "bad_date")
        .when(
            greatest(*(isnull(raw_values[column]) for column in REQUIRED_COLUMNS)),
            "missing_field",
        )
    )
    if strict:
        error_message = format_string("message %d is invalid: %s", "message_id", reason)
        reason = when(reason.isNotNull(), raise_error(error_message)).cast("string")
    parsed = _with_parsed_payload(messages, col("payload"), schema)
    with_event_time = evaluate_once(
        parsed, "occurred_at", typed_values.pop("occurred_at")
    )
    return with_event_time.withColumns(typed_values).select(
        *messages.columns, *columns, reason.alias("reason")
    )


def decode_valid_messages(
    messages: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Return one incident per valid message, with the other input columns first. Duplicate rows and IDs are kept."""
    return (
        classify_messages(messages, columns)
        .filter(col("reason").isNull())
        .drop("payload", "reason")
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be decoded, unchanged, with their rejection ``reason``."""
    return classify_messages(messages, columns=()).filter(col("reason").isNotNull())


def get_incident_revisions(
    messages: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Return ``id``, the other ``columns`` and the arrival order columns for valid messages with an incident ID."""
    columns = ["id", *(column for column in columns if column != "id")]
    return (
        decode_valid_messages(messages, columns)
        .filter(has_text("id"))
        .select(*columns, *ARRIVAL_ORDER)
    )


def encode_message_payload() -> Column:
    """Serialize an incident as a single-line JSON object, omitting null properties."""
    properties = (
        col(column).alias(name) for column, name in MESSAGE_PROPERTIES.items()
    )
    return to_json(
        struct(*properties),
        {"timestampNTZFormat": MESSAGE_TIME_FORMAT, "ignoreNullFields": "true"},
    )
