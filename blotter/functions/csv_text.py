"""Parsing and formatting for the CSV dialect used by the export and the code file.

Lines are split at each comma followed by an even number of double quotes, and values keep their quotes
and spaces. Spark's CSV reader cannot be used because it strips quotes and repairs unclosed ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    translate,
    when,
)

# Unquoted text and quoted segments. Each match is anchored to the previous one, so splitting takes linear time.
_FIELD_CONTENT_REGEX = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
_FIELD_REGEX = rf"\G({_FIELD_CONTENT_REGEX}),"
# With an odd number of quotes, the first quote is treated as unmatched and the first field extends through it.
_UNBALANCED_LINE_FIELD_REGEX = rf'\G((?:\A[^"]*+")?+{_FIELD_CONTENT_REGEX}),'


def has_balanced_quotes(line: Column) -> Column:
    """Return whether the line has an even number of double quotes."""
    return size(split(line, '"')) % 2 == 1


def split_fields(line: Column) -> Column:
    """Split a line into fields, including empty ones. An empty line yields one empty field."""
    terminated_line = concat(line, lit(","))
    return when(
        has_balanced_quotes(line),
        regexp_extract_all(terminated_line, lit(_FIELD_REGEX)),
    ).otherwise(regexp_extract_all(terminated_line, lit(_UNBALANCED_LINE_FIELD_REGEX)))


def parse_flag(text: Column) -> Column:
    """Return whether ``text`` is ``true``, ignoring case. A cast would also accept ``t``, ``1`` and ``yes``."""
    return lower(text) == "true"


def quote_if_needed(text: Column) -> Column:
    """Quote ``text`` if it contains a comma or a quote, escaping embedded quotes by doubling them."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join fields into a CSV line, replacing nulls with empty fields and line breaks with spaces."""
    line = array_join(array(*fields), ",", null_replacement="")
    return when(
        line.contains("\n") | line.contains("\r"), translate(line, "\r\n", "  ")
    ).otherwise(line)
