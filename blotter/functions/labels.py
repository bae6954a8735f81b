"""Predicates and derived columns for an incident's offense and location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    substr,
    substring,
    unhex,
    upper,
    when,
)

# The index code for serious offenses, and the default for unknown offense codes.
INDEX_OFFENSE = "I"
DEFAULT_INDEX_CODE = "N"


def has_text(col_name: str) -> Column:
    """Return whether the value is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def text_digest(col_name: str) -> Column:
    """Return the SHA-256 digest of the full text, used in its place in shuffles and streaming state."""
    return unhex(sha2(col_name, 256))


def offense_type() -> Column:
    """Return the primary type in uppercase, preserving whitespace."""
    return upper("primary_type")


def is_narcotics() -> Column:
    """Return whether the primary type is NARCOTICS, ignoring case but not whitespace."""
    return offense_type() == "NARCOTICS"


def is_index_offense(col_name: str = "index_code") -> Column:
    """Return whether the incident is an index offense. A null index code yields false."""
    return col(col_name).eqNullSafe(INDEX_OFFENSE)


def is_at_school() -> Column:
    """Return whether the location description contains SCHOOL (case-sensitive substring match)."""
    return col("location_description").contains("SCHOOL")


def school_type() -> Column:
    """Return PRIVATE for schools marked private, PUBLIC for all other schools, and null for other locations."""
    is_private = col("location_description").contains("PRIVATE")
    return when(is_at_school(), when(is_private, "PRIVATE").otherwise("PUBLIC"))


def is_digits(col_name: str, min_len: int, max_len: int | None = None) -> Column:
    """Return whether the value consists of ``min_len`` to ``max_len`` ASCII digits.

    ``max_len`` defaults to ``min_len``. A null value yields false.
    """
    return coalesce(
        col(col_name).rlike(rf"\A[0-9]{{{min_len},{max_len or min_len}}}\z"), lit(False)
    )


def has_valid_district() -> Column:
    """Return whether the district is exactly three digits. A null district yields false."""
    return is_digits("district", 3)


def has_numbered_block() -> Column:
    """Return whether the block has the format ``047XX S MAIN ST``: three digits, XX, a space and a street."""
    return col("block").rlike(r"(?s)\A[0-9]{3}XX .")


def block_number() -> Column:
    """Extract the number from a numbered block, e.g. 47 from ``047XX S MAIN ST``."""
    return substring("block", 1, 3).try_cast("int")


def street() -> Column:
    """Extract the street from a numbered block, e.g. ``S MAIN ST`` from ``047XX S MAIN ST``."""
    return substr(col("block"), lit(7))
