"""Load the code file, a lookup of whether each offense code (``iucr``) is an index offense.

The offense code is a line's first field and the index code is its fourth. Values are not trimmed, padded or
case-normalized. The header is loaded as a regular entry that matches no incident.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from blotter.functions.labels import DEFAULT_INDEX_CODE
from blotter.operators.joins import join_lookup
from blotter.sources.text import read_lines, with_leading_fields
from blotter.workspace import checkpoint

_MAX_REPORTED_ERRORS = 5


class CodeFileError(ValueError):
    """Raised when the code file contains a duplicate code or a line with fewer than four fields."""


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``iucr`` and ``index_code``. The latter is null if and only if the line is too short."""
    parsed = with_leading_fields(lines, ["iucr", "group", "wording", "index_code"])
    return parsed.drop("line", "group", "wording")


def _validate_code_entries(
    lines: DataFrame, edition_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per edition and code, with any validation error in ``problem``."""
    valid_line_count = count("index_code")
    error = when(valid_line_count < count("*"), "too_few_fields").when(
        valid_line_count > 1, "repeated_code"
    )
    by_code = parse_code_lines(lines).groupBy(*edition_keys, "iucr")
    return by_code.agg(F.max("index_code").alias("index_code"), error.alias("problem"))


def load_codes(lines: DataFrame) -> DataFrame:
    """Return the validated ``iucr`` to ``index_code`` lookup. Raise ``CodeFileError`` if any line is invalid.

    The lookup is checkpointed, so a stream keeps its codes even if the file changes or an executor is lost.
    """
    entries = checkpoint(_validate_code_entries(lines))
    errors = (
        entries.filter(col("problem").isNotNull())
        .orderBy("iucr")
        .take(_MAX_REPORTED_ERRORS)
    )
    if errors:
        raise CodeFileError(
            "faulty code file: "
            + ", ".join(f"{row.problem} at {row.iucr!r}" for row in errors)
        )
    return entries.select("iucr", "index_code")


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the code lookup from a text file."""
    return load_codes(read_lines(spark, path))


def with_index_code(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``index_code`` by exact match on ``iucr``, using the default for unmatched incidents."""
    joined = join_lookup(incidents, codes.select("iucr", "index_code"), ["iucr"])
    return joined.withColumn(
        "index_code", coalesce("index_code", lit(DEFAULT_INDEX_CODE))
    )


@dataclass(frozen=True)
class CodeEditions:
    """Code file editions: effective dates, oldest first, and rows of ``valid_from``, ``iucr``, ``index_code``."""

    dates: list[date]
    entries: DataFrame


def load_valid_editions(lines: DataFrame) -> CodeEditions:
    """Load editions from lines with a ``valid_from`` column. An edition with any error is skipped entirely."""
    entries = checkpoint(_validate_code_entries(lines, ["valid_from"]))
    # Safe to collect: there is at most one edition per day.
    error_counts = (
        entries.groupBy("valid_from").agg(count("problem").alias("faults")).collect()
    )
    effective_dates = sorted(
        edition.valid_from for edition in error_counts if not edition.faults
    )
    return CodeEditions(
        effective_dates,
        entries.filter(col("valid_from").isin(effective_dates)).drop("problem"),
    )


def with_effective_edition(
    df: DataFrame, as_of_date: Column, editions: CodeEditions
) -> DataFrame:
    """Add the ``valid_from`` of the edition in effect on ``as_of_date``, and its ``index_code`` for ``iucr``.

    Each is null if there is no match. The edition is resolved by an expression so the lookup can use an equi-join.
    """
    candidate_dates = [
        when(as_of_date >= valid_from, valid_from)
        for valid_from in reversed(editions.dates)
    ]
    with_edition = df.withColumn(
        "valid_from", coalesce(*candidate_dates, lit(None).cast("date"))
    )
    return join_lookup(with_edition, editions.entries, ["valid_from", "iucr"])
