"""Read text files into a single ``line`` column. Large files are read in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    contains,
    get,
    lit,
    replace,
    size,
    split,
    when,
)

from blotter.functions.csv_text import split_fields
from blotter.operators.columns import evaluate_once
from blotter.sources.files import create_file_stream_reader

# Covers a line's first two quoted sections and the text before, between and after them.
_MASKED_SECTIONS = 5
_MASK = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, glob or folder tree."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_line_stream(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all existing and new files in a folder tree."""
    return create_file_stream_reader(spark, bytes_per_batch).text(folder).toDF("line")


def with_leading_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each line's leading CSV fields as the string columns ``field_names``. Missing fields are null.

    Most lines have at most two quoted fields among these. Masking the quoted commas allows a plain split, which is
    twice as fast as ``split_fields``. All other lines fall back to ``split_fields``.
    """
    line = col("line")
    sections = col("_sections")
    tokens = col("_pieces")
    comma = lit(",")
    mask = lit(_MASK)
    can_mask = ~line.contains(_MASK)

    def mask_section(index: int) -> Column:
        section = get(sections, index)
        return replace(section, comma, mask) if index % 2 else section

    def unmask_field(index: int) -> Column:
        text = get("_fields", index)
        return when(
            contains(text, mask) & can_mask, replace(text, mask, comma)
        ).otherwise(text)

    masked_line = concat_ws('"', *map(mask_section, range(_MASKED_SECTIONS)))
    has_all_fields = (size(sections) <= _MASKED_SECTIONS) | (
        size(tokens) > len(field_names)
    )
    use_fast_path = (size(sections) % 2 == 1) & has_all_fields & can_mask
    tokenized = lines.withColumn("_sections", split(line, '"'))
    tokenized = tokenized.withColumn(
        "_pieces", split(masked_line, ",", len(field_names) + 1)
    )
    parsed = evaluate_once(
        tokenized, "_fields", when(use_fast_path, tokens).otherwise(split_fields(line))
    )
    return parsed.select(
        *lines.columns,
        *(unmask_field(index).alias(name) for index, name in enumerate(field_names)),
    )
