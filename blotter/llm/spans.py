"""Helpers for half-open text spans, stored as flat arrays of bounds: start, end, start, end, ..."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, flatten, lit

from blotter.llm.corpus import DOC_KEY_COLUMNS

SPANS_TYPE = "array<struct<start:int,end:int>>"


def full_text_spans(keys: DataFrame) -> DataFrame:
    """Return ``bounds`` covering the entire text, regardless of length, for each document key."""
    return keys.select(*DOC_KEY_COLUMNS, lit([0, 2**31 - 1]).alias("bounds"))


def collect_bounds_per_key(spans_df: DataFrame) -> DataFrame:
    """Collect each document key's distinct ``bounds`` into one flat array, whose size is limited by the text length."""
    return spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
        flatten(collect_set("bounds")).alias("bounds")
    )


def merge_spans(bounds: np.ndarray | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The spans may be unsorted, and None is treated as empty."""
    if bounds is None or not len(bounds):
        return []
    starts = np.sort(bounds[0::2])
    ends = np.sort(bounds[1::2])
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(
            [int(starts[0]), *starts[gaps + 1].tolist()],
            [*ends[gaps].tolist(), int(ends[-1])],
        )
    )


def complement_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the ranges before, between and after the merged spans."""
    return list(
        map(
            slice,
            [0, *(end for _, end in spans)],
            [*(start for start, _ in spans), None],
        )
    )
