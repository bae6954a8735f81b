"""Helpers for applying Python functions to Arrow batches of text in slices of bounded byte size."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 2 * 1024 * 1024

_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’…–—·。、，！？：；（）「」"


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices, each with at most ``SLICE_BYTES`` of text excluding its last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def apply_slice_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to arrays of ``text`` and ``extra_cols``, one slice at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    add_library_to_worker_path(SparkSession.active())
    args_struct = struct(
        *(column.alias(f"argument{i}") for i, column in enumerate((text, *extra_cols)))
    )
    return arrow_udf(apply_to_slices, return_type)(args_struct)


def apply_text_udf(
    func: Callable[..., Any], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each row, passing ``text`` as bytes and array-typed ``extra_cols`` as NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *map(as_objects, arrays)), arrow_type, size=len(arrays[0])
        )

    return apply_slice_udf(apply_to_rows, return_type, text.cast("binary"), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library importable on the workers."""
    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location to the workers' ``PYTHONPATH`` in case it is not installed on their hosts."""
    worker_env = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def as_objects(array: pa.Array) -> list:
    """Convert an Arrow array to Python objects, much faster than ``to_pylist``. List values become NumPy arrays."""
    return array.to_numpy(zero_copy_only=False).tolist()


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split valid UTF-8 texts on whitespace into lowercase words, stripping surrounding punctuation.

    Each distinct raw token is normalized once, so the vocabulary may contain duplicates.
    """
    token_lists = pc.utf8_split_whitespace(texts)
    encoded_tokens = pc.dictionary_encode(token_lists.flatten())
    vocabulary = pc.utf8_trim(pc.utf8_lower(encoded_tokens.dictionary), _PUNCTUATION)
    codes = encoded_tokens.indices.to_numpy()
    nonempty = np.flatnonzero(pc.binary_length(vocabulary).to_numpy().take(codes))
    return TokenizedTexts(
        vocabulary,
        codes.take(nonempty),
        np.searchsorted(nonempty, token_lists.offsets.to_numpy()),
    )
