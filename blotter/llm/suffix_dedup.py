"""Remove every byte substring of a given length that occurs more than once in the corpus, using suffix arrays.

Column-wise construction works best on many short strings on one machine, so Spark first builds such collections:

1. Split each text into overlapping *chunks*: runs of windows with the same minimizer, the minimum n-gram hash in
   the window. Identical windows have identical minimizers, so chunks with different minimizers never match.
2. Drop chunks whose minimizer occurs only once, and deduplicate identical chunks, keeping their counts.
3. Index the rest with ``piece_index``, in small collections that keep all chunks of a minimizer together.
4. If a minimizer has too many chunks for one collection, split them again using minimizers of longer n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)

from blotter.llm.batches import apply_text_udf
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_decisions,
    find_exact_duplicates,
    select_keyed_texts,
    let,
    text_or_empty,
)
from blotter.llm.piece_index import NO_ANCHOR, ChunkIndexer
from blotter.llm.spans import (
    SPANS_TYPE,
    collect_bounds_per_key,
    merge_spans,
    complement_slices,
    full_text_spans,
)
from blotter.workspace import scratch_tables, materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The two halves of the 128-bit hash of a chunk's bytes.
_CHUNK_HASH_COLUMNS = ["piece_high", "piece_low"]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    max_pieces: int = 8192,
    rounds_per_pass: int = 16,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matching uses the original
    text and never crosses documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged half-open ranges) and
    ``kept_bytes``, which may contain partial UTF-8 characters. Nothing is removed from null or shorter texts.
    IDs are ignored, so duplicate rows count as repeats of each other.

    ``max_pieces`` limits the chunks per minimizer held in a task's memory, and ``rounds_per_pass`` is the number of
    BWT columns inserted before the indexes are written out and read back. Neither affects the result.
    """
    if min(length, max_pieces, rounds_per_pass) < 1:
        raise ValueError("length, max_pieces and rounds_per_pass must be positive")
    texts_df = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    finder = _RepeatFinder(
        length,
        gram=-(-length // 3),
        max_pieces=max_pieces,
        rounds_per_pass=rounds_per_pass,
    )
    removals_df = finder.repeated_spans(texts_df, find_exact_duplicates(texts_df))

    def apply_removals(decision: Column) -> Column:
        result_schema = f"struct<n_bytes:long,n_removed:long,removed_spans:{SPANS_TYPE},kept_bytes:binary>"
        return apply_text_udf(
            partial(_remove_spans, length),
            result_schema,
            text_or_empty(),
            decision["bounds"],
        )

    return apply_decisions(docs, removals_df, apply_removals)


@dataclass(frozen=True)
class _RepeatFinder:
    """Finds repeated windows of ``length`` bytes, chunking texts by minimizers over n-grams of ``gram`` bytes."""

    length: int
    gram: int
    max_pieces: int
    rounds_per_pass: int

    def repeated_spans(
        self, texts_df: DataFrame, duplicates_df: DataFrame | None = None
    ) -> DataFrame:
        """Return, per document key, the ``bounds`` of spans repeated within the text or shared with a different text.

        Exact duplicates (from ``find_exact_duplicates``) are marked as fully repeated, and only the first is searched.
        """
        with scratch_tables(texts_df.sparkSession, "suffixes") as store:
            candidates_df = self._shared_pieces(texts_df)
            if duplicates_df is not None:
                candidates_df = candidates_df.join(
                    duplicates_df.filter(col("key_id") > col("first_id")),
                    DOC_KEY_COLUMNS,
                    "left_anti",
                )
            chunks_df = store(
                _extract_chunks(texts_df.join(candidates_df, DOC_KEY_COLUMNS))
            )
            unique_chunks_df = chunks_df.groupBy(
                *_CHUNK_HASH_COLUMNS, "minimizer", "anchor", "piece"
            ).agg(count("*").alias("copies"))
            repeats_df = self._search_pieces(store(unique_chunks_df), store)

            absolute_bounds = transform("bounds", lambda bound: bound + col("start"))
            spans_df = chunks_df.join(repeats_df, _CHUNK_HASH_COLUMNS).select(
                *DOC_KEY_COLUMNS, absolute_bounds.alias("bounds")
            )
            if duplicates_df is not None:
                spans_df = spans_df.union(full_text_spans(duplicates_df))
            return materialize(collect_bounds_per_key(spans_df), "repeated-spans")

    def _shared_pieces(self, texts_df: DataFrame) -> DataFrame:
        """Return each text's chunks (``pieces``) whose minimizer also occurs elsewhere. Identical texts count once."""
        with scratch_tables(texts_df.sparkSession, "minimizers") as store:
            result_schema = "struct<minimizer:array<long>,start:array<int>,size:array<int>,anchor:array<int>>"
            chunked_df = store(
                texts_df.select(
                    *DOC_KEY_COLUMNS,
                    apply_text_udf(self._cut, result_schema, col("text")).alias("cut"),
                )
            )
            chunks_df = chunked_df.select(
                *DOC_KEY_COLUMNS,
                inline(
                    arrays_zip("cut.minimizer", "cut.start", "cut.size", "cut.anchor")
                ),
            )
            location_hash = xxhash64("key_text", "start")
            is_shared = bool_or(col("anchor") == NO_ANCHOR) | (
                F.min(location_hash) != F.max(location_hash)
            )
            minimizers_df = (
                chunks_df.groupBy("minimizer")
                .agg(is_shared.alias("is_shared"))
                .filter("is_shared")
            )
            shared_df = chunks_df.join(
                store(minimizers_df.select("minimizer")), "minimizer"
            )
            chunk_set = collect_set(struct("minimizer", "start", "size", "anchor"))
            return materialize(
                shared_df.groupBy(*DOC_KEY_COLUMNS).agg(chunk_set.alias("pieces")),
                "shared-pieces",
            )

    def _search_pieces(
        self, unique_chunks_df: DataFrame, store: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the ``bounds`` of the repeated spans in each distinct chunk, omitting chunks without repeats."""
        # A duplicated chunk is fully repeated. It is indexed only so that non-duplicated chunks can match against it.
        full_repeats_df = unique_chunks_df.filter(col("copies") > 1).select(
            *_CHUNK_HASH_COLUMNS, array(lit(0), F.length("piece"))
        )
        groups_df = unique_chunks_df.groupBy("minimizer").agg(
            count("*").alias("pieces"), F.min("copies").alias("fewest")
        )
        pending_df = store(
            unique_chunks_df.join(
                store(groups_df.filter(col("fewest") == 1)), "minimizer"
            )
        )
        # Once the minimizer spans a full window, distinct chunks share it only on a hash collision.
        is_skewed = (col("pieces") > self.max_pieces) & lit(self.gram < self.length)

        indexer = ChunkIndexer(self.length, self.rounds_per_pass)
        # In periodic text a chunk merges runs starting up to ``length - gram`` apart, and the last can extend as far again.
        max_chunk_bytes = 3 * self.length - 2 * self.gram
        repeats_df = indexer.repeats(
            pending_df.filter(~is_skewed), max_chunk_bytes, store
        ).union(full_repeats_df)
        skewed_df = (
            pending_df.filter(is_skewed)
            .select(*_CHUNK_HASH_COLUMNS, "piece")
            .toDF(*DOC_KEY_COLUMNS, "text")
        )
        if skewed_df.isEmpty():
            return repeats_df
        return repeats_df.union(
            replace(
                self, gram=self.length - (self.length - self.gram) // 6
            ).repeated_spans(skewed_df)
        )

    def _cut(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return each chunk's minimizer, start, size and anchor (the minimizer's offset within the chunk)."""
        ngrams_per_window = self.length - self.gram + 1
        if len(text) < self.length:
            return [], [], [], []
        hashes = _hash_ngrams(text, self.gram)
        # Pack the position into the low 32 bits of each hash, so one minimum gives both and ties go to the leftmost.
        window_min = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, ngrams_per_window):
            window_min = np.minimum(window_min[:-step], window_min[step:])
        starts = np.flatnonzero(
            np.concatenate([[True], window_min[1:] != window_min[:-1]])
        )
        minimizers = hashes[window_min[starts].astype(np.uint32)]
        # In periodic text the same minimizer recurs every period. Split those runs only to limit the chunk size.
        is_chunk_start = np.concatenate(
            [
                [True],
                (minimizers[1:] != minimizers[:-1])
                | (np.diff(starts // ngrams_per_window) > 0),
            ]
        )
        starts = starts[is_chunk_start]
        last_starts = np.append(starts[1:], len(window_min)) - 1
        sizes = (last_starts - starts + self.length).astype(np.int32)
        anchors = np.where(
            window_min[starts] == window_min[last_starts],
            window_min[starts].astype(np.uint32) - starts,
            NO_ANCHOR,
        )
        return (
            minimizers[is_chunk_start].view(np.int64),
            starts.astype(np.int32),
            sizes,
            anchors.astype(np.int32),
        )


def _extract_chunks(candidates_df: DataFrame) -> DataFrame:
    """Return one row per chunk with its bytes and hash. Slicing before exploding keeps the full text out of each row."""

    def slice_chunks(text: Column) -> Column:
        return transform(
            "pieces",
            lambda chunk: chunk.withField(
                "piece", substring(text, chunk["start"] + 1, chunk["size"])
            ),
        )

    # Reading a binary column copies it, so bind it once per text to avoid a copy per chunk.
    chunks_df = candidates_df.select(
        *DOC_KEY_COLUMNS, inline(let(col("text"), slice_chunks))
    ).drop("size")
    return chunks_df.withColumns(
        {name: xxhash64(lit(name), "piece") for name in _CHUNK_HASH_COLUMNS}
    )


def _hash_ngrams(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes at each position by repeatedly combining the hashes of shorter substrings."""
    width = min(8, 2 ** (ngram_size.bit_length() - 1))
    hashes = (
        np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=(1,)).astype(
            np.uint64
        )
        * _HASH_MULTIPLIER
    )
    for step in _doubling_steps(width, ngram_size):
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(32))) * _HASH_MULTIPLIER + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to grow each element's window to ``target_width``."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _remove_spans(
    length: int, text: bytes, bounds: np.ndarray | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    spans = (
        merge_spans(np.minimum(bounds, len(text)))
        if bounds is not None and len(text) >= length
        else []
    )
    kept_bytes = b"".join(text[part] for part in complement_slices(spans))
    return len(text), len(text) - len(kept_bytes), spans, kept_bytes
