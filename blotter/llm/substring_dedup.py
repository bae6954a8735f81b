"""Remove passages that also occur in an earlier document, using difference-cover anchors to find them.

A difference cover modulo ``v`` is a set of residues such that any two positions can be shifted onto the cover by
the same offset, less than ``v``. Two texts that share a window therefore also share an *anchor*, a shorter word
n-gram that starts on the cover in both. Only anchors are hashed and shuffled for the whole corpus: 6 of every
31 positions for 50-word windows. Shared anchors are then extended to the windows that contain them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    inline,
    posexplode,
)

from blotter.llm.batches import apply_text_udf
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_decisions,
    find_exact_duplicates,
    select_keyed_texts,
    text_or_empty,
)
from blotter.llm.spans import (
    SPANS_TYPE,
    collect_bounds_per_key,
    merge_spans,
    complement_slices,
    full_text_spans,
)
from blotter.workspace import scratch_tables, materialize

# Perfect difference sets, keyed by modulus. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


def remove_repeated_passages(docs: DataFrame, window_size: int = 50) -> DataFrame:
    """Remove every sequence of ``window_size`` words that also occurs in a document with a lower ID.

    Words are split on ASCII whitespace, and windows of the original text are matched exactly by 128-bit hash.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of word indices) and ``kept_text``, the
    remaining words joined by single spaces. No words are removed from null texts or texts shorter than the window.
    Rows with the same ID, including duplicate rows, are not deduplicated against each other.
    """
    if window_size < 1:
        raise ValueError("window must be at least one word")
    # A longer period gives fewer but shorter anchors, which produce more false-positive matches.
    matcher = _AnchorMatcher(
        window_size,
        max(period for period in DIFFERENCE_COVERS if period - 1 <= 0.6 * window_size),
    )
    texts_df = select_keyed_texts(docs)
    # Later exact duplicates add no new matches, so exclude them from the search and remove all their windows.
    duplicates_df = (
        find_exact_duplicates(texts_df)
        .filter(col("key_id") > col("first_id"))
        .select(*DOC_KEY_COLUMNS)
    )
    with scratch_tables(docs.sparkSession, "passages") as store:
        candidates_df = _find_shared_anchors(texts_df, matcher).join(
            duplicates_df, DOC_KEY_COLUMNS, "left_anti"
        )
        windows_df = store(
            _extend(texts_df.join(candidates_df, DOC_KEY_COLUMNS), matcher)
        )
        repeats_df = windows_df.join(
            store(_min_doc_id_per_window(windows_df)), ["high", "low"]
        ).filter(col("key_id") > col("first_id"))
        spans_df = full_text_spans(duplicates_df).union(
            repeats_df.select(
                *DOC_KEY_COLUMNS, array("start", col("start") + window_size)
            )
        )
        removals_df = materialize(collect_bounds_per_key(spans_df), "passage-removals")

    def apply_removals(decision: Column) -> Column:
        result_schema = f"struct<n_words:long,n_removed:long,removed_spans:{SPANS_TYPE},kept_text:binary>"
        return apply_text_udf(
            matcher.remove, result_schema, text_or_empty(), decision["bounds"]
        )

    return apply_decisions(docs, removals_df, apply_removals).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def _find_shared_anchors(texts_df: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    """Return the indices of each document's ``anchors`` that also occur in a different text."""
    with scratch_tables(texts_df.sparkSession, "anchors") as store:
        hashes_df = store(
            texts_df.select(
                *DOC_KEY_COLUMNS,
                apply_text_udf(matcher.anchors, "array<long>", col("text")).alias(
                    "hashes"
                ),
            )
        )
        anchors_df = hashes_df.select(
            *DOC_KEY_COLUMNS, posexplode("hashes").alias("number", "anchor")
        )
        groups_df = anchors_df.groupBy("anchor").agg(
            (F.min("key_text") != F.max("key_text")).alias("is_shared")
        )
        shared_df = anchors_df.join(
            store(groups_df.filter("is_shared").select("anchor")), "anchor"
        )
        return materialize(
            shared_df.groupBy(*DOC_KEY_COLUMNS).agg(
                collect_set("number").alias("anchors")
            ),
            "shared-anchors",
        )


def _extend(candidates_df: DataFrame, matcher: _AnchorMatcher) -> DataFrame:
    result_schema = "struct<start:array<int>,high:array<long>,low:array<long>>"
    windows_df = candidates_df.select(
        *DOC_KEY_COLUMNS,
        apply_text_udf(
            matcher.windows, result_schema, col("text"), col("anchors")
        ).alias("found"),
    )
    return windows_df.select(
        *DOC_KEY_COLUMNS, inline(arrays_zip("found.start", "found.high", "found.low"))
    )


def _min_doc_id_per_window(windows_df: DataFrame) -> DataFrame:
    """Return the minimum ID per repeated window. Comparing against it avoids a pairwise join on common passages."""
    id_ranges_df = windows_df.groupBy("high", "low").agg(
        F.min("key_id").alias("first_id"), F.max("key_id").alias("last_id")
    )
    return id_ranges_df.filter(col("first_id") < col("last_id")).drop("last_id")


@dataclass(frozen=True)
class _AnchorMatcher:
    """Per-text hashing and span removal for windows of ``window`` words, using the difference cover modulo ``period``."""

    window: int
    period: int

    def anchors(self, text: bytes) -> np.ndarray:
        normalized, offsets = _normalize_whitespace(text)
        n_words = len(offsets) - 1
        anchor_length = self.window - self.period + 1
        if n_words < self.window:
            return np.empty(0, np.int64)
        starts = self._start_of(
            np.arange(
                (n_words // self.period + 1) * len(DIFFERENCE_COVERS[self.period])
            )
        )
        ngrams = _iter_word_windows(
            normalized,
            offsets,
            starts[starts + anchor_length <= n_words],
            anchor_length,
        )
        return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, ngrams)), "<i8")

    def windows(
        self, text: bytes, anchor_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and both 64-bit hash halves of every window containing one of the given anchors."""
        normalized, offsets = _normalize_whitespace(text)
        is_candidate = np.zeros(len(offsets) - self.window, bool)
        for anchor_start in self._start_of(anchor_indices).tolist():
            is_candidate[max(0, anchor_start - self.period + 1) : anchor_start + 1] = (
                True
            )
        starts = np.flatnonzero(is_candidate)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                _iter_word_windows(normalized, offsets, starts, self.window),
            )
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()
        return starts.astype(np.int32), high, low

    def remove(
        self, text: bytes, bounds: np.ndarray | None
    ) -> tuple[int, int, list[tuple[int, int]], bytes]:
        words = text.split()
        spans = (
            merge_spans(np.minimum(bounds, len(words)))
            if bounds is not None and len(words) >= self.window
            else []
        )
        kept_words = (
            list(chain.from_iterable(words[part] for part in complement_slices(spans)))
            if spans
            else words
        )
        return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)

    def _start_of(self, anchor_indices: np.ndarray) -> np.ndarray:
        cover = np.array(DIFFERENCE_COVERS[self.period])
        period_idx, cover_idx = np.divmod(anchor_indices, len(cover))
        return period_idx * self.period + cover[cover_idx]


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the words joined and padded with single spaces, along with the byte offsets of those spaces."""
    normalized = b" ".join([b"", *text.split(), b""])
    return normalized, np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))


def _iter_word_windows(
    normalized: bytes, offsets: np.ndarray, starts: np.ndarray, length: int
) -> map:
    return map(
        normalized.__getitem__,
        map(slice, offsets[starts].tolist(), offsets[starts + length].tolist()),
    )
