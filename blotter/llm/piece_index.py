"""Find repeated windows in text chunks, using suffix arrays built incrementally through intermediate tables.

Spark sorts the chunks by minimizer and each task splits its partition into small collections, one per row. Each pass
scans the collections table, inserts some BWT columns into each collection, and writes the next table to shared storage.
A task therefore holds one collection in memory at a time, and a failed task reruns only its partition of one pass.

Each symbol is a multi-byte block, which shrinks both the strings and the index. Blocks are aligned on the
minimizer, so identical windows split into identical blocks. Suffixes that match on all full blocks of a window are
adjacent in the index, and comparing the few bytes before and after those blocks confirms an exact match.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.batches import as_objects, concatenated_ranges, map_batches
from blotter.llm.bwt import BwtCollection
from blotter.session import session_settings

# Sentinel ``anchor`` for a chunk whose windows have different minimizer positions. It is indexed at every alignment.
NO_ANCHOR = -1

# Collections of about this size keep each insertion round within the CPU cache.
_COLLECTION_BYTES = 128 * 1024
_COLLECTIONS_SCHEMA = "pieces binary, collection binary"
_REPEATS_SCHEMA = "piece_high long, piece_low long, bounds array<int>"
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


class _Chunks(NamedTuple):
    """A collection's chunk hashes, bytes and bounds, plus each indexed string's chunk index and offset in ``data``."""

    high: np.ndarray
    low: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    string_piece: np.ndarray
    string_start: np.ndarray


@dataclass(frozen=True)
class ChunkIndexer:
    """Finds repeated windows of ``length`` bytes, inserting ``rounds_per_pass`` BWT columns per pass."""

    length: int
    rounds_per_pass: int

    @property
    def symbol_bytes(self) -> int:
        return next((size for size in (8, 4, 2) if 4 * size <= self.length), 1)

    def repeats(
        self,
        chunks_df: DataFrame,
        max_chunk_bytes: int,
        store: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the ``bounds`` of the repeated spans in each distinct chunk, omitting chunks without repeats.

        ``max_chunk_bytes`` only determines the number of passes: the last pass inserts all remaining columns.
        """
        sorted_df = chunks_df.repartition("minimizer").sortWithinPartitions("minimizer")
        input_df = sorted_df.select(
            "minimizer", "piece_high", "piece_low", "anchor", "piece"
        )
        with session_settings(chunks_df.sparkSession, _SMALL_READ_BATCH_CONF):
            collections_df = store(
                map_batches(input_df, self._first_pass, _COLLECTIONS_SCHEMA)
            )
            for _ in range(
                max_chunk_bytes // self.symbol_bytes // self.rounds_per_pass - 1
            ):
                collections_df = store(
                    map_batches(collections_df, self._next_pass, _COLLECTIONS_SCHEMA)
                )
            return store(map_batches(collections_df, self._last_pass, _REPEATS_SCHEMA))

    def _first_pass(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for _, group in groupby(_iter_rows(batches), key=itemgetter(0)):
            rows.extend(group)
            if len(rows) * self.length >= _COLLECTION_BYTES:
                yield self._start(rows)
                rows = []
        if rows:
            yield self._start(rows)

    def _next_pass(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized_chunks, serialized_bwt in _iter_rows(batches):
            yield self._advance(
                serialized_chunks, BwtCollection(*_deserialize_arrays(serialized_bwt))
            )

    def _last_pass(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized_chunks, serialized_bwt in _iter_rows(batches):
            partial_bwt = BwtCollection(*_deserialize_arrays(serialized_bwt))
            complete_bwt = partial_bwt.insert_columns(int(partial_bwt.column))
            yield self._spans(
                _Chunks(*_deserialize_arrays(serialized_chunks)), complete_bwt
            )

    def _start(self, rows: list[tuple]) -> pa.RecordBatch:
        _, high, low, anchors, texts = zip(*rows)
        block_size = self.symbol_bytes
        anchors = np.array(anchors)
        bounds = np.cumsum([0, *map(len, texts)])
        n_alignments = np.where(anchors == NO_ANCHOR, block_size, 1)
        chunk_idx = np.repeat(np.arange(len(rows)), n_alignments)
        starts = (
            bounds[chunk_idx] + concatenated_ranges(anchors, n_alignments) % block_size
        )
        chunks = _Chunks(
            np.array(high),
            np.array(low),
            np.frombuffer(b"".join(texts), np.uint8),
            bounds,
            chunk_idx,
            starts,
        )

        lengths = (bounds[chunk_idx + 1] - starts) // block_size
        symbols = self._blocks(chunks)[
            np.repeat(starts, lengths) + block_size * concatenated_ranges(0, lengths)
        ]
        return self._advance(
            _serialize_arrays(chunks), BwtCollection.of(symbols, lengths)
        )

    def _advance(self, serialized_chunks: bytes, bwt: BwtCollection) -> pa.RecordBatch:
        updated_bwt = bwt.insert_columns(self.rounds_per_pass)
        return pa.record_batch(
            {
                "pieces": [serialized_chunks],
                "collection": [_serialize_arrays(updated_bwt)],
            }
        )

    def _spans(self, chunks: _Chunks, bwt: BwtCollection) -> pa.RecordBatch:
        is_repeat_start = np.zeros(
            (len(chunks.high), np.diff(chunks.bounds).max() - self.length + 1), bool
        )
        for chunk_idx, starts in self._repeated_windows(chunks, bwt):
            is_repeat_start[chunk_idx, starts - chunks.bounds[chunk_idx]] = True
        chunk_idx, bounds = np.nonzero(
            np.diff(is_repeat_start, prepend=False, append=False)
        )
        bounds[1::2] += self.length - 1
        matched_idx, list_offsets = np.unique(chunk_idx, return_index=True)
        spans = pa.ListArray.from_arrays(
            np.append(list_offsets, len(bounds)), bounds.astype(np.int32)
        )
        return pa.record_batch(
            {
                "piece_high": chunks.high[matched_idx],
                "piece_low": chunks.low[matched_idx],
                "bounds": spans,
            }
        )

    def _repeated_windows(
        self, chunks: _Chunks, bwt: BwtCollection
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the chunk indices and start offsets of repeated windows, for each shift from a block boundary."""
        block_size = self.symbol_bytes
        blocks = self._blocks(chunks)
        string_idx, offsets, lcp = bwt.sorted_suffixes()
        matches_previous = lcp >= (self.length - block_size + 1) // block_size
        candidate_idx = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        run_ids = np.cumsum(~matches_previous)[candidate_idx]
        chunk_idx = chunks.string_piece[string_idx[candidate_idx]]
        block_starts = (
            chunks.string_start[string_idx[candidate_idx]]
            + block_size * offsets[candidate_idx]
        )
        for shift in range(block_size):
            starts = block_starts - shift
            valid_idx = np.flatnonzero(
                (starts >= chunks.bounds[chunk_idx])
                & (starts + self.length <= chunks.bounds[chunk_idx + 1])
            )
            edge_blocks = (
                blocks[starts[valid_idx] + max(0, pos)]
                for pos in (0, self.length - 2 * block_size, self.length - block_size)
            )
            keys = np.array([*edge_blocks, run_ids[valid_idx]], np.uint64)
            order = np.lexsort(keys)
            duplicate_idx = np.flatnonzero(~np.diff(keys[:, order]).any(axis=0))
            repeated_idx = valid_idx[
                order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
            ]
            yield chunk_idx[repeated_idx], starts[repeated_idx]

    def _blocks(self, chunks: _Chunks) -> np.ndarray:
        """Return a strided view of the symbol starting at each byte offset."""
        return np.ndarray(
            len(chunks.data) - self.symbol_bytes + 1,
            f"<u{self.symbol_bytes}",
            chunks.data,
            strides=(1,),
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*map(as_objects, batch.columns)) for batch in batches
    )


def _serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def _deserialize_arrays(data: bytes) -> Iterator[np.ndarray]:
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        yield np.load(stream)
