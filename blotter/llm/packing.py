"""Pack documents into training sequences without truncation, using bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns each chunk, longest first, to the smallest gap (free space in a sequence) that fits it.
This version places many chunks per iteration by range-sorting chunks and gaps together in descending size. In that
order, each gap is pushed onto a stack and each chunk pops the top one, which is the smallest free gap that fits.
If two chunks compete for a gap, the one that sorts first gets it and the other gets the next larger gap. The stack
is never materialized: its depth is a running sum, and a chunk pops the gap that last reached the same depth, so
matching is a window function partitioned by depth. Each gap then shrinks by the size of its assigned chunks, and
the process repeats. It takes about ten iterations regardless of input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from blotter.llm.batches import concatenated_ranges, map_batches, iter_slices
from blotter.llm.corpus import unique_column_name, text_or_empty
from blotter.llm.tokenizer import ID_TYPE, broadcast_encoder
from blotter.operators.skew import get_shuffle_partitions
from blotter.workspace import scratch_tables, materialize

# Each iteration only places chunks of at least this fraction of the longest, saving short ones for the last gaps.
_STEP_SIZE_RATIO = 2 / 3
# Below this fraction of the capacity, order barely matters and all chunks are placed together.
_SHORT_CHUNK_RATIO = 1 / 16

# A sort range is the rows with the same size, kind and stripe. The stripe is an id-based salt that spreads common
# sizes across tasks. Range counts are collected and broadcast, in at most this many rows or two per size.
_RANGE_COLUMNS = ["size", "kind", "stripe"]
_MAX_RANGES = 2**20

# Row kinds, encoded as their change to the stack depth.
_GAP, _PIECE = 1, -1


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Returns only ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers).
    Every row is chunked regardless of its id, including duplicates. A null or empty text yields one one-token chunk.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            token_ids, doc_offsets = get_encoder().encode(
                batch_slice["text"], eos_token_id
            )
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = concatenated_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity,
            )
            buffers = [
                None,
                pa.py_buffer((chunk_offsets * ID_TYPE.itemsize).astype(np.int32)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(chunk_offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts,
        chunk_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    Only ``length`` is read, and it must be between 1 and ``capacity``. Duplicate rows are packed individually, and
    ties are broken by input order. Chunks are contiguous from offset 0. Sequence ids are not consecutive.
    """
    row_id_col = unique_column_name(chunks, "_number")
    # The generated ids are non-deterministic, so materialize them before use.
    indexed_chunks = materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    chunk_sizes = indexed_chunks.select(
        col(row_id_col).alias("id"), col("length").cast("long").alias("size")
    )
    with scratch_tables(chunks.sparkSession, "packing") as checkpoint:
        is_full = col("size").eqNullSafe(capacity)
        placements, num_sequences = _pack_best_fit(
            chunk_sizes.filter(~is_full), capacity, checkpoint
        )
        full_chunks = chunk_sizes.filter(is_full).withColumn(
            "sequence_id", col("id") + num_sequences
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
        offset = F.sum("size").over(sequence_window) - col("size")
        assignments = reduce(DataFrame.unionByName, placements, full_chunks).select(
            "id", "sequence_id", offset.alias("offset")
        )
        assignments = materialize(
            assignments.withColumnRenamed("id", row_id_col), "places"
        )
    return (
        indexed_chunks.drop("sequence_id", "offset")
        .join(assignments, row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``length``, and its chunks' ordered ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_best_fit(
    chunks: DataFrame, capacity: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> tuple[list[DataFrame], int]:
    """Run best-fit packing and return each iteration's placements and the number of sequences created.

    The state has one row (``kind``, ``size``, ``id``) for each pending chunk and for each sequence's gap.
    """
    spark = chunks.sparkSession
    num_stripes = max(
        1, min(get_shuffle_partitions(spark), _MAX_RANGES // (2 * capacity))
    )
    is_gap = col("kind") == _GAP
    size = col("size")
    state = chunks.select(lit(_PIECE).alias("kind"), "size", "id")
    placements = []
    num_sequences = 0
    while True:
        chunk_counts, gap_counts = _count_ranges(state, capacity, num_stripes)
        if not chunk_counts.any():
            return placements, num_sequences
        min_size, max_size = np.flatnonzero(chunk_counts.any(axis=1))[[0, -1]].tolist()
        min_size = max(
            min_size,
            (
                int(max_size * _STEP_SIZE_RATIO)
                if max_size > _SHORT_CHUNK_RATIO * capacity
                else 1
            ),
        )
        num_additional = _min_additional_sequences(
            chunk_counts.sum(axis=1), gap_counts.sum(axis=1), min_size
        )
        state = state.union(
            spark.range(num_sequences, num_sequences + num_additional).select(
                lit(_GAP), lit(capacity), "id"
            )
        )
        gap_counts[capacity] += (
            num_additional + (num_sequences - 1 - np.arange(num_stripes)) % num_stripes
        ) // num_stripes
        num_sequences += num_additional

        # Explode each gap into one slot per chunk it is guaranteed to fit, assuming earlier slots each use max_size.
        slot_sizes = when(
            is_gap, sequence(size, least(size, lit(min_size)), lit(-max_size))
        )
        candidates = state.filter(size >= min_size).withColumn(
            "size", explode(slot_sizes.otherwise(array(size)))
        )
        for slot_size in range(capacity - max_size, min_size - 1, -1):
            gap_counts[slot_size] += gap_counts[slot_size + max_size]
        matches = _match_chunks_to_gaps(
            candidates,
            spark.createDataFrame(
                _compute_stack_depths(chunk_counts, gap_counts, min_size)
            ),
            num_stripes,
        )

        updated_state = _update_packing_state(
            state.filter(is_gap & (size >= min_size)), matches
        )
        checkpointed_state = checkpoint(
            updated_state.unionByName(
                state.filter(size < min_size), allowMissingColumns=True
            )
        )
        placements.append(
            checkpointed_state.select(col("id").alias("sequence_id"), inline("taken"))
        )
        state = checkpointed_state.filter(size > 0).select("kind", "size", "id")


def _count_ranges(
    state: DataFrame, capacity: int, num_stripes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count pending chunks and gaps by size (rows) and stripe (columns)."""
    valid_size = when(col("size").between(1, capacity), col("size")).otherwise(0)
    count_table = (
        state.groupBy(
            (col("kind") == _GAP).cast("int"), valid_size, col("id") % num_stripes
        )
        .count()
        .toArrow()
    )
    *indices, count = (column.to_numpy() for column in count_table.columns)
    counts = np.zeros((2, capacity + 1, num_stripes), np.int64)
    counts[tuple(indices)] = count
    if counts[:, 0].any():
        raise ValueError(f"every length must be between 1 and {capacity}")
    return counts[0], counts[1]


def _min_additional_sequences(
    chunk_counts: np.ndarray, gap_counts: np.ndarray, min_size: int
) -> int:
    """Return a lower bound on the new sequences needed, from the token and chunk counts at or above each size."""
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    lower_bound = 0
    for threshold in np.flatnonzero(chunk_counts[min_size:]) + min_size:
        excess_tokens = ((chunk_counts - gap_counts) * sizes)[threshold:].sum()
        excess_chunks = (
            chunk_counts[threshold:].sum() - (gap_counts * (sizes // threshold)).sum()
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_chunks // (capacity // threshold)),
        )
    return int(lower_bound)


def _compute_stack_depths(
    chunk_counts: np.ndarray, slot_counts: np.ndarray, min_size: int
) -> pa.Table:
    """Compute the stack depth at the start of each range (``carried``) as a prefix sum over preceding ranges."""
    deltas = np.stack([_GAP * slot_counts, _PIECE * chunk_counts], axis=1)[min_size:][
        ::-1
    ]
    start_depths = (np.cumsum(deltas) - deltas.ravel())[deltas.ravel() != 0]
    reversed_size_idx, is_chunk, stripe = np.nonzero(deltas)
    size = len(chunk_counts) - 1 - reversed_size_idx
    kind = np.where(is_chunk, _PIECE, _GAP).astype(np.int32)
    return pa.table(
        {"size": size, "kind": kind, "stripe": stripe, "carried": start_depths}
    )


def _match_chunks_to_gaps(
    candidates: DataFrame, depths: DataFrame, num_stripes: int
) -> DataFrame:
    """Return each chunk's ``id`` and ``size`` with the ``sequence_id`` of its matched gap, or null if unmatched."""
    with_depths = candidates.withColumn("stripe", col("id") % num_stripes).join(
        broadcast(depths), _RANGE_COLUMNS
    )
    depth = col("carried") + col("kind") * row_number().over(
        Window.partitionBy(*_RANGE_COLUMNS).orderBy("id")
    )
    with_levels = with_depths.withColumn(
        "level", depth + (col("kind") == _PIECE).cast("int")
    )
    # Rows of the same size and kind reach each level at most once, so a level has at most two rows per size.
    level_window = Window.partitionBy("level").orderBy(desc("size"), desc("kind"))
    matches = with_levels.withColumn("sequence_id", lag("id").over(level_window))
    return matches.filter(col("kind") == _PIECE).select("id", "size", "sequence_id")


def _update_packing_state(gaps: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the unmatched chunks and the gaps reduced by their newly assigned chunks.

    Each gap lists those chunks in ``taken``, which has at most one entry per token of capacity.
    """
    is_placed = isnotnull("sequence_id")
    deltas = matches.select(
        when(is_placed, _GAP).otherwise(_PIECE).alias("kind"),
        when(is_placed, -col("size")).otherwise(col("size")).alias("size"),
        coalesce("sequence_id", "id").alias("id"),
        when(is_placed, struct("id", "size")).alias("piece"),
    )
    grouped = deltas.unionByName(gaps, allowMissingColumns=True).groupBy("kind", "id")
    return grouped.agg(
        F.sum("size").alias("size"), collect_list("piece").alias("taken")
    )
