"""Benchmark contamination detection: find documents with an exact or near-exact match of a benchmark item."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    make_valid_utf8,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from blotter.llm.batches import apply_slice_udf
from blotter.llm.cgk import MIN_DISTINCTIVE_BYTES, ItemIndex
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    add_struct_fields,
    apply_decisions,
    select_keyed_texts,
    let,
    text_or_empty,
)
from blotter.operators.ordered import split_groups_by, scan_groups
from blotter.workspace import scratch_tables, materialize

_ITEM_OVERHEAD_BYTES = 64
_MATCHES_TYPE = "array<struct<item_id:long,edits:long>>"


@dataclass(frozen=True)
class MatchingConfig:
    """Match thresholds and block size for the contamination search."""

    # Maximum fraction of an item's words that may be inserted, deleted or replaced.
    max_edit_share: float = 0.15
    # Target recall for matches at the edit limit. Exact matches are always found.
    recall: float = 0.98
    # Items with fewer words, such as those in scripts without spaces, are matched as exact substrings.
    min_words: int = 5
    # Bytes of item text per block, which bounds the size of the broadcast index. The corpus is scanned once per block.
    block_bytes: int = 4 * 1024 * 1024
    # Items below both this and ``min_words`` are common phrases, so a match would not indicate leakage.
    min_bytes: int = MIN_DISTINCTIVE_BYTES


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Search every window of every text for the items of ``benchmark`` (``item_id``, ``text``).

    Matching ignores case and punctuation around words. Candidates come from the index in ``cgk`` and are verified
    by exact edit distance, so nothing over the edit limit is reported. Adds ``contaminated``, the sorted matching
    ``item_ids``, and ``min_edits``, the edit distance of the closest match (null if there is none).

    Null or empty texts and items never match. Items with identical text are all reported. An item with a null id
    sets ``contaminated`` but is omitted from ``item_ids``. Items of any length must match as a whole, and
    verification time is quadratic in that length. The result for a row depends only on its text.
    """
    items = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    with scratch_tables(docs.sparkSession, "contamination") as checkpoint:
        blocks = checkpoint(_assign_blocks(items, config.block_bytes))
        max_block_id = blocks.agg(F.max("block")).first()[0] or 0
        match_exprs = (
            _find_block_matches(blocks.filter(col("block") == block_id), config)
            for block_id in range(max_block_id + 1)
        )
        # The first block is matched inline during the document scan. Only the remaining blocks need a join.
        inline_matches = next(match_exprs)
        remaining_matches = [
            checkpoint(
                select_keyed_texts(docs).select(
                    *DOC_KEY_COLUMNS, explode(expr).alias("match")
                )
            )
            for expr in match_exprs
        ]
        if not remaining_matches:
            return add_struct_fields(docs, let(inline_matches, _contamination_result))
        matches_by_doc = (
            reduce(DataFrame.union, remaining_matches)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(collect_set("match").alias("matches"))
        )
        decisions = materialize(matches_by_doc, "contaminated")
    return apply_decisions(
        docs,
        decisions,
        lambda decision: let(
            concat(inline_matches, coalesce(decision["matches"], array())),
            _contamination_result,
        ),
    )


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign items to blocks by cumulative size. Each block has at most ``block_bytes``, excluding its last item."""
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    bucketed_items = split_groups_by(
        items.withColumn("hash", xxhash64("item_id", "text")), shiftright("hash", 52)
    )
    running_totals = scan_groups(
        bucketed_items, [], ["hash"], totals={"total": item_bytes}
    )
    return running_totals.select(
        "hash",
        "item_id",
        "text",
        floor((col("total") - item_bytes) / block_bytes).alias("block"),
    )


def _find_block_matches(block: DataFrame, config: MatchingConfig) -> Column:
    """Broadcast an index of one block and return a column of each document's matches (``item_id``, ``edits``)."""
    items = block.toArrow().sort_by("hash")
    texts = items["text"].to_pylist()
    index = ItemIndex(
        texts,
        config.max_edit_share,
        config.recall,
        config.min_words,
        min_bytes=config.min_bytes,
    )
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )
    return apply_slice_udf(
        partial(_search_batch, broadcast_index),
        _MATCHES_TYPE,
        make_valid_utf8(text_or_empty()),
    )


def _search_batch(shared: Broadcast, texts: pa.Array) -> pa.Array:
    index, item_ids = shared.value
    matches = index.search(texts)
    match_structs = pa.StructArray.from_arrays(
        [item_ids.take(matches.item), pa.array(matches.edits)], ["item_id", "edits"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matches.text, np.arange(len(texts) + 1)), match_structs
    )


def _contamination_result(matches: Column) -> Column:
    return struct(
        (size(matches) > 0).alias("contaminated"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        array_min(matches["edits"]).alias("min_edits"),
    )
