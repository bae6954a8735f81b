"""Cluster near-duplicate documents using SimHash fingerprints and covering locality-sensitive hashing (LSH).

In a covering family of bit masks (Pagh, "Locality-sensitive hashing without false negatives", 2016), any set of up
to ``radius`` bits is cleared by at least one mask, so every pair within that Hamming distance shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
)

from blotter.llm.batches import map_batches, apply_text_udf
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_decisions,
    select_unique_docs,
    doc_key_expressions,
    text_or_empty,
)
from blotter.operators.components import connected_components
from blotter.workspace import scratch_tables, materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, max_bucket: int = 512
) -> DataFrame:
    """Add each document's ``fingerprint`` (a long) and ``component_id``, the minimum ID in its cluster.

    A cluster is a connected component of documents, with edges between fingerprints that differ in at most ``radius``
    bits. Texts with no words, including nulls, get fingerprint zero and are clustered like any other text.
    ``component_id`` is null only if every ID in the cluster is null.

    ``max_bucket`` limits the number of fingerprints compared pairwise per bucket. It does not affect the result.
    """
    clusters_df = _assign_clusters(docs, shingle, radius, max_bucket)
    return apply_decisions(
        docs,
        clusters_df.select(*DOC_KEY_COLUMNS, "fingerprint", "component_id"),
        lambda decision: decision,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, max_bucket: int = 512
) -> DataFrame:
    """Keep exactly one row per cluster (see ``cluster_near_duplicates``), choosing the lowest ID, then the lowest hash."""
    return select_unique_docs(
        docs, _assign_clusters(docs, shingle, radius, max_bucket).filter("is_first")
    )


def simhash(text: bytes, shingle: int) -> int:
    """Compute a signed fingerprint with each bit set if more than half of the word shingles' XXH64 hashes set it.

    The text is lowercased (ASCII only) and split on ASCII whitespace. Fewer than ``shingle`` words form one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[start:] for start in range(min(shingle, len(words)))))
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
    ).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH])
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def generate_covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Generate ``2 ** (radius + 1) - 1`` signed masks, each with about half of its bits set.

    Each bit is assigned a non-zero binary vector of length ``radius + 1``. The mask for a vector ``v`` sets the bits
    whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    rng = np.random.default_rng(seed)
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), 64)).tolist()
    masks = (
        sum(
            ((bit_vector & vector).bit_count() % 2) << bit
            for bit, bit_vector in enumerate(bit_vectors)
        )
        for vector in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within the Hamming radius.

    The ``fingerprint`` values must be distinct. Buckets larger than ``max_bucket`` are split by further covering
    families until none is oversized. After each split, every pair within the radius still shares a bucket.
    """
    if not 0 <= radius <= 10 or max_bucket < 2 ** (radius + 2):
        raise ValueError(
            "radius must be between 0 and 10, and max_bucket at least 2 ** (radius + 2)"
        )
    bucket_keys = ["masked", "mask"]
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    )
    edge_dfs = []
    with scratch_tables(fingerprints_df.sparkSession, "buckets") as store:
        for level in count():
            refined_masks = array(
                *(
                    col("mask").bitwiseOR(mask)
                    for mask in generate_covering_masks(radius, seed=level)
                )
            )
            entries_df = pending_df.select(
                "fingerprint", explode(refined_masks).alias("mask")
            )
            entries_df = entries_df.withColumn(
                "masked", col("fingerprint").bitwiseAND(col("mask"))
            )
            if level:
                # Deduplicate, since different masks can become identical after refinement.
                entries_df = store(entries_df.distinct())
            members_df = store(
                entries_df.join(
                    store(
                        entries_df.groupBy(*bucket_keys)
                        .count()
                        .filter(col("count") > 1)
                    ),
                    bucket_keys,
                )
            )

            is_within_limit = col("count") <= max_bucket
            buckets_df = (
                members_df.filter(is_within_limit)
                .groupBy(*bucket_keys)
                .agg(collect_list("fingerprint").alias("members"))
            )
            edge_dfs.append(
                map_batches(
                    buckets_df.select("members"),
                    partial(_build_spanning_forests, radius),
                    "source long, target long",
                )
            )
            pending_df = members_df.filter(~is_within_limit)
            if pending_df.isEmpty():
                return materialize(reduce(DataFrame.union, edge_dfs), "links")


def _build_spanning_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each bucket, and emit one edge per linked fingerprint instead of one per pair."""
    for batch in batches:
        values = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        unique_values, node_ids = np.unique(values, return_inverse=True)
        roots = np.arange(len(unique_values))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(values))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matched_idx = left[
                np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
                <= radius
            ]
            roots = _union_components(
                roots, node_ids[matched_idx], node_ids[matched_idx + offset]
            )
        child_ids = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "source": unique_values[roots[child_ids]],
                "target": unique_values[child_ids],
            }
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_clusters(
    docs: DataFrame, shingle: int, radius: int, max_bucket: int
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``is_first`` (the cluster representative flag) per document key."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint = apply_text_udf(
        partial(simhash, shingle=shingle), "long", text_or_empty()
    )
    key_columns = [expr.alias(name) for name, expr in doc_key_expressions().items()]
    with scratch_tables(docs.sparkSession, "fingerprints") as store:
        fingerprints_df = store(
            docs.select(
                *key_columns,
                col("doc_id").cast("long"),
                fingerprint.alias("fingerprint"),
            ).distinct()
        )
        # Deduplicate so that each fingerprint is a single graph node, however many documents share it.
        nodes_df = store(fingerprints_df.select("fingerprint").distinct())
        components_df = connected_components(
            link_fingerprints(nodes_df, radius, max_bucket)
        )
        labeled_df = fingerprints_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        labeled_df = store(
            labeled_df.withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives_df = labeled_df.groupBy("component").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
        is_first = struct(*DOC_KEY_COLUMNS) == col("first").dropFields("doc_id")
        clusters_df = labeled_df.join(store(representatives_df), "component").select(
            *DOC_KEY_COLUMNS,
            "fingerprint",
            col("first.doc_id").alias("component_id"),
            is_first.alias("is_first"),
        )
        return materialize(clusters_df, "classes")
