import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import format_string

from blotter.llm.corpus import read_corpus_table
from blotter.llm.queries import simhash_classes
from blotter.llm.simhash import (
    generate_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    rank,
)
from tests.support.compare import rows
from tests.support.records import make_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_near_pairs(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


def brute_force_dedup(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_pairs(fingerprints, 4)
    )
    for doc_id, fp in doc_fingerprints:
        yield doc_id, f"{fp:016x}", min(
            (
                other_id
                for other_id, other_fp in doc_fingerprints
                if other_fp in components[fp]
            ),
            key=rank,
        )


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    differences = np.array(
        list(combinations([1 << bit for bit in range(64)], radius)), np.uint64
    ).sum(axis=1)
    masks = np.array(generate_covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_oversized_buckets_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(4)
    fingerprints = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(22), rng.randint(0, 7)))
        for _ in range(900)
    }
    edges = rows(
        link_fingerprints(
            make_df(spark, "fingerprint bigint", zip(fingerprints)),
            radius=2,
            max_bucket=16,
        )
    )
    near_pairs = find_near_pairs(fingerprints, 2)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )
    assert len(set(edges)) < len(near_pairs)


def test_handles_edge_case_documents_and_empty_corpus(spark):
    text = make_prose(1, 80)
    docs = [
        (1, text),
        (2, text.upper().replace("É", "é")),
        (3, f"{text} more"),
        *make_edge_case_documents(),
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, docs))
    actual = rows(
        clusters_df, "doc_id", format_string("%016x", "fingerprint"), "component_id"
    )
    assert Counter(actual) == Counter(brute_force_dedup(docs))
    assert_extra_columns_preserved(clusters_df, "fingerprint")
    assert rows(cluster_near_duplicates(make_documents_df(spark, []))) == []


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = [
        (3, make_prose(1)),
        (2, make_prose(1)),
        (2, make_prose(1)),
        (None, make_prose(1)),
        (None, make_prose(2)),
        (5, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, docs))
    assert rows(deduped_df, "doc_id", "text") == [
        (None, make_prose(2)),
        (2, make_prose(1)),
        (4, ""),
    ]
    assert deduped_df.columns == make_documents_df(spark, docs).columns


def test_query_matches_brute_force(spark, small_dir):
    docs = rows(read_corpus_table(spark, small_dir), "doc_id", "text")
    assert rows(simhash_classes(spark, small_dir)) == list(brute_force_dedup(docs))
