import random
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm.bwt import BwtCollection
from blotter.llm.corpus import read_corpus_table
from blotter.llm.queries import repeated_bytes
from blotter.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_sentence,
)
from tests.support.compare import rows


def brute_force_dedup(docs, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        text[start : start + length]
        for _, text in encoded
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in encoded:
        mask = bytearray(b"k" * len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"r" * length
        kept_bytes = bytes(byte for byte, flag in zip(text, mask) if flag == ord("k"))
        yield doc_id, len(text), mask.count(b"r"), (b"k" + mask).count(
            b"kr"
        ), kept_bytes


def assert_matches_brute_force(spark, docs, length, **options):
    result_df = remove_repeated_bytes(make_documents_df(spark, docs), length, **options)
    actual = rows(
        result_df,
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans"),
        "kept_bytes",
    )
    assert Counter(actual) == Counter(brute_force_dedup(docs, length))
    return result_df


def sorted_suffixes(strings):
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array(list(map(len, strings)), int)
    return BwtCollection.of(symbols, lengths).insert_columns(1000).sorted_suffixes()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 32, 255]), max_size=12).map(bytes), max_size=6
    )
)
def test_index_matches_naive_suffix_sort(strings):
    string_ids, offsets, lcp = sorted_suffixes(strings)
    suffixes = [
        strings[string_id][offset:] for string_id, offset in zip(string_ids, offsets)
    ]
    assert suffixes == sorted(
        string[offset:] for string in strings for offset in range(len(string))
    )
    assert len(set(zip(string_ids, offsets))) == len(suffixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_lcp_values_above_255_do_not_overflow():
    assert sorted_suffixes([b"a" * 300])[2].tolist() == list(range(300))


def test_reading_incomplete_index_raises():
    collection = BwtCollection.of(np.frombuffer(b"banana", np.uint8), np.array([6]))
    with pytest.raises(ValueError, match="incomplete"):
        collection.insert_columns(6).sorted_suffixes()


def test_long_periodic_text_does_not_mask_other_duplicates(spark):
    def random_hex(seed, size):
        return random.Random(seed).randbytes(size).hex()[:size]

    texts = [random_hex(f"period {i}", 120) * 20 for i in range(20)]
    for i in range(20):
        passage = random_hex(f"passage {i}", 200 + i)
        texts += [f"<{passage}>", f"[{passage}]"]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


def test_handles_boundaries_overlaps_and_edge_case_documents(spark):
    at_threshold, below_threshold, above_threshold = (
        random.Random(size).randbytes(150).hex()[:size] for size in (200, 199, 250)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{above_threshold} between {above_threshold}",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 68,
        "in " * 5000,
        "é" * 120 + "è",
        at_threshold[:120],
        at_threshold[120:],
    ]
    assert_extra_columns_preserved(
        assert_matches_brute_force(
            spark, [*enumerate(texts), *make_edge_case_documents()], 200
        )
    )


def test_splits_skewed_minimizers_without_missing_duplicates(spark):
    rng = random.Random(2)
    texts = [
        f"{make_sentence(i, 2)} a common phrase {make_sentence(i % 40, 2)}"
        for i in range(60)
    ]
    texts += ["".join(rng.choices("ab", [5, 1], k=50)) for _ in range(30)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts + texts[:1] * 40)),
        20,
        max_pieces=3,
        rounds_per_pass=3,
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        rows(read_corpus_table(spark, small_dir), "doc_id", "text"), 200
    )
    assert rows(repeated_bytes(spark, small_dir)) == [
        (*row[:-1], sha256(row[-1]).hexdigest()) for row in expected
    ]
