import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.corpus import read_corpus_table
from blotter.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from blotter.llm.queries import PACKING_VOCABULARY, packed_pieces
from blotter.llm.tokenizer import resolve_tokenizer_path
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
)
from tests.support.compare import rows
from tests.support.records import make_df


def reference_chunks(docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_idx, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, end - 2048)
            yield doc_id, chunk_idx, start, end - start, token_ids[start:end].tobytes()


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_idx) if bin_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(packed_df, capacity):
    sequence_lengths = Counter()
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert (
        len(sequence_lengths)
        <= 1.01 * count_best_fit_bins([length for _, _, length in placements], capacity)
        + 1
    )


def test_edge_case_documents_are_split_with_partial_chunk_first(spark):
    docs = [(1, " a" * 2047), (2, " a" * 2048), *make_edge_case_documents()]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, docs), resolve_tokenizer_path(PACKING_VOCABULARY), 0
    )
    assert Counter(rows(chunks_df)) == Counter(reference_chunks(docs))


@pytest.mark.parametrize(
    "lengths",
    [
        [51] * 300,
        [1] * 3000,
        [34] * 1000 + random.Random(1).choices(range(1, 101), k=2000),
    ],
    ids=len,
)
def test_packing_approximates_best_fit_decreasing_for_equal_tiny_and_skewed_lengths(
    spark, lengths
):
    chunks_df = make_documents_df(
        spark, [(length, None) for length in lengths]
    ).withColumnRenamed("doc_id", "length")
    packed_df = pack_chunks(chunks_df, 100)
    assert rows(packed_df, "length") == sorted(zip(lengths))
    assert_well_packed(packed_df, 100)
    assert_extra_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(make_df(spark, "length bigint", [(length,)]), 10)


def test_sequences_are_assembled_in_offset_order(spark):
    chunks_df = make_df(
        spark,
        "doc_id bigint, length bigint, ids binary",
        [(1, 1, b"aaaa"), (2, 2, b"bbbbbbbb")],
    )
    sequences_df = assemble_sequences(pack_chunks(chunks_df, 3)).drop("sequence_id")
    assert rows(sequences_df) == [(b"bbbbbbbbaaaa", 3, [2, 1], [0, 2])]


def test_handles_empty_corpus(spark):
    assert (
        rows(
            pack_chunks(
                tokenize_and_chunk(
                    make_documents_df(spark, []),
                    resolve_tokenizer_path(PACKING_VOCABULARY),
                    0,
                )
            )
        )
        == []
    )


def test_query_packs_every_token_once(spark, small_dir):
    packed_df = packed_pieces(spark, small_dir)
    expected = reference_chunks(
        rows(read_corpus_table(spark, small_dir), "doc_id", "text")
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == [
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected
    ]
    assert_well_packed(packed_df, 2048)
