import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from blotter.llm import tokenizer
from blotter.llm.corpus import read_corpus_table
from blotter.llm.queries import PACKING_VOCABULARY, STORE_VOCABULARY, stored_token_ids
from blotter.llm.token_store import read_token_store, write_token_store
from blotter.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents,
    rank,
    make_sentence,
)
from tests.support.compare import rows

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003\u3000\ufeff\u0301<'.#1aAΣİé語😀",
    *("  ", ".\n", " the", "'s", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def encoders(name):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text, name=STORE_VOCABULARY):
    return [*encoders(name)[1].encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [STORE_VOCABULARY, PACKING_VOCABULARY])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoders(name)[0].encode(pa.array(texts, pa.string()), 2)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", [STORE_VOCABULARY, PACKING_VOCABULARY])
def test_bpe_encoders_split_text_into_words(name):
    parts, _ = encoders(name)[0]._cut(pa.array(["One two,  é.\nThree"]))
    assert parts.to_pylist() == ["One", " two", ", ", " é.", "\n", "Three"]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 3)
    encoder, reference_tokenizer = encoders.__wrapped__(STORE_VOCABULARY)
    for text in [make_sentence(i % 5) for i in range(12)] + [
        "a" * length for length in (22, 23, 24, 25, 23)
    ]:
        ids, _ = encoder.encode(pa.array([text]), 2)
        assert (
            ids[:-1].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_skips_word_splitting_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    encoder = Encoder(Tokenizer(models.BPE(vocabulary, [("a", " ")])).to_str())
    assert encoder.encode(pa.array(["a a"]), 9)[0].tolist() == [2, 0, 9]


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, make_edge_case_documents()),
        str(tmp_path),
        resolve_tokenizer_path(STORE_VOCABULARY),
        2,
    )
    stored_df = read_token_store(spark, str(tmp_path))
    starts, doc_ids, counts, ids = zip(
        *rows(stored_df, "start", "doc_id", "n_tokens", "ids")
    )
    assert list(doc_ids) == sorted(doc_ids, key=rank)
    assert (
        list(starts)
        == [0, *accumulate(map(len, ids))][:-1]
        == [0, *accumulate(counts)][:-1]
    )
    expected = Counter(
        (doc_id, tuple(reference_token_ids(text)))
        for doc_id, text in make_edge_case_documents()
    )
    assert Counter(zip(doc_ids, map(tuple, ids))) == expected


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(STORE_VOCABULARY),
        2,
    )
    assert rows(read_token_store(spark, str(tmp_path))) == []


def test_orc_stripes_and_indexes_prune_point_lookups(spark, tmp_path):
    def get_lookup_metrics(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "ids")).filter(f"doc_id = {doc_id}")
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    even_ids_df = make_documents_df(
        spark, [(2 * i, make_sentence(i)) for i in range(6000)]
    )
    write_token_store(
        even_ids_df,
        str(tmp_path),
        resolve_tokenizer_path(STORE_VOCABULARY),
        2,
        stripe_bytes=64 * 1024,
    )
    files = [
        pyarrow.orc.ORCFile(path) for path in sorted((tmp_path / "ids").glob("*.orc"))
    ]
    assert sum(file.nstripes for file in files) > len(files)
    stored_ids = [
        value for file in files for value in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_ids == list(range(0, 12000, 2))
    num_matched, num_scanned = get_lookup_metrics(5000)
    assert num_matched == 1 and num_scanned <= 1000
    # An odd ID falls within a row group's min/max range, so only the Bloom filter can prune that row group.
    assert get_lookup_metrics(5001) == (0, 0)


def test_query_returns_checksums_of_stored_token_ids(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in rows(read_corpus_table(spark, small_dir), "doc_id", "text"):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(stored_token_ids(spark, small_dir)) == expected
