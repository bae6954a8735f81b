import random
from collections import Counter

import pytest

from blotter.llm.queries import repeated_passages
from blotter.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    rank,
    make_words,
)
from tests.support.compare import rows


def brute_force_dedup(docs, window_size):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_seen_rank = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: rank(doc[0])):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if first_seen_rank.setdefault(
                tuple(words[start : start + window_size]), rank(doc_id)
            ) < rank(doc_id):
                removed_positions.update(range(start, start + window_size))
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text.decode()


def assert_matches_brute_force(spark, docs, window_size):
    result_df = remove_repeated_passages(make_documents_df(spark, docs), window_size)
    assert Counter(
        rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    ) == Counter(brute_force_dedup(docs, window_size))
    return result_df


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_passage_at_every_alignment(spark):
    texts = []
    for shift in range(31):
        for length in (49, 50):
            passage = make_words(f"passage {shift} {length}", length)
            texts.append(make_words(shift, shift % 5) + passage)
            texts.append(
                make_words(f"lead {shift}", shift + shift % 5) + passage + ["end"]
            )
    docs = [
        *enumerate(map(" ".join, texts)),
        (500, "\t\n ".join(texts[2])),
        (501, " ".join(texts[2])),
    ]
    assert_extra_columns_preserved(
        assert_matches_brute_force(spark, docs + make_edge_case_documents(), 50)
    )


def test_handles_repetitive_texts_and_many_duplicates(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    assert_matches_brute_force(
        spark, list(enumerate(rng.choices(texts + texts[:1] * 20, k=90))), 10
    )


def test_handles_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 50)


def test_query_matches_reference_sql(spark, small_dir, defined_rows):
    assert rows(repeated_passages(spark, small_dir)) == defined_rows(
        "repeated_passages"
    )
