import random
import tracemalloc

import numpy as np
import pyarrow as pa

from blotter.llm.cgk import ItemIndex, infix_distances
from blotter.llm.corpus import read_corpus_table
from blotter.llm.decontamination import MatchingConfig, find_contamination
from blotter.llm.queries import benchmark_contamination
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    make_sentence,
    make_words,
)
from tests.support.compare import rows
from tests.support.records import make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item, text):
    costs = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def apply_random_edits(item, n_edits, rng, vocabulary):
    item = list(item)
    for _ in range(n_edits):
        pos = rng.randrange(len(item))
        new_word = rng.choice(vocabulary)
        item[pos : pos + 1] = rng.choice([[], [new_word], [new_word, item[pos]]])
    return item


def test_infix_distances_match_reference_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(1, 4, (200, 8))
    regions = rng.integers(0, 4, (200, 12))
    lengths = rng.integers(1, 9, 200)
    expected = [
        min_edit_distance(pattern[:length], region)
        for pattern, length, region in zip(patterns, lengths, regions)
    ]
    assert infix_distances(patterns, lengths, regions).tolist() == expected


def test_search_meets_recall_target_without_false_positives():
    rng = random.Random(1)
    vocabulary = make_words("vocabulary", 300)
    items = [rng.choices(vocabulary, k=rng.randint(5, 90)) for _ in range(60)]
    cases = [(i % 60, rng.randint(0, len(items[i % 60]) // 4)) for i in range(600)]
    filler = [rng.choices(vocabulary, k=rng.randint(0, 30)) for _ in range(601)]
    texts = [
        filler[i]
        + apply_random_edits(items[item_idx], n_edits, rng, vocabulary)
        + filler[i + 1]
        for i, (item_idx, n_edits) in enumerate(cases)
    ]
    distances = {
        (i, item_idx): min_edit_distance(items[item_idx], texts[i])
        for i, (item_idx, _) in enumerate(cases)
    }
    expected_pairs = {
        pair
        for pair, distance in distances.items()
        if distance <= 0.15 * len(items[pair[1]]) + 1e-9
    }

    index = ItemIndex(
        list(map(" ".join, items)), max_edit_share=0.15, recall=0.98, min_words=5
    )
    matches = {
        (i, item_idx): n_edits
        for i, item_idx, n_edits in zip(*index.search(pa.array(map(" ".join, texts))))
    }

    assert matches == {
        pair: distances[pair] for pair in matches.keys() & expected_pairs
    }
    assert len(matches) >= 0.98 * len(expected_pairs)
    assert matches.keys() >= {
        pair for pair, distance in distances.items() if distance == 0
    }


def find_matches(items, texts):
    index = ItemIndex(
        list(map(" ".join, items)), max_edit_share=0.15, recall=0.98, min_words=5
    )
    return {
        (i, item_idx): n_edits
        for i, item_idx, n_edits in zip(*index.search(pa.array(map(" ".join, texts))))
    }


def test_search_matches_brute_force_for_multi_segment_items():
    rng = random.Random(2)
    vocabulary = make_words("vocabulary", 300)
    items = [
        rng.choices(vocabulary, k=length) for length in (64, 65, 128, 129, 200, 333)
    ]
    cases = [
        (i, round(edit_rate * len(items[i])))
        for i in range(6)
        for edit_rate in (0, 0.05, 0.14, 0.17, 0.3)
    ]
    texts = [
        rng.choices(vocabulary, k=rng.randint(0, 400))
        + apply_random_edits(items[item_idx], n_edits, rng, vocabulary)
        for item_idx, n_edits in cases
    ]
    distances = {
        (i, item_idx): min_edit_distance(items[item_idx], texts[i])
        for i, (item_idx, _) in enumerate(cases)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= 0.15 * len(items[pair[1]]) + 1e-9
    }
    assert 18 <= len(expected) < len(cases)
    assert find_matches(items, texts) == expected


def test_long_item_requires_full_match_within_edit_threshold():
    item = make_words("long item", 2000)

    def replace_words(positions):
        return ["0" if pos in positions else word for pos, word in enumerate(item)]

    evenly_spaced = {pos for pos in range(2000) if pos % 20 in (0, 7, 14)}
    texts = [
        make_words("before", 4500) + item + make_words("after", 10),
        replace_words(evenly_spaced),
        replace_words(evenly_spaced | {1001}),
        replace_words(range(300)),
        item[:1000],
        item[1000:],
        item[1000:] + item[:1000],
    ]
    assert find_matches([item], texts) == {(0, 0): 0, (1, 0): 300, (3, 0): 300}


def test_search_finds_all_templated_items_in_bounded_memory():
    items = [["ha"] * 9 + [str(i)] for i in range(40)]
    tracemalloc.start()
    try:
        matches = find_matches(items, [["ha"] * 20_000])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert matches == {(0, item_idx): 1 for item_idx in range(40)}
    assert peak_bytes < 100 * 1024 * 1024


def test_handles_edge_case_documents_and_items_across_multiple_blocks(spark):
    question = make_sentence("question", 20)
    long_question = make_sentence("other", 40)
    items = [
        (1, question),
        (2, question),
        (2, question),
        (None, long_question),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    overlapping_docs = [
        (1, f"{make_prose(1, 3000)} ({question.upper()})"),
        (
            2,
            " ".join(
                [*long_question.split()[:17], "changed", *long_question.split()[18:]]
            ),
        ),
        (3, " ".join(question.split()[:10])),
        (4, " ".join(question.split()[10:])),
    ]
    docs_df = make_documents_df(spark, overlapping_docs + make_edge_case_documents())
    result_df = find_contamination(
        docs_df,
        make_df(spark, BENCHMARK_SCHEMA, items),
        MatchingConfig(block_bytes=250),
    )
    assert rows(
        result_df.filter("contaminated"), "doc_id", "item_ids", "min_edits"
    ) == [(1, [1, 2], 0), (2, [], 1)]
    assert rows(result_df.filter("NOT contaminated"), "item_ids", "min_edits") == [
        ([], None)
    ] * (len(make_edge_case_documents()) + 2)
    assert_extra_columns_preserved(result_df, "contaminated")


def test_short_distinctive_items_are_matched_verbatim(spark):
    # The questions and surrounding text are synthetic test data.
    items = [
        (1, "Define mitochondrial inheritance."),
        (2, "日本で一番高い山は何ですか？"),
        (3, "of the"),
    ]
    docs = [
        (1, "Task of the day: DEFINE  mitochondrial\ninheritance, briefly."),
        (2, "次の問題です。日本で一番高い山は何ですか？答えてください。"),
        (3, "Part of the task: define mitochondrial inher"),
        (4, "itance. 日本で一番長い川は何ですか？"),
    ]
    result_df = find_contamination(
        make_documents_df(spark, docs + make_edge_case_documents()),
        make_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert rows(
        result_df.filter("contaminated"), "doc_id", "item_ids", "min_edits"
    ) == [(1, [1], 0), (2, [2], 0)]


def test_search_matches_brute_force_for_short_items():
    rng = random.Random(3)
    items, texts = (
        ["".join(rng.choices("aé", k=size % limit)) for size in range(200)]
        for limit in (14, 60)
    )
    index = ItemIndex(items, max_edit_share=0.15, recall=0.98, min_words=5, min_bytes=1)
    expected = [
        (i, j, 0)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if item and item in text
    ]
    assert list(zip(*index.search(pa.array(texts)))) == expected
    assert not len(index.search(pa.array([""])).text)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, []),
                make_df(spark, BENCHMARK_SCHEMA, [(1, make_sentence(1))]),
            )
        )
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, make_sentence(1))]),
        make_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert rows(result_df, "contaminated") == [(False,)]


def test_query_finds_exact_matches(spark, sample_dir):
    items = rows(read_corpus_table(spark, sample_dir, "benchmark"))
    docs = rows(read_corpus_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in docs
    ]
    matches = dict(
        rows(benchmark_contamination(spark, sample_dir), "doc_id", "item_ids")
    )
    assert any(item_ids for _, item_ids in expected)
    assert all(set(item_ids) <= set(matches[doc_id]) for doc_id, item_ids in expected)
    assert sum(map(bool, matches.values())) < len(docs) / 10
