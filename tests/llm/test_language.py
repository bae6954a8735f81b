from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from blotter.llm.corpus import read_corpus_table
from blotter.llm.language import (
    estimate_mixture_weights,
    fit_language_model,
    identify_languages,
)
from blotter.llm.queries import language_mixtures
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_words,
)
from tests.support.compare import rows
from tests.support.records import make_df

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "aeioklmn", "bb": "aeiurstv", "cc": "абвгдеж"}


def make_multilingual_text(**counts):
    return " ".join(
        word
        for lang, count in counts.items()
        for word in make_words(count, count, ALPHABETS[lang])
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "unlabelled words"), ("zz", None), ("zz", "123")]
    training_rows = [
        (lang, make_multilingual_text(**{lang: 5000})) for lang in ALPHABETS
    ]
    return fit_language_model(
        make_df(
            spark,
            "lang string, text string",
            training_rows + training_rows[:1] + invalid_rows,
        )
    )


def test_mixture_weights_maximize_likelihood():
    likelihoods = np.random.default_rng(0).uniform(0.01, 1, (2, 50)) ** 4
    max_log_likelihood = max(
        np.log(np.array([w, 1 - w]) @ likelihoods).sum()
        for w in np.linspace(0, 1, 1001)
    )
    assert estimate_mixture_weights(likelihoods)[1] == pytest.approx(
        max_log_likelihood, abs=0.01
    )


def test_detects_language_mixtures_and_ignores_single_foreign_word(spark, model):
    texts = [
        make_multilingual_text(aa=300),
        make_multilingual_text(aa=90, bb=210),
        make_multilingual_text(aa=150, bb=60, cc=90),
        make_multilingual_text(bb=3000, aa=1),
    ]
    predictions = rows(
        identify_languages(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "mixture",
    )
    expected = [
        {"aa": 1},
        {"bb": 0.7, "aa": 0.3},
        {"aa": 0.5, "cc": 0.3, "bb": 0.2},
        {"bb": 1},
    ]
    assert model.languages == tuple(ALPHABETS)
    assert [row[1] for row in predictions] == ["aa", "bb", "aa", "bb"]
    mixtures = [
        {component["lang"]: component["share"] for component in row[2]}
        for row in predictions
    ]
    assert mixtures == [pytest.approx(weights, abs=0.03) for weights in expected]


def test_only_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        make_documents_df(spark, [(1, "12 + 3 😀"), *make_edge_case_documents()]), model
    )
    predictions = rows(result_df, "text", "lang_pred", "score")
    assert len(predictions) == len(make_edge_case_documents()) + 1
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert_extra_columns_preserved(result_df, "score")


def test_handles_empty_corpus_or_training_set(spark, model):
    assert rows(identify_languages(make_documents_df(spark, []), model)) == []
    empty_model = fit_language_model(make_df(spark, "lang string, text string", []))
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), empty_model),
        "lang_pred",
    ) == [("und",)]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_mixtures(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
    predictions = rows(predictions_df, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in predictions
    )
    assert (
        fmean(
            lang == lang_pred
            for _, held_out, lang, lang_pred in predictions
            if held_out
        )
        > 0.97
    )
