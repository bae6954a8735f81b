from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from blotter.llm.corpus import read_corpus_table
from blotter.llm.queries import toxicity_scores
from blotter.llm.text_cnn import (
    LABEL_NOISE,
    TextCnnConfig,
    HashedTexts,
    TextCnn,
    sigmoid,
)
from blotter.llm.toxicity import SampleLimits, fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_prose,
    make_sentence,
)
from tests.support.compare import rows
from tests.support.records import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholder for a toxic word.
TOXIC_TOKEN = "zqxwy"
TINY_ARCHITECTURE = TextCnnConfig(buckets=64, dimensions=3, filters_per_width=2)


@pytest.fixture
def network():
    network = TextCnn(TINY_ARCHITECTURE)
    network.embeddings[1:] = np.random.default_rng(0).normal(size=(63, 3))
    return network


def test_gradients_match_finite_differences(network):
    texts = HashedTexts.of(
        pa.array([make_sentence(1), "", make_sentence(2, 2)]), TINY_ARCHITECTURE
    )
    labels = np.array([1, 0, 0])

    def log_loss():
        probabilities = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * sigmoid(
            network.logits(texts)
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(texts, labels)
    embedding_gradient = np.zeros_like(network.embeddings)
    np.add.at(embedding_gradient, gradients.rows, gradients.embeddings[:, None])
    for name in ("embeddings", "filters", "filter_biases", "weights", "bias"):
        gradient = (
            embedding_gradient if name == "embeddings" else getattr(gradients, name)
        )
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        initial_loss = log_loss()
        getattr(network, name)[:] += step
        assert log_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )
        getattr(network, name)[:] -= step


def test_score_is_independent_of_other_texts_in_batch(network):
    texts = [make_sentence(1), "", make_prose(2, 3000), "one", make_sentence(3)]
    unbatched_logits = [
        network.logits(HashedTexts.of(pa.array([text]), TINY_ARCHITECTURE))[0]
        for text in texts
    ]
    assert network.logits(
        HashedTexts.of(pa.array(texts), TINY_ARCHITECTURE)
    ) == pytest.approx(unbatched_logits, abs=1e-5)


def test_detects_toxic_token_at_end_of_long_text_and_uses_per_language_thresholds(
    spark,
):
    examples = [
        (i, make_prose(i, 2).replace("\n", f" {TOXIC_TOKEN * (i % 4 == 0)} "))
        for i in range(600)
    ]
    # Documents in the "mild" language are labeled non-toxic even if they contain the token.
    lang = when(col("doc_id").between(0, 59), "mild").when(
        col("doc_id") < 600, "strict"
    )
    labels = [(i, int(i % 4 == 0 and i >= 60)) for i in range(600)]
    labels += [(None, 1), (903, None), (904, 0), (904, 0), (-5, 0), (12345, 1)]
    docs_df = make_documents_df(
        spark,
        examples
        + make_edge_case_documents()
        + [(777, f"{make_prose(7, 3000)} {TOXIC_TOKEN}")],
    ).withColumn("lang", lang)

    model = fit_toxicity_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), SampleLimits(max_texts=200)
    )
    scored_df = score_toxicity(docs_df, model)

    predictions = rows(scored_df, "text", "score", "predicted")
    assert len(predictions) == 601 + len(make_edge_case_documents())
    for text, score, predicted in predictions:
        assert 0 <= score <= 1
        assert predicted == (score >= 0.5) == (TOXIC_TOKEN in (text or ""))
    assert rows(scored_df.filter("flagged").groupBy("lang").count()) == [
        (None, 1),
        ("strict", 135),
    ]
    assert_extra_columns_preserved(scored_df, "score")


def test_handles_empty_corpus_and_labels(spark):
    empty_df, single_doc_df = (
        make_documents_df(spark, docs).withColumn("lang", lit("en"))
        for docs in ([], [(1, "word")])
    )
    model = fit_toxicity_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert rows(score_toxicity(empty_df, model)) == []
    assert rows(score_toxicity(single_doc_df, model), "predicted", "threshold") == [
        (0, 0.5)
    ]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = dict(
        rows(read_corpus_table(spark, sample_dir, "labels"), "doc_id", "toxic")
    )
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0}
    scores = rows(
        toxicity_scores(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert {
        doc_id for doc_id, is_held_out, _, _ in scores if is_held_out
    } & labels.keys() == held_out_ids
    accuracy = fmean(
        predicted == labels[doc_id]
        for doc_id, _, _, predicted in scores
        if doc_id in held_out_ids
    )
    assert accuracy > max(0.9, fmean(labels[doc_id] == 0 for doc_id in held_out_ids))

    flipped_labels = {
        "doc_id": list(labels),
        "toxic": [label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    modified_docs_df = read_corpus_table(spark, sample_dir).withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    modified_docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    retrained_scores = dict(
        rows(toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        {doc_id: score for doc_id, _, score, _ in scores}, abs=1e-5
    )
