"""Language identification for texts that may mix languages.

Each language is a distribution over hashed byte n-grams, counted over all labelled texts. A word's likelihood is
that of its n-grams, and each word in a text is drawn from a mixture of languages. Expectation-maximisation estimates
the mixture weights, and a language is added only if it improves the log likelihood by more than a penalty
(based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from blotter.llm.batches import (
    map_batches,
    apply_slice_udf,
    tokenize_words,
    get_bytes_and_offsets,
    iter_slices,
)
from blotter.llm.corpus import add_struct_fields, text_or_empty

UNDETERMINED_LANGUAGE = "und"

# Together these cap the model at 64 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_MAX_NGRAM_ORDER = 4
# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.01
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_RESULT_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("mixture", pa.list_(_LANGUAGE_SHARE_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages`` and the log probability of every n-gram bucket, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixturePenalty:
    """The log-likelihood gain required to add another language to a text's mixture."""

    fixed: float = 3.0
    # Languages share some words, so the gain from a spurious language grows with text length.
    per_word: float = 0.01


def fit_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Fit an n-gram model on the full text of every row with a ``lang`` and a letter. Rows are not deduplicated."""
    texts = labelled_docs.filter(
        col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    )
    texts = texts.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    distinct_languages = (
        labelled_docs.select(col("lang").cast("string")).dropna().distinct()
    )
    languages = sorted(row.lang for row in distinct_languages.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model has at most {MAX_LANGUAGES} languages")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2**_BUCKET_BITS))
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts[languages.index(language)] += sum(
                    _count_ngrams(lang_texts[rows]) for rows in iter_slices(lang_texts)
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts = map_batches(
        texts, count_partition_ngrams, "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[nonzero_rows] / counts[nonzero_rows].sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / 2**_BUCKET_BITS
    return LanguageModel(
        tuple(languages[row] for row in nonzero_rows),
        np.log(smoothed).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: MixturePenalty = MixturePenalty()
) -> DataFrame:
    """Add each full text's ``mixture`` of languages and shares, the top language as ``lang_pred``, and its ``score``.

    The score is the top language's share, multiplied by its posterior probability if it is the only language, so
    short ambiguous texts score low. Ties are broken by language name. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with a score of 0 and an empty mixture. Only ``text`` is read.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "struct<lang_pred:string,score:double,mixture:array<struct<lang:string,share:double>>>"
    text = make_valid_utf8(text_or_empty())
    return add_struct_fields(
        docs,
        apply_slice_udf(
            lambda texts: _identify_batch(broadcast_model.value, penalty, texts),
            schema,
            text,
        ),
    )


def estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a languages-by-words likelihood matrix and return the mixture weights and log likelihood."""
    weights = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights
        weights = (
            weights
            * (likelihoods @ (1 / (weights @ likelihoods)))
            / likelihoods.shape[1]
        )
        if (weights - prev_weights).max() < _TOLERANCE:
            break
    return weights, float(np.log(weights @ likelihoods).sum())


def select_languages(
    likelihoods: np.ndarray, penalty: MixturePenalty
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the row indices of the selected languages, their mixture weights and a confidence score.

    Compares the best single language with mixtures of the top k >= 2 languages, ranked by weight in the full mixture.
    """
    language_penalty = penalty.fixed + penalty.per_word * likelihoods.shape[1]
    single_scores = np.log(likelihoods).sum(axis=1)
    best_score = single_scores.max()
    selection = (
        single_scores.argmax(keepdims=True),
        np.ones(1),
        1 / np.exp(single_scores - single_scores.max()).sum(),
    )
    all_weights, upper_bound = estimate_mixture_weights(likelihoods)
    ranking = np.argsort(-all_weights, kind="stable")
    for num_extra in range(1, len(ranking)):
        if upper_bound - num_extra * language_penalty <= best_score:
            break
        weights, log_likelihood = estimate_mixture_weights(
            likelihoods[ranking[: num_extra + 1]]
        )
        if log_likelihood - num_extra * language_penalty > best_score:
            best_score = log_likelihood - num_extra * language_penalty
            selection = (ranking[: num_extra + 1], weights, 1.0)
    return selection


def _identify_batch(
    model: LanguageModel, penalty: MixturePenalty, texts: pa.Array
) -> pa.Array:
    results = [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts)
    vocabulary, codes, offsets = tokenize_words(texts)
    if model.languages and len(codes):
        likelihoods = _word_likelihoods(model, vocabulary)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_letter).tolist():
            text_likelihoods = likelihoods.take(
                codes[offsets[row] : offsets[row + 1]], axis=1
            )
            lang_indices, weights, confidence = select_languages(
                text_likelihoods, penalty
            )
            mixture = [
                (model.languages[lang_indices[i]], weights[i])
                for i in np.lexsort((lang_indices, -weights))
            ]
            results[row] = (
                mixture[0][0],
                min(1.0, mixture[0][1] * confidence),
                mixture,
            )
    return pa.array(results, _RESULT_TYPE)


def _word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return likelihoods per language (rows) and word (columns), relative to each word's most likely language."""
    buckets, ngram_counts = _hash_ngrams(vocabulary)
    starts = np.cumsum(ngram_counts) - ngram_counts
    log_likelihoods = np.array(
        [np.add.reduceat(row.take(buckets), starts) for row in model.log_probabilities],
        np.float64,
    )
    # Each byte appears in n-grams of every order, so divide by the number of orders to avoid overcounting evidence.
    return np.exp(
        np.maximum(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_ORDER, -20
        )
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    vocabulary, codes, _ = tokenize_words(texts)
    buckets, ngram_counts = _hash_ngrams(vocabulary)
    return np.bincount(
        buckets,
        np.repeat(np.bincount(codes, minlength=len(vocabulary)), ngram_counts),
        2**_BUCKET_BITS,
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each space-padded word. Return the buckets in word order and the n-gram count per word."""
    space = pa.scalar(" ", vocabulary.type)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(space, space, vocabulary)
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    byte_windows = np.ndarray(
        len(data), "<u4", np.pad(data, (0, 3)), strides=(1,)
    ).copy()
    buckets = np.empty((len(data), _MAX_NGRAM_ORDER), np.uint16)
    for order in range(_MAX_NGRAM_ORDER):
        ngrams = byte_windows & np.uint32(2 ** (8 * order + 8) - 1)
        buckets[:, order] = ((ngrams ^ (ngrams >> 15)) * np.uint32(0x9E3779B1)) >> (
            32 - _BUCKET_BITS
        )
    in_word = np.column_stack(
        [remaining_bytes > order for order in range(_MAX_NGRAM_ORDER)]
    )
    return buckets[in_word], np.add.reduceat(
        np.minimum(remaining_bytes, _MAX_NGRAM_ORDER), offsets[:-1]
    )
