"""Score documents for toxicity with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of labelled texts. Spark scores all remaining labelled rows to calibrate
it: first globally, so that a score of 0.5 best separates the classes, and then per language.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    map_from_arrays,
    min_by,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    tanh,
    try_element_at,
    when,
    xxhash64,
)

from blotter.llm.batches import apply_slice_udf, iter_slices
from blotter.llm.corpus import add_struct_fields, text_or_empty
from blotter.llm.text_cnn import TextCnnConfig, HashedTexts, TextCnn, sigmoid, train
from blotter.operators.joins import can_broadcast
from blotter.workspace import scratch_tables

# Grid of candidate thresholds in logit space. Logits are binned to the same grid for counting.
_GRID_STEP = 0.125
_GRID_END = 96
# Penalty, in errors, for shifting a threshold by one logit. Languages with few labels stay near the global threshold.
_SHRINKAGE = 0.05
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the labelled sample used to train the network on the driver."""

    max_texts: int = 10_000
    max_bytes: int = 32 * 1024 * 1024
    # Training holds a batch of whole texts in memory, so longer texts are used only for calibration.
    max_text_bytes: int = 256 * 1024
    # Fraction of texts held out from training, so that even a small corpus has calibration data.
    held_back: float = 0.15


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated network and the per-language score thresholds for flagging a text."""

    network: TextCnn
    thresholds: Mapping[str, float]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TextCnnConfig = TextCnnConfig(),
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``, ``lang``) that have a row in ``labels`` (``doc_id``, ``toxic``).

    Label rows with nulls are ignored. If an id or a sampled text has several labels, the maximum is used.
    The sample takes the distinct texts with the lowest hashes, so it is independent of ids, order and partitioning.
    If either class has no examples, all texts get the same score.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    texts = docs.select(
        "doc_id",
        col("lang").cast("string"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    with scratch_tables(docs.sparkSession, "toxicity") as persist:
        # Sample and score texts without shuffling them. Only narrow rows are shuffled for the label joins.
        doc_labels = persist(doc_labels)
        if can_broadcast(doc_labels):
            texts = texts.join(broadcast(doc_labels), "doc_id", "left_semi")
        sizes = texts.select(
            "doc_id", text_hash.alias("draw"), octet_length("text").alias("size")
        )
        sample = _draw_sample(sizes.join(doc_labels, "doc_id"), limits)
        train_df = (
            texts.select(text_hash.alias("draw"), "text")
            .join(broadcast(sample), "draw")
            .dropDuplicates(["draw"])
        )
        network = _train_network(persist(train_df), config)

        holdout_df = texts.withColumn("draw", text_hash).join(
            broadcast(sample), "draw", "left_anti"
        )
        scored_df = holdout_df.select(
            "doc_id", "lang", _logit(docs.sparkSession, network).alias("logit")
        )
        scored_df = persist(scored_df.join(doc_labels, "doc_id"))
        global_threshold = _tune_thresholds(scored_df.withColumn("lang", lit(""))).get(
            "", 0.0
        )
        lang_thresholds = _tune_thresholds(
            scored_df.dropna().withColumn("logit", col("logit") - global_threshold)
        )
    network.bias -= global_threshold
    return ToxicityModel(
        network,
        {
            language: float(sigmoid(logit))
            for language, logit in lang_thresholds.items()
        },
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if the score is at least 0.5.

    Both depend only on the text. ``threshold`` is looked up by ``lang``, defaulting to 0.5 for a null or unlabelled
    language, and ``flagged`` is true if the score is at or above it. Null and empty texts all get the same score.
    """
    score = 0.5 + 0.5 * tanh(_logit(docs.sparkSession, model.network) / 2)
    languages = lit(list(model.thresholds)).cast("array<string>")
    thresholds = map_from_arrays(
        languages, lit(list(model.thresholds.values())).cast("array<double>")
    )
    threshold = coalesce(
        try_element_at(thresholds, col("lang").cast("string")), lit(0.5)
    )
    return add_struct_fields(
        docs, struct(score.alias("score"), threshold.alias("threshold"))
    ).withColumns(
        {
            "predicted": (col("score") >= 0.5).cast("int"),
            "flagged": col("score") >= col("threshold"),
        }
    )


def _draw_sample(sizes: DataFrame, limits: SampleLimits) -> DataFrame:
    """Return ``draw`` (the text hash) and ``toxic`` for at most ``limits.max_texts`` texts, bounding the broadcast."""
    is_holdout = col("draw") >= (1 - limits.held_back) * 2.0**63
    eligible_df = sizes.filter(~is_holdout & (col("size") <= limits.max_text_bytes))
    deduped_df = eligible_df.groupBy("draw").agg(
        F.max("size").alias("size"), F.max("toxic").alias("toxic")
    )
    candidates = (
        deduped_df.orderBy("draw").limit(limits.max_texts).toArrow().sort_by("draw")
    )
    within_budget = (
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= limits.max_bytes
    )
    return sizes.sparkSession.createDataFrame(
        candidates.filter(within_budget).select(["draw", "toxic"])
    )


def _train_network(train_df: DataFrame, config: TextCnnConfig) -> TextCnn:
    table = train_df.toArrow().sort_by("draw")
    texts = table["text"].combine_chunks()
    labels = table["toxic"].to_numpy().astype(np.int64)
    batches = [
        HashedTexts.of(texts[row_slice], config) for row_slice in iter_slices(texts)
    ]
    return train(
        HashedTexts.joined(batches or [HashedTexts.of(texts, config)]), labels, config
    )


def _logit(spark: SparkSession, network: TextCnn) -> Column:
    """Broadcast the network and return a logit column. The architecture fixes the network's size, 16 MB by default."""
    broadcast_network = spark.sparkContext.broadcast(network)

    def predict_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_network.value.logits(
                HashedTexts.of(texts, broadcast_network.value.shape)
            )
        )

    return apply_slice_udf(predict_logits, "double", make_valid_utf8(text_or_empty()))


def _tune_thresholds(scored_df: DataFrame) -> dict[str, float]:
    """Find the logit threshold with the fewest errors per ``lang``. Near misses count partially, favouring a margin."""
    logit_bin = greatest(
        lit(-_GRID_END), least(lit(_GRID_END), F.round(col("logit") / _GRID_STEP))
    )
    counts = scored_df.groupBy("lang", "toxic", logit_bin.alias("level")).count()
    candidates = counts.withColumn(
        "cut", explode(sequence(lit(-_GRID_END), lit(_GRID_END)))
    )
    margin = (col("level") - col("cut")) * when(col("toxic"), _GRID_STEP).otherwise(
        -_GRID_STEP
    )
    errors = candidates.groupBy("lang", "cut").agg(
        F.sum(col("count") / (1 + exp(2 * margin))).alias("errors")
    )
    threshold = col("cut") * _GRID_STEP
    cost = F.round(col("errors") + _SHRINKAGE * threshold * threshold, 6)
    best_rows = (
        errors.groupBy("lang")
        .agg(min_by(threshold, struct(cost, threshold)))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(best_rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    return dict(best_rows)
