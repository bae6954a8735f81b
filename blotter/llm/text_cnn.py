"""A small convolutional text classifier in NumPy (Kim, "Convolutional neural networks for sentence classification").

A word's embedding is the sum of the rows that the word and its stem hash to. Filters of several widths are convolved
over the whole text, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from blotter.llm.batches import as_objects, concatenated_ranges, tokenize_words

# Embedding row 0 stays zero and is reserved for the padding after each text.
_PADDING_INDEX = 0
_STEM_CHARS = 4
_WORDS_PER_BATCH = 2**14
_BATCH_SIZE = 32
_LEARNING_RATE = 0.3
# Each embedding row appears in few batches, so embeddings use a higher learning rate.
_EMBEDDING_LR_MULTIPLIER = 2.0
_DROPOUT = 0.2
# Assumed fraction of incorrect labels. Modelling it damps the gradient of examples the network cannot fit.
LABEL_NOISE = 0.05


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters."""

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 6
    least_steps: int = 300
    seed: int = 0


class HashedTexts(NamedTuple):
    """Tokenized texts, where ``codes`` indexes into ``rows``, the embedding row indices of each distinct word."""

    rows: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: TextCnnConfig) -> HashedTexts:
        """Tokenize, hash and pad texts. Padding keeps filters within one text and gives empty texts an activation."""
        vocabulary, codes, offsets = tokenize_words(texts)
        stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_CHARS)
        rows = np.hstack(
            [
                _hash_to_embedding_rows(vocabulary, 1, config.buckets),
                _hash_to_embedding_rows(stems, 2, config.buckets),
            ]
        )
        padding = max(config.widths)
        codes = np.insert(codes + 1, np.repeat(offsets[1:], padding), _PADDING_INDEX)
        return cls(
            np.pad(rows, ((1, 0), (0, 0))),
            codes,
            offsets + padding * np.arange(len(offsets)),
        )

    @classmethod
    def joined(cls, batches: list[HashedTexts]) -> HashedTexts:
        row_offsets = np.cumsum([0, *(len(batch.rows) for batch in batches)]).astype(
            np.int32
        )
        return cls(
            np.concatenate([batch.rows for batch in batches]),
            np.concatenate(
                [batch.codes + offset for batch, offset in zip(batches, row_offsets)]
            ),
            np.cumsum(
                np.concatenate([[0], *(np.diff(batch.bounds) for batch in batches)])
            ),
        )

    def take(self, indices: np.ndarray) -> HashedTexts:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        codes = self.codes[concatenated_ranges(self.bounds[indices], lengths)]
        return HashedTexts(
            self.rows.take(codes, axis=0),
            np.arange(len(codes)),
            np.append(0, np.cumsum(lengths)),
        )


def _hash_to_embedding_rows(words: pa.Array, seed: int, num_buckets: int) -> np.ndarray:
    """Hash each word to two embedding rows, so words that collide in one remain distinguishable."""
    dict_encoded = pc.dictionary_encode(words.cast(pa.binary()))
    digests = b"".join(
        [
            xxhash.xxh3_64_digest(word, seed)
            for word in as_objects(dict_encoded.dictionary)
        ]
    )
    rows = np.frombuffer(digests, "<u4").reshape(-1, 2) % (num_buckets - 1) + 1
    return rows.astype(np.int32).take(dict_encoded.indices.to_numpy(), axis=0)


class Gradients(NamedTuple):
    """Loss gradients for each parameter. Embedding gradients cover only the ``rows`` selected by max pooling."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class TextCnn:
    """The network's parameters. ``filters[offset, filter]`` is zero for offsets at or beyond the filter's width."""

    def __init__(self, config: TextCnnConfig) -> None:
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.shape = config
        self._in_filter = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        self.embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        init_std = 1 / np.sqrt(config.dimensions * widths)[:, None]
        filters = (
            rng.standard_normal((widths.max(), len(widths), config.dimensions))
            * init_std
            * self._in_filter
        )
        self.filters = filters.astype(np.float32)
        self.filter_biases = np.full(len(widths), 0.1, np.float32)
        self.weights = np.full(len(widths), 0.1, np.float32)
        self.bias = np.zeros(1, np.float32)

    def logits(self, texts: HashedTexts) -> np.ndarray:
        """Return the logit of each text. Activations are max-pooled in chunks to support texts of any length."""
        pooled = np.zeros((len(self.weights), len(texts.bounds) - 1), np.float32)
        vectors = self._vectors(texts)
        overlap = len(self.filters) - 1
        for start in range(0, len(texts.codes) - overlap, _WORDS_PER_BATCH):
            activations = self._convolve(
                vectors.take(
                    texts.codes[start : start + _WORDS_PER_BATCH + overlap], axis=0
                )
            )
            self._silence_padding(activations, texts.bounds - start)
            first, last = (
                np.searchsorted(
                    texts.bounds, [start, start + activations.shape[1] - 1], "right"
                )
                - 1
            )
            chunk_max = np.maximum.reduceat(
                activations,
                np.maximum(texts.bounds[first : last + 1] - start, 0),
                axis=1,
            )
            np.maximum(
                pooled[:, first : last + 1], chunk_max, out=pooled[:, first : last + 1]
            )
        return self.weights.astype(np.float64) @ pooled + self.bias

    def gradients(self, texts: HashedTexts, labels: np.ndarray) -> Gradients:
        """Compute gradients of the mean log loss, assuming each label is wrong with probability ``LABEL_NOISE``."""
        vectors = self._vectors(texts).take(texts.codes, axis=0)
        activations = self._convolve(vectors)
        self._silence_padding(activations, texts.bounds)
        spans = zip(texts.bounds[:-1], texts.bounds[1:])
        max_positions = np.array(
            [start + activations[:, start:end].argmax(axis=1) for start, end in spans]
        )
        pooled = np.maximum(activations[np.arange(len(activations)), max_positions], 0)

        probs = sigmoid(pooled @ self.weights + self.bias)
        noisy_probs = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * probs
        grad_scale = (
            (1 - 2 * LABEL_NOISE)
            * probs
            * (1 - probs)
            / (noisy_probs * (1 - noisy_probs))
        )
        grad_logits = ((noisy_probs - labels) * grad_scale / len(labels)).astype(
            np.float32
        )
        grad_pooled = grad_logits[:, None] * self.weights * (pooled > 0)
        window_positions = (
            max_positions[:, None, :] + np.arange(len(self.filters))[:, None]
        )
        grad_windows = grad_pooled[:, None, :, None]
        return Gradients(
            rows=texts.rows[texts.codes[window_positions.ravel()]],
            embeddings=(grad_windows * self.filters).reshape(-1, self.shape.dimensions),
            filters=(grad_windows * vectors[window_positions]).sum(axis=0)
            * self._in_filter,
            filter_biases=grad_pooled.sum(axis=0),
            weights=grad_logits @ pooled,
            bias=grad_logits.sum(keepdims=True),
        )

    def _vectors(self, texts: HashedTexts) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in texts.rows.T)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return activations of shape (filters, positions), omitting the last few positions, which are padding."""
        num_positions = len(vectors) - len(self.filters) + 1
        activations = (
            self.filters[0] @ vectors[:num_positions].T + self.filter_biases[:, None]
        )
        for offset in range(1, len(self.filters)):
            activations += (
                self.filters[offset] @ vectors[offset : offset + num_positions].T
            )
        return activations

    def _silence_padding(self, activations: np.ndarray, offsets: np.ndarray) -> None:
        """Zero the activations at each text's last padding positions, where filters would overlap the next text."""
        positions = (offsets[:, None] - np.arange(1, len(self.filters))).ravel()
        activations[
            :, positions[(positions >= 0) & (positions < activations.shape[1])]
        ] = 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def train(texts: HashedTexts, labels: np.ndarray, config: TextCnnConfig) -> TextCnn:
    """Fit by mini-batch gradient descent. If a class is missing, always predict the smoothed positive rate."""
    network = TextCnn(config)
    if len(np.unique(labels)) < 2:
        network.weights[:] = 0
        network.bias[:] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return network

    rng = np.random.default_rng(config.seed)
    evidence = _compute_label_evidence(texts, labels, config.buckets)
    _initialize_from_evidence(network, evidence)
    # Freeze rows without evidence at zero, or the network would memorize training texts by their rare words.
    is_trainable = evidence != 0
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    num_steps = max(config.least_steps, config.epochs * len(labels) // _BATCH_SIZE)
    for step in range(num_steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        batch = texts.take(batch_indices)
        # Word dropout keeps the network from relying on only a few words of a text.
        batch.rows[rng.random(len(batch.rows)) < _DROPOUT] = _PADDING_INDEX
        gradients = network.gradients(batch, labels[batch_indices])

        learning_rate = _LEARNING_RATE * (1 - step / num_steps)
        for name in ("filters", "filter_biases", "weights", "bias"):
            getattr(network, name)[:] -= learning_rate * getattr(gradients, name)
        embedding_update = (
            _EMBEDDING_LR_MULTIPLIER * learning_rate * gradients.embeddings
        )
        for rows in gradients.rows.T:
            np.subtract.at(
                network.embeddings, rows, embedding_update * is_trainable[rows, None]
            )
    # The batches were class-balanced, so correct the bias for the class prior.
    network.bias += np.log(len(class_indices[1]) / len(class_indices[0]))
    return network


def _compute_label_evidence(
    texts: HashedTexts, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each embedding row by how far the lower confidence bound of its positive rate exceeds the base rate."""
    counts = np.zeros((2, num_buckets), np.float32)
    for label, start, end in zip(labels, texts.bounds[:-1], texts.bounds[1:]):
        counts[label, texts.rows[texts.codes[start:end]].ravel()] += 1
    doc_freq = np.maximum(counts.sum(axis=0), 1)
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (
        counts[1] + 2 - 2 * np.sqrt(counts[0] * counts[1] / doc_freq + 1)
    ) / (doc_freq + 4)
    evidence = (
        np.maximum(lower_bound - labels.mean(), 0)
        / (1 - labels.mean())
        * (counts[1] >= 2)
    )
    evidence[_PADDING_INDEX] = 0
    return evidence


def _initialize_from_evidence(network: TextCnn, evidence: np.ndarray) -> None:
    """Warm-start the network. With a random start, max pooling would let few words of a long text be learned."""
    network.embeddings[:, 0] = evidence
    network.filters[:, :, 0] = np.abs(network.filters[:, :, 0])
