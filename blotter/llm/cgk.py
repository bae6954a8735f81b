"""An index for approximate matching of word sequences anywhere in long texts.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, and a random bit derived from the step and the word decides whether to advance. Two walks misaligned
by an edit soon realign, so a small edit distance becomes a small Hamming distance. Each hash table samples some
coordinates, and sequences that agree on all of them are candidates. Embeddings are added until the measured recall
reaches the target.

Distortion is quadratic in the edit distance, so long items are indexed in segments. A match within the allowed edit
ratio is also within that ratio on at least one segment, and the full item is verified around that segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import concatenated_ranges, tokenize_words
from blotter.llm.verbatim import ExactMatchIndex

# About four words of English or seven characters of Chinese.
MIN_DISTINCTIVE_BYTES = 20

# Word ids start at 1. Out-of-vocabulary words can share one id because none of them matches any item.
_UNKNOWN_WORD_ID = 0

_NUM_HASH_TABLES = 4
_NUM_SAMPLES = 5
_NUM_TRIALS = 1000
_MAX_EMBEDDINGS = 256
# Maximum words per segment. Longer items are split evenly.
_SEGMENT_WORDS = 64
# Segments up to this multiple of a size class's minimum length share its search windows.
_SIZE_CLASS_RATIO = 1.5
_FILTER_BITS = 18
_STARTS_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20
_CELLS_PER_BATCH = 2**20


class Matches(NamedTuple):
    """Matching (text index, item index) pairs, with the minimum edit distance found for each."""

    text: np.ndarray
    item: np.ndarray
    edits: np.ndarray


@dataclass(frozen=True)
class Embedding:
    """A CGK random walk and the coordinates sampled by each of its hash tables."""

    # One odd multiplier per step. The walk advances if the top bit of (~word_id * multiplier) is set.
    coins: np.ndarray
    samples: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, num_steps: int, rng: np.random.Generator) -> Embedding:
        def random_odd_ints(*shape: int) -> np.ndarray:
            return rng.integers(0, 2**32, shape, np.uint32) | 1

        samples = np.array(
            [
                rng.choice(num_steps, min(_NUM_SAMPLES, num_steps), replace=False)
                for _ in range(_NUM_HASH_TABLES)
            ]
        )
        return cls(
            random_odd_ints(samples.max() + 1),
            samples,
            random_odd_ints(*samples.shape, 1),
        )

    def walk(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the word emitted at each step (rows) of the walk from each start position (columns)."""
        emitted = np.empty((len(self.coins), len(starts)), np.uint32)
        positions = starts.copy()
        for multiplier, row in zip(self.coins, emitted):
            words.take(positions, out=row, mode="clip")
            positions += (~row * multiplier).view(np.int32) < 0
        return emitted

    def signatures(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the sampled words per table (rows) and start (columns). The hash is 0 if any of them is unknown."""
        sampled = self.walk(words, starts)[self.samples]
        return np.where(
            sampled.all(axis=1),
            (sampled * self.weights).sum(axis=1, dtype=np.uint32) | 1,
            0,
        )


class _Collisions(NamedTuple):
    """Lookup result: each query ``column`` collides with ``count`` segments in ``parts``, from index ``first``."""

    column: np.ndarray
    first: np.ndarray
    count: np.ndarray
    parts: np.ndarray

    def pairs(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column and segment id of every collision in columns [start, end)."""
        in_range = (self.column >= start) & (self.column < end)
        counts = self.count[in_range]
        return (
            np.repeat(self.column[in_range], counts),
            self.parts[concatenated_ranges(self.first[in_range], counts)],
        )


class _SignatureTable:
    """Maps signatures to segment ids. A bitmap filter rejects most misses before the binary search."""

    def __init__(self, signatures: np.ndarray, segment_ids: np.ndarray) -> None:
        table, column = np.nonzero(signatures)
        order = np.argsort(signatures[table, column])
        self._signatures = signatures[table, column][order]
        self._parts = segment_ids[column[order]].astype(np.int32)
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._signatures >> (32 - _FILTER_BITS)] = True

    def look_up(self, signatures: np.ndarray) -> _Collisions:
        table, column = np.nonzero(
            self._filter.take(signatures >> (32 - _FILTER_BITS)) & (signatures != 0)
        )
        start, end = (
            np.searchsorted(self._signatures, signatures[table, column], side)
            for side in ("left", "right")
        )
        is_hit = end > start
        return _Collisions(
            column[is_hit], start[is_hit], (end - start)[is_hit], self._parts
        )


class _SizeClass:
    """Embeddings and hash tables for segments of similar length, which is also the search window length.

    Windows start only every ``stride`` words. To compensate, each segment is indexed at its first ``stride`` offsets.
    """

    def __init__(
        self,
        segments: dict[int, np.ndarray],
        max_edits: np.ndarray,
        recall: float,
        rng: np.random.Generator,
    ):
        segment_ids = np.array(list(segments))
        min_length = min(map(len, segments.values()))
        self.stride = min(max(1, min_length // 8), 8)
        self._shortest_by_edits = {
            int(max_edits[i]): len(segments[i])
            for i in sorted(segments, key=lambda i: -len(segments[i]))
        }
        # A walk advances on half its steps on average, so one of this length rarely leaves the window.
        num_steps = max(1, int(1.6 * (min_length - self.stride + 1)))

        words, offsets = _concat_with_padding(list(segments.values()), num_steps)
        starts = (offsets[:, None] + np.arange(self.stride)).ravel()
        start_segment_ids = np.repeat(segment_ids, self.stride)
        trial_ids = rng.choice(segment_ids, _NUM_TRIALS)
        trial_words, trial_starts = _concat_with_padding(
            [_apply_random_edits(segments[i], max_edits[i], rng) for i in trial_ids],
            num_steps,
        )
        trial_starts += rng.integers(0, self.stride, _NUM_TRIALS)

        self._tables: list[tuple[Embedding, _SignatureTable]] = []
        is_indexed = np.zeros(len(starts), bool)
        is_found = np.zeros(_NUM_TRIALS, bool)
        # Once every start of every segment has a signature, no exact match can be missed.
        while not is_indexed.all() or is_found.mean() < recall:
            if len(self._tables) == _MAX_EMBEDDINGS:
                raise ValueError(
                    f"a recall of {recall} is out of reach with so many edits"
                )
            embedding = Embedding.draw(num_steps, rng)
            signatures = embedding.signatures(words, starts)
            # Compare each trial only with its source segment, however many others share the signature.
            expected = signatures.reshape(
                _NUM_HASH_TABLES, len(segment_ids), self.stride
            )[:, np.searchsorted(segment_ids, trial_ids)]
            is_found |= (
                (
                    expected
                    == embedding.signatures(trial_words, trial_starts)[:, :, None]
                )
                & (expected != 0)
            ).any(axis=(0, 2))
            is_indexed |= signatures.any(axis=0)
            self._tables.append(
                (embedding, _SignatureTable(signatures, start_segment_ids))
            )

    def candidates(
        self, words: np.ndarray, known_cumsum: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct colliding (window start, segment id) pairs in bounded batches."""
        # Every unknown word costs an edit, which prunes most windows before they are embedded.
        is_candidate = np.zeros(len(words), bool)
        for max_edits, length in self._shortest_by_edits.items():
            is_candidate |= (
                known_cumsum[length : length + len(words)] - known_cumsum[: len(words)]
                >= length - max_edits
            )
        starts = -(-np.flatnonzero(is_candidate) // self.stride) * self.stride
        starts = starts[(np.diff(starts, prepend=-1) > 0) & (starts < len(words))]
        for batch_start in range(0, len(starts), _STARTS_PER_BATCH):
            yield from self._colliding(
                words, starts[batch_start : batch_start + _STARTS_PER_BATCH]
            )

    def _colliding(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield colliding pairs in batches. Templated items all hit the same windows, so pairs are counted first."""
        collisions = [
            table.look_up(embedding.signatures(words, starts))
            for embedding, table in self._tables
        ]
        counts = sum(
            np.bincount(hits.column, hits.count, len(starts)) for hits in collisions
        ).astype(np.int64)
        batch_starts = np.flatnonzero(
            np.diff((np.cumsum(counts) - counts) // _PAIRS_PER_BATCH, prepend=-1)
        )
        for batch_start, batch_end in pairwise([*batch_starts, len(starts)]):
            pairs = (hits.pairs(batch_start, batch_end) for hits in collisions)
            columns, segment_ids = np.divmod(
                np.unique(np.concatenate([cols * 2**32 + ids for cols, ids in pairs])),
                2**32,
            )
            yield starts[columns], segment_ids


class _ItemSegments(NamedTuple):
    """Per-segment metadata: parent ``item``, ``offset`` within it, ``length`` and maximum allowed ``edits``."""

    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    edits: np.ndarray


class ItemIndex:
    """Finds texts that contain an item with at most ``max_edit_share`` of its words inserted, deleted or replaced.

    ``recall`` is the target recall for matches with the maximum number of edits, at random positions. Closer matches
    have higher recall, and exact matches are always found. An item with fewer than ``min_words`` words is matched as
    an exact substring, even inside longer words, if it has at least ``min_bytes`` bytes. Items below both thresholds
    are treated as common phrases and are not reported.
    """

    def __init__(
        self,
        texts: Sequence[str],
        max_edit_share: float,
        recall: float,
        min_words: int,
        seed: int = 0,
        min_bytes: int = MIN_DISTINCTIVE_BYTES,
    ):
        def get_max_edits(lengths: np.ndarray) -> np.ndarray:
            return (lengths * max_edit_share + 1e-9).astype(np.int64)

        vocabulary, codes, self._bounds = tokenize_words(pa.array(texts, pa.string()))
        self._vocabulary = pc.unique(vocabulary)
        self._words = self._numbers_of(vocabulary)[codes]
        self._lengths = np.diff(self._bounds)
        self._edits = get_max_edits(self._lengths)

        normalized_texts = _join_normalized_words(vocabulary, codes, self._bounds)
        is_distinctive = pc.binary_length(normalized_texts).to_numpy() >= max(
            1, min_bytes
        )
        self._short_items = np.flatnonzero((self._lengths < min_words) & is_distinctive)
        self._verbatim = ExactMatchIndex(normalized_texts.take(self._short_items))

        segment_counts = np.where(
            self._lengths >= min_words, -(-self._lengths // _SEGMENT_WORDS), 0
        )
        item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        rank = concatenated_ranges(0, segment_counts)
        starts, ends = (
            self._lengths[item_idx] * (rank + side) // segment_counts[item_idx]
            for side in (0, 1)
        )
        self._parts = _ItemSegments(
            item_idx, starts, ends - starts, get_max_edits(ends - starts)
        )

        rng = np.random.default_rng(seed)
        self._classes: list[_SizeClass] = []
        remaining = np.arange(len(item_idx))
        while len(remaining):
            in_class = (
                self._parts.length[remaining]
                <= _SIZE_CLASS_RATIO * self._parts.length[remaining].min()
            )
            segments = {
                i: self._item(item_idx[i])[starts[i] : ends[i]]
                for i in remaining[in_class]
            }
            self._classes.append(_SizeClass(segments, self._parts.edits, recall, rng))
            remaining = remaining[~in_class]

    def search(self, texts: pa.Array) -> Matches:
        """Return the distinct (text, item) matches, ordered by text index."""
        vocabulary, codes, offsets = tokenize_words(texts)
        words = self._numbers_of(vocabulary).take(codes)
        known_cumsum = np.cumsum(
            np.pad(words != _UNKNOWN_WORD_ID, (1, _SEGMENT_WORDS)), dtype=np.int32
        )
        matches = [np.empty((0, 3), np.int64)]
        item_candidates = set()
        for size_class in self._classes:
            for starts, segment_ids in size_class.candidates(words, known_cumsum):
                for text_idx, matched_ids, start, edits in self._verify_parts(
                    words, offsets, starts, segment_ids, size_class.stride
                ):
                    item_idx = self._parts.item[matched_ids]
                    is_full_item = self._lengths[item_idx] <= _SEGMENT_WORDS
                    matches.append(
                        _select_best_matches(
                            np.column_stack([text_idx, item_idx, edits])[is_full_item]
                        )
                    )
                    # All segments of a match imply about the same start, so bucket it to verify the item only once.
                    bucket = (
                        start - self._parts.offset[matched_ids] - offsets[text_idx]
                    ).clip(0) // self._lengths[item_idx]
                    item_candidates.update(
                        map(
                            tuple,
                            np.column_stack([text_idx, item_idx, bucket])[
                                ~is_full_item
                            ].tolist(),
                        )
                    )
        for text_idx, item_idx, bucket in item_candidates:
            edits = self._verify_item(
                words[offsets[text_idx] : offsets[text_idx + 1]], item_idx, bucket
            )
            if edits is not None:
                matches.append(np.array([[text_idx, item_idx, edits]]))
        if len(self._short_items):
            exact_matches = self._verbatim.search(
                _join_normalized_words(vocabulary, codes, offsets)
            )
            matches.append(
                np.fromiter(
                    (
                        (text_idx, self._short_items[i], 0)
                        for text_idx, i in exact_matches
                    ),
                    (np.int64, 3),
                )
            )
        return Matches(*_select_best_matches(np.concatenate(matches)).T)

    def _numbers_of(self, vocabulary: pa.Array) -> np.ndarray:
        return (
            pc.index_in(vocabulary, value_set=self._vocabulary).fill_null(-1).to_numpy()
            + 1
        ).astype(np.uint32)

    def _item(self, item_idx: int) -> np.ndarray:
        return self._words[self._bounds[item_idx] : self._bounds[item_idx + 1]]

    def _verify_parts(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        segment_ids: np.ndarray,
        stride: int,
    ) -> Iterator[np.ndarray]:
        """Yield text indices, segment ids, starts and exact edit distances of the candidates within the edit limit."""
        max_length = int(self._parts.length[segment_ids].max(initial=0))
        # Walks with slightly different starts may have realigned, so search on both sides of the window.
        margin = (
            int(self._parts.edits[segment_ids].max(initial=0))
            + stride
            + max_length // 2
        )
        relative_positions = np.arange(-margin, max_length + margin)
        batch_size = max(1, _CELLS_PER_BATCH // len(relative_positions))
        for i in range(0, len(starts), batch_size):
            window_starts = starts[i : i + batch_size]
            candidate_ids = segment_ids[i : i + batch_size]
            text_idx = np.searchsorted(offsets, window_starts, "right") - 1
            positions = window_starts[:, None] + relative_positions
            in_text = (positions >= offsets[text_idx, None]) & (
                positions < offsets[text_idx + 1, None]
            )
            pattern_starts = (
                self._bounds[self._parts.item[candidate_ids]]
                + self._parts.offset[candidate_ids]
            )
            patterns = self._words.take(
                pattern_starts[:, None] + np.arange(max_length), mode="clip"
            )
            edits = infix_distances(
                patterns,
                self._parts.length[candidate_ids],
                words.take(positions, mode="clip") * in_text,
            )
            yield np.stack([text_idx, candidate_ids, window_starts, edits])[
                :, edits <= self._parts.edits[candidate_ids]
            ]

    def _verify_item(self, words: np.ndarray, item_idx: int, bucket: int) -> int | None:
        """Return the best edit distance starting in or near an item-sized ``bucket``, or None if over the limit."""
        pattern = self._item(item_idx)
        max_edits = self._edits[item_idx]
        margin = max_edits + 2 * _SEGMENT_WORDS
        region = words[
            max(0, bucket * len(pattern) - margin) : (bucket + 2) * len(pattern)
            + margin
        ]
        # Counting missing words rejects most texts that share only a passage with the item.
        if len(pattern) - min(len(region), np.isin(pattern, region).sum()) > max_edits:
            return None
        edits = infix_distances(pattern[None], self._lengths[[item_idx]], region[None])[
            0
        ]
        return edits if edits <= max_edits else None


def _join_normalized_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Join each text's normalized words into a space-separated byte string."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.cast(pa.binary()).take(codes)),
        b" ",
    )


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Deduplicate (text, item, edits) rows, keeping the fewest edits per pair, sorted by text and then item."""
    sorted_matches = matches[np.lexsort(matches.T[::-1])]
    return sorted_matches[
        np.diff(sorted_matches[:, :2], axis=0, prepend=-1).any(axis=1)
    ]


def infix_distances(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance between each pattern's first ``lengths`` words and any span of its region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(regions), len(columns)), np.int32)
    distances = np.zeros(len(regions), np.int64)
    for prefix_length in range(1, patterns.shape[1] + 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (regions != patterns[:, prefix_length - 1, None]),
            costs[:, 1:] + 1,
        )
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_length] = costs[lengths == prefix_length].min(
            axis=1
        )
    return distances


def _concat_with_padding(
    sequences: list[np.ndarray], num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences, padded so that no walk reaches the next one. Return the array and the start offsets."""
    padded = [np.pad(sequence, (0, num_steps)) for sequence in sequences]
    return np.concatenate(padded), np.cumsum([0, *map(len, padded[:-1])])


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``item`` with ``num_edits`` random word insertions, deletions or substitutions."""
    words = item.tolist()
    for i in sorted(rng.choice(len(words), num_edits, replace=False), reverse=True):
        words[i : i + 1] = ([_UNKNOWN_WORD_ID, words[i]], [], [_UNKNOWN_WORD_ID])[
            rng.integers(3)
        ]
    return np.array(words, np.uint32)
