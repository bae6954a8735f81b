"""Exact multi-pattern substring search over bytes, using a rolling hash (Rabin-Karp).

Every position starts as a candidate. For each pattern length, shortest first, only candidates whose window hash
matches that of a pattern prefix are kept. A hash match on a full pattern is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blotter.llm.batches import as_objects, get_bytes_and_offsets

_HASH_BASE = 0x9E3779B1


class _RollingHash:
    """Computes the polynomial hash of any window of ``data`` in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(data), base, np.uint32), dtype=np.uint32)

        self._sums = np.pad(
            np.cumsum(data * compute_powers(_HASH_BASE), dtype=np.uint32), (1, 0)
        )
        self._inverses = compute_powers(pow(_HASH_BASE, -1, 2**32))

    def at(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self._sums[starts + size] - self._sums[starts]) * self._inverses[starts]


class ExactMatchIndex:
    """Finds every text that contains any of the binary ``patterns``. Each pattern must be non-empty."""

    def __init__(self, patterns: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(patterns)
        hasher = _RollingHash(data)
        sizes = np.diff(offsets)
        self._patterns = as_objects(patterns)
        self._prefixes = {
            size: np.unique(hasher.at(offsets[:-1][sizes >= size], size))
            for size in np.unique(sizes)
        }
        self._whole: dict[int, dict[int, list[int]]] = {
            size: {} for size in self._prefixes
        }
        for pattern_index, pattern_hash in enumerate(
            hasher.at(offsets[:-1], sizes).tolist()
        ):
            self._whole[sizes[pattern_index]].setdefault(pattern_hash, []).append(
                pattern_index
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield each matching ``(text_index, pattern_index)`` pair once."""
        data, offsets = get_bytes_and_offsets(texts)
        hasher = _RollingHash(data)
        starts = np.arange(len(data))
        text_bytes = data.tobytes()
        for size, prefix_hashes in self._prefixes.items():
            starts = starts[: np.searchsorted(starts, len(data) - size, "right")]
            hashes = hasher.at(starts, size)
            matches_prefix = (
                prefix_hashes.take(np.searchsorted(prefix_hashes, hashes), mode="clip")
                == hashes
            )
            starts = starts[matches_prefix]
            hashes = hashes[matches_prefix]
            if not len(starts):
                return
            full_matches = np.flatnonzero(np.isin(hashes, list(self._whole[size])))
            text_indices = np.searchsorted(offsets, starts[full_matches], "right") - 1
            _, first_indices = np.unique(
                text_indices * 2**32 + hashes[full_matches], return_index=True
            )
            for text_index, match_index in zip(
                text_indices[first_indices].tolist(), full_matches[first_indices]
            ):
                for pattern_index in self._whole[size][hashes[match_index]]:
                    if (
                        text_bytes.find(
                            self._patterns[pattern_index],
                            starts[match_index],
                            offsets[text_index + 1],
                        )
                        >= 0
                    ):
                        yield text_index, pattern_index
