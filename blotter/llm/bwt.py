"""Column-wise suffix array construction for a collection of strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP construction for next-generation
sequencing datasets", 2012). Each round prepends one symbol to every string, ranks the extended suffix using the
last-to-first (LF) mapping, and merges it into the Burrows-Wheeler transform (BWT) and the longest common prefix
(LCP) array, which are rewritten sequentially. Suffixes are never compared directly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BwtCollection(NamedTuple):
    """A collection of symbol strings with an index of the suffixes that start at or after ``column``.

    Strings are left-aligned, so all finish in the last round and the BWT never contains an end marker.
    The end of a string sorts before every symbol, and matches never extend past it.
    """

    table: np.ndarray
    lengths: np.ndarray
    column: np.ndarray
    # One entry per suffix, in sorted order: its preceding symbol (BWT), its LCP with the previous suffix,
    # and its flat index into the table. Empty suffixes sort first.
    transform: np.ndarray
    common: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> BwtCollection:
        """Create an unindexed collection from the strings' concatenated ``symbols`` and their ``lengths``."""
        alphabet, codes = np.unique(symbols, return_inverse=True)
        width = int(lengths.max(initial=0)) + 1
        table = np.zeros((len(lengths), width), np.min_scalar_type(len(alphabet)))
        table[np.arange(width) < lengths[:, None]] = codes
        index_arrays = (
            np.empty(0, np.min_scalar_type(max_value))
            for max_value in (len(alphabet), width, table.size)
        )
        return cls(table, lengths, np.array(width), *index_arrays)

    def insert_columns(self, max_columns: int) -> BwtCollection:
        """Index up to ``max_columns`` more columns, stopping when the index is complete."""
        collection = self
        for _ in range(min(max_columns, int(self.column))):
            collection = collection._insert_column()
        return collection

    def sorted_suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, offset and LCP of each non-empty suffix. Requires a complete index."""
        if self.column != 0:
            raise ValueError(
                f"the index is incomplete: {self.column} columns are left to insert"
            )
        num_strings, width = self.table.shape
        return (
            *np.divmod(self.suffixes[num_strings:].astype(np.int64), width),
            self.common[num_strings:],
        )

    def _insert_column(self) -> BwtCollection:
        width = self.table.shape[1]
        column = self.column - 1
        is_longest = self.suffixes % np.int64(width) == self.column
        ranks, neighbor_lcps, source_ranks = _rank_extended_suffixes(
            self.transform, self.common, is_longest
        )
        new_strings = np.flatnonzero(self.lengths == column)
        num_active = np.count_nonzero(self.lengths > column)
        ranks = num_active + np.concatenate(
            [np.arange(len(new_strings)), len(new_strings) + ranks]
        )
        neighbor_lcps = np.pad(neighbor_lcps, ((0, 0), (len(new_strings), 0)))
        new_suffixes = np.concatenate(
            [new_strings * width + column, self.suffixes[source_ranks] - 1]
        )

        offsets = ranks - np.arange(len(ranks))
        lcp = np.insert(self.common, offsets, neighbor_lcps[0])
        has_next = ranks + 1 < len(lcp)
        lcp[ranks[has_next] + 1] = neighbor_lcps[1, has_next]
        bwt = np.insert(self.transform, offsets, self.table.take(new_suffixes - 1))
        return BwtCollection(
            self.table,
            self.lengths,
            column,
            bwt,
            lcp,
            np.insert(self.suffixes, offsets, new_suffixes),
        )


def _rank_extended_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, is_longest: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the rank of each string's extended suffix among the non-empty suffixes, in ascending order.

    Also returns its LCPs with the previous and next suffixes, and the rank of the suffix it extends.
    """
    first_to_last = np.argsort(bwt, kind="stable")
    ranks = np.flatnonzero(is_longest.take(first_to_last))
    source_ranks = first_to_last[ranks]
    prev_ranks = first_to_last.take(ranks - 1, mode="clip")
    next_ranks = first_to_last.take(ranks + 1, mode="clip")

    # The LCP of two suffixes extended by the same symbol is one more than the minimum LCP between them.
    # Sort the ranges by descending start so that ``reduceat`` does no work on the gaps between them.
    low = np.concatenate([prev_ranks, source_ranks])
    high = np.concatenate([source_ranks, next_ranks])
    matching_pairs = np.flatnonzero((bwt[low] == bwt[high]) & (low < high))
    matching_pairs = matching_pairs[np.argsort(-low[matching_pairs])]
    neighbor_lcps = np.zeros(len(low), lcp.dtype)
    if len(matching_pairs):
        low = low[matching_pairs] + 1
        high = high[matching_pairs]
        range_min = np.minimum.reduceat(lcp, np.column_stack([low, high]).ravel())[::2]
        neighbor_lcps[matching_pairs] = np.minimum(range_min, lcp[high]) + 1
    return ranks, neighbor_lcps.reshape(2, -1), source_ranks
