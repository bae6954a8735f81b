"""A versioned Parquet table with atomic overwrites and appends."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from blotter.operators.joins import can_broadcast
from blotter.sinks import folders
from blotter.sinks.parquet import read_folders

# Tiered compaction: every 8 appended versions are merged, then every 8 of those results, and so on.
_COMPACTION_INTERVAL = 8
# Number of versions kept readable for slow readers and micro-batch retries.
_RETAINED_VERSIONS = 10


class _VersionRange(NamedTuple):
    """Identifies the subfolder holding the merged data of versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"v{self.first:08d}-{self.last:08d}"


class VersionedTable:
    """A single-writer table stored as a folder of versions. Writing an existing version is a no-op.

    ``merge`` combines stored rows and changes into the table's rows, for example by summing counters
    or keeping the latest row per key. It must be associative: how its input is grouped must not affect the result.

    If ``sort_key`` is set, files are sorted by it to enable data skipping. The key must be non-null, and
    ``merge`` must only combine rows that have the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        sort_key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._sort_key = sort_key
        self._written: dict[_VersionRange, folders.ManagedFolder] = {}

    def next_version(self) -> int:
        return max((span.last + 1 for span in self._spans()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``."""
        spans = self._current(before)
        return (
            self._merged(spans[1:], self._scan(spans[:1]))
            if len(spans) > 1
            else self._scan(spans)
        )

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging, for callers that need only a few keys. Keys may be duplicated."""
        return self._scan(self._current(before))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(
            df, _VersionRange(0, self.next_version() if version is None else version)
        )

    def update(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` into a new full snapshot that any Parquet reader can use. Suitable for small tables."""
        self.replace(self._merged(self._current(before=version), changes), version)

    def append(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes`` incrementally, without rewriting the table. Suitable for large tables.

        Rewrites per row and folders scanned per read both grow logarithmically with the number of versions.
        """
        tier_size = 1
        while (version + 1) % (tier_size * _COMPACTION_INTERVAL) == 0:
            tier_size *= _COMPACTION_INTERVAL
        spans_to_compact = [
            span
            for span in self._current(before=version)
            if span.last > version - tier_size
        ]
        first_version = min((span.first for span in spans_to_compact), default=version)
        self._write(
            self._merged(spans_to_compact, changes),
            _VersionRange(first_version, version),
        )

    def outdated_folders(self) -> list[str]:
        """List folders no retained version needs. A writer deletes only its own; the rest need manual cleanup."""
        return [self._folder(span) for span in self._outdated()]

    def _folder(self, span: _VersionRange) -> str:
        return f"{self._path}/{span.name}"

    def _spans(self) -> list[_VersionRange]:
        matches = (
            re.fullmatch(r"v(\d+)-(\d+)", name)
            for name in folders.entries(self._spark, self._path)
        )
        return [
            _VersionRange(int(match[1]), int(match[2])) for match in matches if match
        ]

    def _current(self, before: int | None) -> list[_VersionRange]:
        snapshot_spans = []
        for span in sorted(self._spans(), key=lambda span: -span.last):
            if before is None or span.last < before:
                snapshot_spans.append(span)
                before = span.first
        return snapshot_spans

    def _outdated(self) -> list[_VersionRange]:
        min_retained_version = self.next_version() - _RETAINED_VERSIONS
        required_spans = self._current(before=min_retained_version)
        return [
            span
            for span in self._spans()
            if span.last < min_retained_version and span not in required_spans
        ]

    def _scan(self, spans: Sequence[_VersionRange]) -> DataFrame:
        return read_folders(
            self._spark, [self._folder(span) for span in spans], self._schema
        )

    def _merged(self, spans: Sequence[_VersionRange], changes: DataFrame) -> DataFrame:
        """Merge ``changes`` with the rows stored in ``spans``.

        The oldest span is the largest. If the newer keys can be broadcast, its unchanged rows bypass the merge.
        """
        if self._sort_key and spans:
            delta = changes.unionByName(self._scan(spans[:-1]))
            base = self._scan(spans[-1:])
            keys = delta.select(self._sort_key).distinct()
            if can_broadcast(keys):
                matched, unmatched = (
                    base.join(broadcast(keys), self._sort_key, how)
                    for how in ("semi", "anti")
                )
                return self._merge(delta.unionByName(matched)).unionByName(unmatched)
        return self._merge(changes.unionByName(self._scan(spans)) if spans else changes)

    def _write(self, df: DataFrame, span: _VersionRange) -> None:
        df = df.sortWithinPartitions(self._sort_key) if self._sort_key else df
        new_folder = folders.write_once(
            self._spark, self._folder(span), df.write.parquet
        )
        if new_folder:
            self._written[span] = new_folder
        if len(self._written) > _RETAINED_VERSIONS:
            for outdated_span in self._written.keys() & self._outdated():
                self._written.pop(outdated_span).remove()


def make_sum_merge(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.sum(column).alias(column)
                for column in df.columns
                if column not in keys
            )
        )

    return sum_by_key
