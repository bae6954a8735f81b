"""Publish results to fixed paths that consumers can read without this library."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sinks import folders


class AtomicPublisher:
    """Replaces subfolders of ``target`` using atomic renames, so readers never see a partially written one.

    New subfolders are fully staged in ``work/_staged`` before any existing one is replaced. If a publish is
    interrupted after staging, the next one completes it. Output from this instance is deleted when replaced.
    Output from earlier runs is never deleted; it is archived in ``work/_superseded``, which readers skip.
    """

    def __init__(
        self, spark: SparkSession, target: str, work: str | None = None
    ) -> None:
        self._spark, self._target = spark, target
        self._staged = f"{work or target}/_staged"
        self._superseded = f"{work or target}/_superseded"
        self._own: set[str] = set()

    def publish(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a staging path and move its subfolders to ``target``, replacing any with the same name."""
        if folders.exists(self._spark, self._staged):
            self._own -= self._swap_in()
            self._set_aside(self._staged, "interrupted")
        staging_folder = folders.write_once(self._spark, self._staged, write)
        self._own |= self._swap_in()
        staging_folder.remove()

    def publish_table(self, df: DataFrame, name: str = "current") -> DataFrame:
        """Publish ``df`` as the Parquet table ``target/name`` and read it back."""
        self.publish(lambda path: df.write.parquet(f"{path}/{name}"))
        return self._spark.read.schema(df.schema).parquet(f"{self._target}/{name}")

    def _swap_in(self) -> set[str]:
        folders.create(self._spark, self._target)
        existing, staged = (
            set(folders.entries(self._spark, folder))
            for folder in (self._target, self._staged)
        )
        for name in sorted(staged):
            if name in existing and name in self._own:
                folders.move(
                    self._spark,
                    f"{self._target}/{name}",
                    f"{self._staged}/_replaced-{name}",
                )
            elif name in existing:
                self._set_aside(f"{self._target}/{name}", name)
            folders.move(
                self._spark, f"{self._staged}/{name}", f"{self._target}/{name}"
            )
        return staged

    def _set_aside(self, path: str, name: str) -> None:
        folders.create(self._spark, self._superseded)
        folders.move(self._spark, path, f"{self._superseded}/{name}-{uuid.uuid4().hex}")
