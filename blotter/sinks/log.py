"""An append-only Parquet table for immutable output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sinks import folders
from blotter.sinks.parquet import read_folders


class BatchLog:
    """Stores each batch in a ``batch=N`` subfolder. Appending an existing batch is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return folders.exists(self._spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        folders.write_once(self._spark, self._folder(batch_id), df.write.parquet)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the given batch, or all batches if ``batch_id`` is None."""
        path = self._path if batch_id is None else self._folder(batch_id)
        paths = [path] if folders.exists(self._spark, path) else []
        return read_folders(self._spark, paths, self._schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch={batch_id}"
