"""Intermediate data, stored in the cluster's shared directory so that it survives executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.session import session_settings
from blotter.sinks.folders import ManagedFolder, write_once
from blotter.sinks.parquet import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORK_SETTINGS = {
    # Without this, shuffle files stay on executor disks until the JVM garbage-collects the plan that created them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions across tasks, regardless of the session configuration.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="blotter-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and isolate downstream steps from source changes."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    Unlike a checkpoint, the copy supports column pruning and has accurate size statistics, which keeps the
    optimizer's estimates from compounding in a loop. Materializing an aggregate before joining it back to its
    input also gives it a separate shuffle, which Spark needs in order to split a skewed partition.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, label))


def load_or_compute_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, computing it first unless a previous run finished writing it."""
    write_once(spark, path, lambda staging_path: _store(compute(), staging_path))
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    scratch_dir = ManagedFolder(spark, new_scratch_path(spark, label))
    table_ids = itertools.count()
    try:
        yield lambda rows: _store(rows, f"{scratch_dir.path}/{next(table_ids)}")
    finally:
        scratch_dir.remove()


def _store(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _WORK_SETTINGS):
        return write_table(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache ``rows`` until the ``with`` block exits. Spark recomputes any lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Fully evaluate ``rows`` and cache them until the ``with`` block exits.

    A micro-batch from a stateful operator needs this even if it is read only once: the operator commits
    its state when its output is consumed, and a replayed batch may have nothing left to write.
    """
    with cached(rows):
        rows.select().write.format("noop").mode("overwrite").save()
        yield rows
