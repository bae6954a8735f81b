"""Folder utilities for Hadoop file systems. Like streaming checkpoints, they require atomic renames."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder tree in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding the hidden ones that Spark's readers also skip."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


@dataclass(frozen=True)
class ManagedFolder:
    """A folder created by this process. The library never deletes any other folders."""

    spark: SparkSession
    path: str

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def write_once(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> ManagedFolder | None:
    """Call ``write`` on a hidden staging path and rename it to ``target``. Do nothing if ``target`` exists.

    The write is atomic and idempotent: readers never see partial output, and it is safe to retry after a crash.
    """
    if exists(spark, target):
        return None
    staging_path = (
        f"{target.rstrip('/').rpartition('/')[0] or '.'}/_pending-{uuid.uuid4().hex}"
    )
    write(staging_path)
    move(spark, staging_path, target)
    return ManagedFolder(spark, target)
