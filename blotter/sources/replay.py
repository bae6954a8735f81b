"""Replay stored raw data through file-based and streaming jobs to backfill their output."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from blotter.functions.clock import floor_div
from blotter.operators.skew import get_shuffle_partitions
from blotter.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from blotter.settings import REPLAY_BATCH_BYTES
from blotter.sinks import folders
from blotter.sources.topic import read_capture_stream
from blotter.workspace import new_scratch_path

_TARGET_FILE_BYTES = 128 * 1024 * 1024


def restore_text_files(lines: DataFrame) -> str:
    """Write a table of raw lines to text files in a scratch folder and return its path."""
    folder = new_scratch_path(lines.sparkSession, "text-files")
    lines.select("line").write.text(folder)
    return folder


def restore_export_files(lines: DataFrame, folder: str) -> None:
    """Write raw export lines as text, with one subfolder per ``file_name``. Do nothing if ``folder`` exists."""
    keyed_lines = lines.select(xxhash64("file_name").alias("file"), "line")
    folders.write_once(
        lines.sparkSession, folder, keyed_lines.write.partitionBy("file").text
    )


class OrderedReplay:
    """Replays captured messages as a stream, preserving arrival order across micro-batches.

    The capture is range-partitioned once into ``ceil(size / REPLAY_BATCH_BYTES) + 1`` periods under ``folder``.
    Periods have roughly equal message counts, even if arrival times are skewed. An interrupted replay resumes with
    its original periods.
    """

    def __init__(self, spark: SparkSession, capture: str, folder: str) -> None:
        self._spark = spark
        self._waiting = f"{folder}/waiting"
        self._released = f"{folder}/released"
        capture_bytes = folders.size(spark, capture)
        num_periods = math.ceil(capture_bytes / REPLAY_BATCH_BYTES.get(spark)) + 1
        files_per_period = math.ceil(
            max(capture_bytes / _TARGET_FILE_BYTES, get_shuffle_partitions(spark))
            / num_periods
        )
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(capture)
        folders.write_once(
            spark,
            self._waiting,
            lambda path: _write_periods(messages, num_periods, files_per_period, path),
        )
        folders.create(spark, self._released)

    def stream(self) -> DataFrame:
        """Stream the messages from the periods released so far."""
        return read_capture_stream(self._spark, self._released)

    def release_periods(self) -> Iterator[None]:
        """Release periods in order, yielding at the start and after each one so the reader can catch up."""
        yield
        for period in sorted(
            folders.entries(self._spark, self._waiting),
            key=lambda name: int(name.split("=")[1]),
        ):
            folders.move(
                self._spark, f"{self._waiting}/{period}", f"{self._released}/{period}"
            )
            yield


def _write_periods(
    messages: DataFrame, num_periods: int, files_per_period: int, path: str
) -> None:
    """Write one file per arrival range. ``origin`` is a tiebreaker that lets duplicate messages span partitions."""
    with_origin = messages.withColumn("origin", spark_partition_id())
    partitioned = with_origin.repartitionByRange(
        num_periods * files_per_period, *ARRIVAL_ORDER, "origin"
    )
    period = floor_div(spark_partition_id(), files_per_period)
    partitioned.drop("origin").withColumn("period", period).write.partitionBy(
        "period"
    ).parquet(path)
