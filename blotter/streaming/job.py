"""Base classes for starting, resuming, awaiting and replaying streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.session import session_settings
from blotter.settings import REPLAY_BATCH_BYTES
from blotter.sources.replay import OrderedReplay
from blotter.sources.tables import get_table_path
from blotter.sources.topic import read_capture_stream
from blotter.workspace import new_scratch_path

NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# Each state partition writes a file per micro-batch. State that does not grow with the data needs few partitions,
# regardless of cluster size: decoding and partial aggregation still run at the source's parallelism.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

# Prevents jobs started from different threads from picking up each other's session settings.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that store their results and checkpoints under one ``output`` directory.

    A job restarted with the same directory resumes from its checkpoints. Writes are keyed by micro-batch ID,
    so they are idempotent when Spark retries a batch after a failure.
    """

    # Spark settings for the job's queries. Most jobs have nothing to emit in a no-data micro-batch.
    settings: ClassVar[Mapping[str, str]] = {NO_DATA_BATCHES_SETTING: "false"}

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.output = output or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return writers by query name, with no trigger or checkpoint set. A query may read an earlier one's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        for name, writer in self.writers(stream).items():
            with self._started(name, writer.trigger(availableNow=True)) as query:
                query.awaitTermination()

    @contextmanager
    def running(
        self, stream: DataFrame, interval: str
    ) -> Iterator[list[StreamingQuery]]:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute") until the ``with`` block exits."""
        with ExitStack() as stack:
            yield [
                stack.enter_context(
                    self._started(name, writer.trigger(processingTime=interval))
                )
                for name, writer in self.writers(stream).items()
            ]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Run until a query fails or is stopped. Without an ``interval``, process the available input and return."""
        if interval is None:
            self.catch_up(stream)
            return
        with self.running(stream, interval) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                pass

    @contextmanager
    def _started(self, name: str, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
        # A query copies the session's settings when it starts, so they can be restored immediately afterwards.
        with _START_LOCK, session_settings(self.spark, self.settings):
            query = writer.option(
                "checkpointLocation", f"{self.output}/checkpoints/{name}"
            ).start()
        try:
            yield query
        finally:
            query.stop()


class MessageJob(StreamJob):
    """Base class for jobs that consume the incident topic via ``from_kafka_records`` or ``read_capture_stream``."""

    # Whether correctness depends on processing micro-batches in arrival order.
    needs_arrival_order: ClassVar[bool] = False

    def replay(self, data_dir: str) -> DataFrame:
        """Replay a dataset's stored messages and return the result as if they were processed in arrival order.

        The messages may be stored in any order. They are reordered only if ``needs_arrival_order`` is set.
        """
        capture_path = get_table_path(data_dir, "incident_messages")
        if self.needs_arrival_order:
            replay = OrderedReplay(self.spark, capture_path, f"{self.output}/replay")
            with self.running(replay.stream(), "100 milliseconds") as queries:
                for _ in replay.release_periods():
                    for query in queries:
                        query.processAllAvailable()
        else:
            self.catch_up(
                read_capture_stream(
                    self.spark, capture_path, REPLAY_BATCH_BYTES.get(self.spark)
                )
            )
        return self.read()


class AppendJob(MessageJob):
    """Base class for jobs that append to a single Parquet table using Spark's exactly-once file sink."""

    schema: ClassVar[str]

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "table": self.transform(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.output}/table")
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.output}/table")
