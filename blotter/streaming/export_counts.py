"""Streaming version of the batch report's counts, updated as export files land in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.plans.reports.hour_and_school import count_hours_and_schools
from blotter.settings import REPLAY_BATCH_BYTES
from blotter.sinks.table import VersionedTable
from blotter.sources.export import parse_valid_lines
from blotter.sources.replay import restore_export_files
from blotter.sources.tables import read_table
from blotter.sources.text import read_line_stream
from blotter.streaming.job import SMALL_STATE_SETTINGS, StreamJob
from blotter.workspace import computed_once


class ExportCounts(StreamJob):
    """Count total and school incidents per hour of day. Expects the stream from ``read_line_stream``."""

    settings = {**StreamJob.settings, **SMALL_STATE_SETTINGS}

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        super().__init__(spark, output)
        schema = "hour_of_day int, incidents bigint, public_school bigint, private_school bigint"
        self._counts = VersionedTable(spark, f"{self.output}/counts", schema)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_hours_and_schools(parse_valid_lines(stream))
        return {
            "counts": counts.writeStream.outputMode("complete").foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        return self._counts.read()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as counts:
            self._counts.replace(counts, batch_id)


def stream_export_folder_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the hourly and school counts as new export files land in a directory."""
    job = ExportCounts(spark, output)
    landing_dir = f"{job.output}/inbox"
    restore_export_files(read_table(spark, data_dir, "incident_lines"), landing_dir)
    job.catch_up(read_line_stream(spark, landing_dir, REPLAY_BATCH_BYTES.get(spark)))
    return job.read()
