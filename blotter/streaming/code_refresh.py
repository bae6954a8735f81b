"""A streaming job that loads new editions of the code file without a restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.clock import truncate_to_day
from blotter.functions.labels import is_index_offense
from blotter.sinks.table import VersionedTable, make_sum_merge
from blotter.sources.codes import load_valid_editions, with_effective_edition
from blotter.sources.messages import decode_valid_messages
from blotter.sources.tables import read_table
from blotter.streaming.job import MessageJob


class CountsByEdition(MessageJob):
    """Counts incidents, index offenses and unknown codes by district and the edition in effect on the arrival date.

    ``read_edition_lines`` is called for every micro-batch and returns the lines of all editions published so far.
    Invalid editions are skipped, so the last valid one stays in effect. Stored counts are never recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_edition_lines: Callable[[], DataFrame],
        output: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._read_edition_lines = read_edition_lines
        schema = "valid_from date, district string, total_crimes bigint, index_crimes bigint, unknown_codes bigint"
        self._counts = VersionedTable(
            spark,
            f"{self.output}/counts",
            schema,
            make_sum_merge("valid_from", "district"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        incidents = decode_valid_messages(stream, ["iucr", "district"]).select(
            "arrived_at", "iucr", "district"
        )
        return {"counts": incidents.writeStream.foreachBatch(self._count)}

    def read(self) -> DataFrame:
        return self._counts.read()

    def _count(self, incidents: DataFrame, batch_id: int) -> None:
        editions = load_valid_editions(self._read_edition_lines())
        counts = with_effective_edition(
            incidents, truncate_to_day("arrived_at"), editions
        ).select(
            "valid_from",
            "district",
            lit(1).alias("total_crimes"),
            is_index_offense().cast("int").alias("index_crimes"),
            isnull("index_code").cast("int").alias("unknown_codes"),
        )
        self._counts.update(counts, batch_id)


def stream_code_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed incidents by code file edition, falling back to the last valid edition when one is invalid."""
    job = CountsByEdition(
        spark, lambda: read_table(spark, data_dir, "offense_code_editions"), output
    )
    return job.replay(data_dir)
