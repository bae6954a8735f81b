"""Sessionize the stream into runs of activity to detect bursts on a block and gaps in a producer's feed."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.clock import MICROS_PER_HOUR, floor_div, micros_between
from blotter.operators.runs import merge_runs, build_partial_runs
from blotter.sinks.table import VersionedTable
from blotter.sources.messages import decode_valid_messages
from blotter.streaming.job import MessageJob
from blotter.streaming.lateness import (
    ALLOWED_LATENESS,
    PARTITION_LAG,
    get_min_timestamp,
)
from blotter.workspace import cached

_ONE_DAY = timedelta(hours=24)
# Closing runs rewrites all open runs, so only do it once arrival time has advanced by this interval.
_CLOSING_INTERVAL = timedelta(days=30)
_RUN_SCHEMA = "first_at timestamp_ntz, last_at timestamp_ntz"


class BlockBursts(MessageJob):
    """Detects bursts: runs of at least ``fewest`` reports on a block, each within ``gap`` of the previous one.

    The ``runs`` table also stores shorter runs, since a late message may merge them into a burst. A run that can no
    longer be extended is evicted, and moved to ``closed`` if it is a burst. This bounds the state in ``runs`` to
    slightly more than ``lateness``, however long the job has run. Eviction is based on each micro-batch's earliest
    arrival time, so an outlier timestamp cannot close runs early.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        gap: timedelta = _ONE_DAY,
        fewest: int = 3,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._gap = gap
        self._fewest = fewest
        self._lateness = lateness
        schema = f"block string, {_RUN_SCHEMA}, reports bigint, arrests bigint"
        self._merge = partial(merge_runs, keys=["block"], gap=gap)
        self._runs = VersionedTable(
            spark, f"{self.output}/runs", schema, self._merge, sort_key="block"
        )
        self._closed = VersionedTable(spark, f"{self.output}/closed", schema)
        self._last_closing = VersionedTable(
            spark, f"{self.output}/last_closing", "closed_at timestamp_ntz"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        columns = ["block", "occurred_at", "arrest"]
        is_on_time = col("arrived_at") < col("occurred_at") + lit(self._lateness)
        reports = decode_valid_messages(stream, columns).filter(
            isnotnull("block") & is_on_time
        )
        return {
            "runs": reports.select(*columns, "arrived_at").writeStream.foreachBatch(
                self._extend
            )
        }

    def read(self) -> DataFrame:
        version = self._runs.next_version()
        return self._closed.read(before=version).unionByName(
            self._bursts(self._runs.read(before=version))
        )

    def _bursts(self, runs: DataFrame) -> DataFrame:
        return runs.filter(col("reports") >= self._fewest)

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregations = {"reports": count("*"), "arrests": count_if("arrest")}
        with cached(batch_df) as reports:
            partial_runs = build_partial_runs(
                reports, ["block"], "occurred_at", self._gap, **aggregations
            )
            min_arrival = get_min_timestamp(reports, "arrived_at")
            is_recent = min_arrival.isNull() | (
                col("closed_at") > min_arrival - lit(_CLOSING_INTERVAL)
            )
            if self._last_closing.read(before=batch_id).filter(is_recent).isEmpty():
                self._close_and_extend(partial_runs, min_arrival, batch_id)
            else:
                self._runs.append(partial_runs, batch_id)

    def _close_and_extend(
        self, partial_runs: DataFrame, min_arrival: Column, batch_id: int
    ) -> None:
        """Close expired runs and merge ``partial_runs`` into the open ones.

        ``runs`` is committed last and ``read`` uses its version, so no burst is duplicated or lost.
        """
        retention = lit(self._lateness + PARTITION_LAG + self._gap)
        is_open = min_arrival.isNull() | (col("last_at") > min_arrival - retention)
        with cached(self._runs.read(before=batch_id)) as runs:
            self._closed.append(self._bursts(runs.filter(~is_open)), batch_id)
            self._last_closing.replace(
                self.spark.range(1, numPartitions=1).select(
                    min_arrival.alias("closed_at")
                ),
                batch_id,
            )
            self._runs.replace(
                self._merge(runs.filter(is_open).unionByName(partial_runs)), batch_id
            )


def stream_block_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track bursts of reports per block, merging bursts when a late message fills the gap between them."""
    return BlockBursts(spark, output).replay(data_dir)


class FeedSilences(MessageJob):
    """Detects periods when a producer sent nothing for more than ``gap``. Invalid messages also count as activity.

    The job stores each producer's runs of activity in ``runs`` and the gaps between them in ``silences``. An
    ongoing gap is measured up to the latest arrival across all producers, never to wall-clock time.
    """

    def __init__(
        self, spark: SparkSession, output: str | None = None, gap: timedelta = _ONE_DAY
    ) -> None:
        super().__init__(spark, output)
        self._gap = gap
        runs_schema = f"message_key string, {_RUN_SCHEMA}"
        silences_schema = "message_key string, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_hours bigint"
        self._runs = VersionedTable(
            spark,
            f"{self.output}/runs",
            runs_schema,
            partial(merge_runs, keys=["message_key"], gap=gap),
        )
        self._silences = VersionedTable(
            spark, f"{self.output}/silences", silences_schema
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "runs": stream.select("message_key", "arrived_at").writeStream.foreachBatch(
                self._extend
            )
        }

    def read(self) -> DataFrame:
        return self._silences.read()

    def _extend(self, arrivals: DataFrame, batch_id: int) -> None:
        self._runs.update(
            build_partial_runs(arrivals, ["message_key"], "arrived_at", self._gap),
            batch_id,
        )
        self._silences.replace(
            self._between(self._runs.read(before=batch_id + 1)), batch_id
        )

    def _between(self, runs: DataFrame) -> DataFrame:
        gaps = runs.dropna(subset=["message_key"]).select(
            "message_key",
            col("last_at").alias("silent_from"),
            lead("first_at")
            .over(Window.partitionBy("message_key").orderBy("first_at"))
            .alias("resumed_at"),
        )
        gap_start = col("silent_from")
        gap_end = coalesce("resumed_at", runs.agg(F.max("last_at")).scalar())
        gap_hours = floor_div(micros_between(gap_start, gap_end), MICROS_PER_HOUR)
        return gaps.filter(gap_end > gap_start + lit(self._gap)).withColumn(
            "silent_hours", gap_hours
        )


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report producers that were inactive for over a day, since a feed outage looks like a drop in incidents."""
    return FeedSilences(spark, output).replay(data_dir)
