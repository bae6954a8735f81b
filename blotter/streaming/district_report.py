"""Streaming district report: totals and rates per district over seven-day sliding windows."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions import measures
from blotter.operators.windows import SEVEN_DAYS_DAILY, SlidingWindows
from blotter.sinks import folders
from blotter.sinks.log import BatchLog
from blotter.sinks.published import AtomicPublisher
from blotter.sinks.table import VersionedTable
from blotter.sinks.text import read_per_window, write_per_window
from blotter.sources.codes import load_codes, with_index_code
from blotter.sources.messages import classify_messages, decode_valid_messages
from blotter.sources.tables import read_table
from blotter.streaming.decoding import DeadLetters
from blotter.streaming.job import (
    NO_DATA_BATCHES_SETTING,
    SMALL_STATE_SETTINGS,
    AppendJob,
    MessageJob,
)
from blotter.streaming.lateness import (
    ALLOWED_LATENESS,
    EXPIRY_COLUMN,
    get_expiry_time,
    assign_open_windows,
    with_arrival_watermark,
    with_expiry,
)
from blotter.workspace import cached

REPORT_KEYS = ("window_start", "window_end", "district")
REPORT_KEY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, district string"
)

_QUARANTINE_COLUMNS = (
    "message_id",
    "topic_partition",
    "partition_offset",
    "reason",
    "payload",
)


class DistrictReport(MessageJob):
    """Maintain the report incrementally, re-emitting a window's full totals whenever they change.

    A single query reads and decodes the source once. The stored totals are its only state, and each micro-batch
    reads only the range of windows it affects. No watermark is needed, so neither a lagging partition nor an
    outlier arrival time can make another message late. Under ``output``:

    - ``lines/batch=N/window=W`` holds the report lines that micro-batch N changed.
    - ``totals`` holds the current counters.
    - ``quarantine`` holds invalid messages. With ``strict``, an undecodable message fails the job instead.
    """

    # The final totals are order-independent, but the intermediate report lines are not.
    needs_arrival_order = True

    def __init__(
        self,
        codes: DataFrame,
        output: str | None = None,
        windows: SlidingWindows = SEVEN_DAYS_DAILY,
        lateness: timedelta = ALLOWED_LATENESS,
        strict: bool = False,
    ) -> None:
        super().__init__(codes.sparkSession, output)
        self._codes = codes
        self._windows = windows
        self._lateness = lateness
        self._strict = strict
        schema = f"{REPORT_KEY_SCHEMA}, {measures.COUNTER_SCHEMA}"
        self._totals = VersionedTable(
            self.spark,
            f"{self.output}/totals",
            schema,
            _keep_latest,
            sort_key="window_start",
        )
        self._quarantine = BatchLog(
            self.spark, f"{self.output}/quarantine", DeadLetters.schema
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        decoded = with_index_code(
            classify_messages(stream, measures.METRIC_INPUT_COLUMNS, self._strict),
            self._codes,
        )
        classified = decoded.withColumn(
            "reason", coalesce("reason", when(isnull("arrived_at"), "bad_timestamp"))
        )
        messages = classified.select(
            "arrived_at",
            "occurred_at",
            "district",
            *(
                value.alias(counter)
                for counter, value in measures.incident_counters().items()
            ),
            when(isnotnull("reason"), struct(*_QUARANTINE_COLUMNS)).alias("fault"),
        )
        return {"report": messages.writeStream.foreachBatch(self._process)}

    def read(self) -> DataFrame:
        return self._totals.read().select(*REPORT_KEYS, *measures.rate_columns())

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined messages with their topic partition, offset and rejection reason."""
        return self._quarantine.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as messages:
            self._quarantine.append(
                messages.filter(isnotnull("fault")).select("fault.*"), batch_id
            )
            windowed = assign_open_windows(
                messages.filter(isnull("fault")), self._windows, self._lateness
            )
            deltas = windowed.groupBy(*REPORT_KEYS).agg(*measures.sum_counters())
            with cached(deltas), cached(
                self._touched_windows(deltas, batch_id)
            ) as totals:
                self._emit(
                    totals.select(*REPORT_KEYS, "is_changed", *measures.rate_columns()),
                    batch_id,
                )
                self._totals.append(
                    totals.filter("is_changed").drop("is_changed"), batch_id
                )

    def _touched_windows(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return updated counters for all districts in the windows of ``deltas``, with an ``is_changed`` flag."""
        bounds = deltas.agg(
            F.min("window_start").cast("string"), F.max("window_start").cast("string")
        ).first()
        in_range = col("window_start").between(
            *(lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        stored = (
            self._totals.read_unmerged(before=batch_id)
            .filter(in_range)
            .join(deltas, "window_start", "left_semi")
        )
        combined = deltas.withColumn("is_changed", lit(True)).unionByName(
            _keep_latest(stored), allowMissingColumns=True
        )
        is_changed = count("is_changed") > 0
        return combined.groupBy(*REPORT_KEYS).agg(
            *measures.sum_counters(), is_changed.alias("is_changed")
        )

    def _emit(self, report: DataFrame, batch_id: int) -> None:
        changed = report.filter("is_changed")
        lines_path = f"{self.output}/lines/batch={batch_id}"
        folders.write_once(
            self.spark,
            lines_path,
            lambda path: write_per_window(changed, measures.format_report_line(), path),
        )


def _keep_latest(emissions: DataFrame) -> DataFrame:
    # Counters never decrease, so the maximum is the latest value.
    return emissions.groupBy(*REPORT_KEYS).agg(
        *(F.max(counter).alias(counter) for counter in measures.COUNTER_COLUMNS)
    )


def stream_district_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode messages, add index codes, and write seven-day totals and rates per district to report files."""
    codes = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    return DistrictReport(codes, output).replay(data_dir)


class PublishedReport(DistrictReport):
    """Publish each window's current report lines as text at the stable path ``report/window=W``.

    Each micro-batch fully overwrites the windows it changes. No history of report lines is kept.
    """

    needs_arrival_order = False

    @cached_property
    def _publisher(self) -> AtomicPublisher:
        return AtomicPublisher(self.spark, f"{self.output}/report", work=self.output)

    def read(self) -> DataFrame:
        return read_per_window(self.spark, f"{self.output}/report")

    def _emit(self, report: DataFrame, batch_id: int) -> None:
        line = translate(measures.format_report_line(), "\r\n", "  ")
        self._publisher.publish(lambda path: write_per_window(report, line, path))


def stream_publish_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each window's current report lines as plain text at a stable path as messages arrive."""
    codes = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    return PublishedReport(codes, output).replay(data_dir)


class ClosedWindows(AppendJob):
    """Append each window's final results once, when the latest arrival time passes its ``closed_at``.

    This is a streaming aggregation with one state row per open window and district. Invalid messages also advance
    the watermark. On a live topic, set ``lag`` to the maximum expected lag between partitions; output is delayed
    by that much to include messages from a lagging partition.
    """

    needs_arrival_order = True
    # A window is emitted one micro-batch after it closes, so enable no-data batches in case no message follows.
    settings = {NO_DATA_BATCHES_SETTING: "true", **SMALL_STATE_SETTINGS}
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, closed_at timestamp_ntz, district string, "
        + measures.RATE_SCHEMA
    )

    def __init__(
        self,
        codes: DataFrame,
        output: str | None = None,
        windows: SlidingWindows = SEVEN_DAYS_DAILY,
        lateness: timedelta = ALLOWED_LATENESS,
        lag: timedelta = timedelta(0),
    ) -> None:
        super().__init__(codes.sparkSession, output)
        self._codes = codes
        self._windows = windows
        self._lateness = lateness
        self._lag = lag

    def transform(self, messages: DataFrame) -> DataFrame:
        watermarked = with_arrival_watermark(messages, self._lateness + self._lag)
        incidents = with_index_code(
            decode_valid_messages(watermarked, measures.METRIC_INPUT_COLUMNS),
            self._codes,
        )
        windowed = assign_open_windows(
            incidents.withColumns(measures.incident_counters()),
            self._windows,
            self._lateness,
        )
        totals = (
            with_expiry(windowed, col("window_end"))
            .groupBy(EXPIRY_COLUMN, "district")
            .agg(*measures.sum_counters())
        )
        return totals.select(
            (get_expiry_time() - lit(self._windows.size)).alias("window_start"),
            get_expiry_time().alias("window_end"),
            (get_expiry_time() + lit(self._lateness)).alias("closed_at"),
            "district",
            *measures.rate_columns(),
        )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each district's seven-day metrics once, when late messages can no longer change them."""
    codes = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    return ClosedWindows(codes, output).replay(data_dir)
