"""The district report's update history, as on-time panes and per-message late panes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions import measures
from blotter.operators.ordered import split_hot_groups, scan_groups
from blotter.operators.windows import SEVEN_DAYS_DAILY, SlidingWindows
from blotter.schemas import ARRIVAL_ORDER
from blotter.sinks.log import BatchLog
from blotter.sinks.table import VersionedTable
from blotter.sources.codes import load_codes, with_index_code
from blotter.sources.messages import classify_messages
from blotter.sources.tables import read_table
from blotter.streaming.district_report import REPORT_KEYS, REPORT_KEY_SCHEMA
from blotter.streaming.job import MessageJob
from blotter.streaming.lateness import (
    ALLOWED_LATENESS,
    assign_open_windows,
    get_max_timestamp,
    should_retain_window,
)
from blotter.workspace import computed_once

# Accumulated per group: the report's counters and the number of panes emitted.
_RUNNING_TOTAL_COLUMNS = (*measures.COUNTER_COLUMNS, "panes")


class ReportPanes(MessageJob):
    """Emit an ON_TIME pane per district when arrival time passes a window's end, then a LATE pane per late message.

    Panes are accumulating: each holds the full totals so far. A streaming aggregation emits only once per
    micro-batch, so the job manages its own state table with one row per open window and district. A batch's
    late panes are running totals seeded from that state. Closed windows are evicted from the table.
    """

    needs_arrival_order = True

    def __init__(
        self,
        codes: DataFrame,
        output: str | None = None,
        windows: SlidingWindows = SEVEN_DAYS_DAILY,
        lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(codes.sparkSession, output)
        self._codes = codes
        self._windows = windows
        self._lateness = lateness
        counters_type = f"struct<{', '.join(f'{counter}: bigint' for counter in _RUNNING_TOTAL_COLUMNS)}>"
        state_schema = f"{REPORT_KEY_SCHEMA}, has_just_ended boolean, opening {counters_type}, closing {counters_type}"
        pane_schema = f"{REPORT_KEY_SCHEMA}, pane_index bigint, timing string, emitted_at timestamp_ntz"
        self._state = VersionedTable(
            self.spark, f"{self.output}/counters", state_schema
        )
        self._panes = BatchLog(
            self.spark, f"{self.output}/panes", f"{pane_schema}, {measures.RATE_SCHEMA}"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        decoded = with_index_code(
            classify_messages(stream, measures.METRIC_INPUT_COLUMNS), self._codes
        )
        # Invalid messages belong to no window, but their arrival times still advance stream time.
        messages = decoded.select(
            *ARRIVAL_ORDER,
            "district",
            when(isnull("reason"), col("occurred_at")).alias("occurred_at"),
            *(
                value.alias(counter)
                for counter, value in measures.incident_counters().items()
            ),
        )
        return {"panes": messages.writeStream.foreachBatch(self._process)}

    def read(self) -> DataFrame:
        return self._panes.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as messages:
            self._emit(messages, batch_id)

    def _emit(self, messages: DataFrame, batch_id: int) -> None:
        stored = self._state.read(before=batch_id).select(*REPORT_KEYS, "closing.*")
        # A live topic can deliver an on-time message after later ones have ended its window. Treat it as late.
        last_emitted_end = get_max_timestamp(
            stored.filter(col("panes") > 0), "window_end"
        )
        is_late = col("window_end") <= greatest("arrived_at", last_emitted_end)
        windowed = assign_open_windows(
            messages, self._windows, self._lateness
        ).withColumn("is_late", is_late)
        windowed = windowed.withColumn("panes", col("is_late").cast("bigint")).drop(
            "occurred_at"
        )
        stored, windowed = (
            df.filter(should_retain_window(last_emitted_end, self._lateness))
            for df in (stored, windowed)
        )

        self._state.replace(
            _advance(stored, windowed, get_max_timestamp(messages, "arrived_at")),
            batch_id,
        )
        state = self._state.read(before=batch_id + 1)
        self._panes.append(
            _build_on_time_panes(state).unionByName(
                _build_late_panes(state, windowed.filter("is_late"))
            ),
            batch_id,
        )


def _advance(stored: DataFrame, windowed: DataFrame, stream_time: Column) -> DataFrame:
    """Compute each group's counters before (``opening``) and after (``closing``) the batch's late messages."""
    combined = stored.withColumn("is_late", lit(False)).unionByName(
        windowed.drop(*ARRIVAL_ORDER)
    )
    opening = (
        F.sum(when(col("is_late"), 0).otherwise(col(name))).alias(name)
        for name in _RUNNING_TOTAL_COLUMNS
    )
    closing = (F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS)
    state = combined.groupBy(*REPORT_KEYS).agg(
        struct(*opening).alias("opening"), struct(*closing).alias("closing")
    )
    is_pending = (col("opening.panes") == 0) & (
        col("opening")[measures.TOTAL_COLUMN] > 0
    )
    state = state.withColumn(
        "has_just_ended", is_pending & (col("window_end") <= stream_time)
    )
    on_time_panes = when(col("has_just_ended"), 1).otherwise(0)
    return state.withColumns(
        {
            column: col(column).withField("panes", col(column)["panes"] + on_time_panes)
            for column in ("opening", "closing")
        }
    )


def _to_panes(df: DataFrame, timing: str, emitted_at_column: str) -> DataFrame:
    return df.select(
        *REPORT_KEYS,
        (col("panes") - 1).alias("pane_index"),
        lit(timing).alias("timing"),
        col(emitted_at_column).alias("emitted_at"),
        *measures.rate_columns(),
    )


def _build_on_time_panes(state: DataFrame) -> DataFrame:
    return _to_panes(
        state.filter("has_just_ended").select(*REPORT_KEYS, "opening.*"),
        "ON_TIME",
        "window_end",
    )


def _build_late_panes(state: DataFrame, late_messages: DataFrame) -> DataFrame:
    # The opening counters have a null arrival time, so they sort first and seed each group's running totals.
    updated_groups = state.filter(col("closing.panes") > col("opening.panes"))
    combined = late_messages.unionByName(
        updated_groups.select(*REPORT_KEYS, "opening.*"), allowMissingColumns=True
    )
    split_groups = split_hot_groups(combined, REPORT_KEYS, ARRIVAL_ORDER)
    running_totals = scan_groups(
        split_groups,
        REPORT_KEYS,
        ARRIVAL_ORDER,
        totals={name: col(name) for name in _RUNNING_TOTAL_COLUMNS},
    )
    return _to_panes(running_totals.filter("is_late"), "LATE", "arrived_at")


def stream_report_panes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit the report's full history: one pane when a window ends, then an accumulating pane per late message."""
    codes = load_codes(read_table(spark, data_dir, "offense_code_lines"))
    return ReportPanes(codes, output).replay(data_dir)
