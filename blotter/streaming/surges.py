"""Alerts for districts whose seven-day incident count is well above their historical baseline."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, date_diff, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.clock import (
    MICROS_PER_MINUTE,
    truncate_to_day,
    epoch_micros,
    floor_div,
)
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import contains_position, compute_value_positions
from blotter.operators.windows import SEVEN_DAYS_DAILY
from blotter.sinks.log import BatchLog
from blotter.sinks.table import VersionedTable
from blotter.sources.messages import decode_valid_messages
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


def compute_surge_thresholds(
    archive: DataFrame, factor: Fraction = Fraction(3, 2), min_threshold: int = 3
) -> DataFrame:
    """Return the smallest integer above ``factor`` times each district's baseline, and at least ``min_threshold``.

    The baseline is the district's mean weekly count over the archive's full date range. The arithmetic is exact.
    """
    incident_date = truncate_to_day("occurred_at")
    num_days = archive.agg(
        date_diff(F.max(incident_date), F.min(incident_date)) + 1
    ).scalar()
    scaled_count = col("count") * SEVEN_DAYS_DAILY.size.days
    threshold = (
        call_function(
            "div", scaled_count * factor.numerator, num_days * factor.denominator
        )
        + 1
    )
    district_counts = (
        archive.dropna(subset=["occurred_at", "district"]).groupBy("district").count()
    )
    return district_counts.select(
        "district", greatest(threshold, lit(min_threshold)).alias("threshold")
    )


class SurgeAlerts(MessageJob):
    """Emit one alert per window and district, with the arrival time of the message that reached the threshold.

    Thresholds are persisted when the job is first created, so a restart cannot change them and cause a
    duplicate alert. Messages are sorted only for groups that cross their threshold in a micro-batch. Closed
    windows are evicted from the stored counts.
    """

    needs_arrival_order = True
    _GROUP = (*REPORT_KEYS, "threshold")

    def __init__(self, thresholds: DataFrame, output: str | None = None) -> None:
        super().__init__(thresholds.sparkSession, output)
        group_schema = f"{REPORT_KEY_SCHEMA}, threshold bigint"
        self._thresholds = VersionedTable(
            self.spark, f"{self.output}/thresholds", "district string, threshold bigint"
        )
        counts_schema = (
            f"{group_schema}, earlier bigint, messages bigint, arrived_at timestamp_ntz"
        )
        self._counts = VersionedTable(
            self.spark, f"{self.output}/counts", counts_schema
        )
        self._alerts = BatchLog(
            self.spark,
            f"{self.output}/alerts",
            f"{group_schema}, alerted_at timestamp_ntz",
        )
        self._thresholds.replace(thresholds, version=0)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        incidents = decode_valid_messages(stream, ["occurred_at", "district"]).select(
            "arrived_at", "occurred_at", "district"
        )
        with_thresholds = join_lookup(
            incidents, self._thresholds.read(), ["district"], "inner"
        )
        return {"alerts": with_thresholds.writeStream.foreachBatch(self._process)}

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        stored = self._counts.read(before=batch_id)
        is_open = should_retain_window(
            get_max_timestamp(stored, "arrived_at"), ALLOWED_LATENESS
        )
        with computed_once(batch) as incidents:
            windowed = assign_open_windows(
                incidents, SEVEN_DAYS_DAILY, ALLOWED_LATENESS
            ).filter(is_open)
            self._count(stored.filter(is_open), windowed, batch_id)
            self._alert(windowed, batch_id)

    def _count(self, stored: DataFrame, windowed: DataFrame, batch_id: int) -> None:
        deltas = windowed.select(
            *self._GROUP,
            lit(0).alias("earlier"),
            lit(1).alias("messages"),
            "arrived_at",
        )
        grouped = (
            stored.withColumn("earlier", col("messages"))
            .unionByName(deltas)
            .groupBy(*self._GROUP)
        )
        sums = (F.sum(column).alias(column) for column in ("earlier", "messages"))
        self._counts.replace(
            grouped.agg(*sums, F.max("arrived_at").alias("arrived_at")), batch_id
        )

    def _alert(self, windowed: DataFrame, batch_id: int) -> None:
        threshold = col("threshold")
        breached_groups = (
            self._counts.read(before=batch_id + 1)
            .filter((col("earlier") < threshold) & (threshold <= col("messages")))
            .select(*REPORT_KEYS, (threshold - col("earlier")).alias("missing"))
        )
        minute_bucket = floor_div(epoch_micros(col("arrived_at")), MICROS_PER_MINUTE)
        candidates = join_lookup(windowed, breached_groups, REPORT_KEYS, "inner")
        ranked = compute_value_positions(
            candidates, [*self._GROUP, "missing"], "arrived_at", minute_bucket
        )
        alerts = ranked.filter(contains_position(col("missing")))
        self._alerts.append(
            alerts.select(*self._GROUP, col("arrived_at").alias("alerted_at")), batch_id
        )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert once when a district's running seven-day count exceeds 1.5 times its historical weekly mean."""
    job = SurgeAlerts(
        compute_surge_thresholds(read_table(spark, data_dir, "incidents")), output
    )
    return job.replay(data_dir)
