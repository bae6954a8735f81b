"""Incremental updates of the archive and its daily totals from the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.functions.clock import truncate_to_day
from blotter.functions.labels import has_text
from blotter.functions.measures import COUNTER_SCHEMA, count_incidents
from blotter.operators.joins import join_lookup, upsert
from blotter.operators.ranking import latest_per_key
from blotter.schemas import INCIDENT_COLUMNS
from blotter.sinks.log import BatchLog
from blotter.sinks.published import AtomicPublisher
from blotter.sinks.table import VersionedTable, make_sum_merge
from blotter.sources.codes import with_index_code
from blotter.sources.export import parse_valid_lines
from blotter.sources.tables import read_table
from blotter.workspace import new_scratch_path


def upsert_lines(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the latest accepted line for each ID into the archive, replacing whole rows, and add ``outcome``.

    The outcome is inserted, updated or kept. Lines without an ID are ignored.
    """
    revisions = (
        parse_valid_lines(lines)
        .filter(has_text("id"))
        .select("line_id", *INCIDENT_COLUMNS)
    )
    return upsert(archive, latest_per_key(revisions, "id", ["line_id"]), "id")


def upsert_export_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the export into the archive by ID, and publish the result as the table ``output/current``."""
    merged = upsert_lines(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "incident_lines"),
    )
    return AtomicPublisher(
        spark, output or new_scratch_path(spark, "merged-archive")
    ).publish_table(merged)


class DailyTotals:
    """The report's five counters per day and district, updated incrementally from export files.

    Each load first writes its partial totals to the ``loads`` log, which also tracks processed files,
    and then merges them into ``totals``. If it is interrupted in between, the next load completes the merge.
    """

    _SCHEMA = f"incident_date date, district string, {COUNTER_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = BatchLog(
            spark, f"{path}/loads", f"file_name string, {self._SCHEMA}"
        )
        self._totals = VersionedTable(
            spark,
            f"{path}/totals",
            self._SCHEMA,
            make_sum_merge("incident_date", "district"),
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def start_from(self, archive: DataFrame, codes: DataFrame) -> None:
        """Initialize the table with the archive's totals, unless it is already initialized."""
        self._totals.replace(
            self._count(archive.dropna(subset=["occurred_at"]), codes), version=0
        )

    def add_files(self, lines: DataFrame, codes: DataFrame) -> None:
        """Add the lines of complete files. An already processed ``file_name`` is skipped without parsing."""
        if self._totals.next_version() == 0:
            raise RuntimeError("start the table from the archive before adding files")
        self._merge_recorded_load()
        new_lines = join_lookup(
            lines,
            self._loads.read().select("file_name").distinct(),
            ["file_name"],
            "left_anti",
        )
        self._loads.append(
            self._count(parse_valid_lines(new_lines), codes, "file_name"),
            self._totals.next_version(),
        )
        self._merge_recorded_load()

    def _merge_recorded_load(self) -> None:
        version = self._totals.next_version()
        if self._loads.has(version):
            self._totals.update(self._loads.read(version).drop("file_name"), version)

    @staticmethod
    def _count(incidents: DataFrame, codes: DataFrame, *keys: str) -> DataFrame:
        day = truncate_to_day("occurred_at").alias("incident_date")
        return (
            with_index_code(incidents, codes)
            .groupBy(*keys, day, "district")
            .agg(*count_incidents())
        )


def merge_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily totals per district by loading the archive, then the export's backlog, then its newest file."""
    codes = read_table(spark, data_dir, "offense_codes")
    lines = read_table(spark, data_dir, "incident_lines")
    totals = DailyTotals(spark, output or new_scratch_path(spark, "daily-totals"))
    totals.start_from(read_table(spark, data_dir, "incidents"), codes)
    oldest_file, newest_file = lines.agg(F.min("file_name"), F.max("file_name")).first()
    if oldest_file != newest_file:
        totals.add_files(lines.filter(col("file_name") < newest_file), codes)
    totals.add_files(lines.filter(col("file_name") == newest_file), codes)
    return totals.read()
