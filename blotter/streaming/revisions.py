"""Upsert jobs in which the latest message for an incident supersedes earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions import measures
from blotter.functions.clock import truncate_to_day
from blotter.operators.pruning import build_key_range_filter
from blotter.operators.ranking import latest_per_key
from blotter.schemas import ARRIVAL_ORDER, INCIDENT_COLUMNS, INCIDENT_SCHEMA
from blotter.sinks.published import AtomicPublisher
from blotter.sinks.table import VersionedTable
from blotter.sources.codes import with_index_code
from blotter.sources.messages import get_incident_revisions
from blotter.sources.tables import read_table
from blotter.streaming.job import MessageJob
from blotter.workspace import computed_once

_ARRIVAL_SCHEMA = "message_id bigint, arrived_at timestamp_ntz"


class CurrentIncidents(MessageJob):
    """Maintain a table with the latest version and first arrival time of every incident.

    Each micro-batch writes only its own latest row per id. These are merged with existing rows on read
    or during compaction, so the cost of an upsert does not grow with the table.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        super().__init__(spark, output)
        schema = f"{INCIDENT_SCHEMA}, {_ARRIVAL_SCHEMA}, first_arrived_at timestamp_ntz"
        self._incidents = VersionedTable(
            spark, f"{self.output}/incidents", schema, self._keep_latest, sort_key="id"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        revisions = get_incident_revisions(stream).withColumn(
            "first_arrived_at", col("arrived_at")
        )
        return {"incidents": revisions.writeStream.foreachBatch(self._incidents.append)}

    def read(self) -> DataFrame:
        return self._incidents.read().select(
            *INCIDENT_COLUMNS, "message_id", "arrived_at", "first_arrived_at"
        )

    @staticmethod
    def _keep_latest(revisions: DataFrame) -> DataFrame:
        return latest_per_key(
            revisions, "id", ARRIVAL_ORDER, first_arrived_at=F.min("first_arrived_at")
        )


def stream_upsert_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the message stream into a table with the current version of every incident."""
    return CurrentIncidents(spark, output).replay(data_dir)


class CorrectedDailyRates(MessageJob):
    """Maintain daily district rates that count only the latest version of each incident.

    ``versions`` stores each incident's contribution. A revision retracts that contribution from
    ``totals`` and adds its own, so only the incidents in a micro-batch are re-aggregated.
    ``versions`` is sorted by id, so a batch reads only the Parquet pages that may contain its ids.
    The current rates are published as the plain Parquet table ``rates``.
    """

    _GROUP = ("incident_date", "district")

    def __init__(self, codes: DataFrame, output: str | None = None) -> None:
        super().__init__(codes.sparkSession, output)
        self._codes = codes
        totals_schema = (
            f"incident_date date, district string, {measures.COUNTER_SCHEMA}"
        )
        versions_schema = f"id string, {_ARRIVAL_SCHEMA}, {totals_schema}"
        self._totals = VersionedTable(
            self.spark, f"{self.output}/totals", totals_schema, self._add_up
        )
        self._versions = VersionedTable(
            self.spark,
            f"{self.output}/versions",
            versions_schema,
            self._keep_latest,
            sort_key="id",
        )
        self._publisher = AtomicPublisher(self.spark, self.output)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        revisions = with_index_code(
            get_incident_revisions(stream, measures.METRIC_INPUT_COLUMNS), self._codes
        ).select(
            "id",
            *ARRIVAL_ORDER,
            truncate_to_day("occurred_at").alias("incident_date"),
            "district",
            *(
                value.alias(counter)
                for counter, value in measures.incident_counters().items()
            ),
        )
        return {"totals": revisions.writeStream.foreachBatch(self._correct)}

    def read(self) -> DataFrame:
        return self._totals.read().select(*self._GROUP, *measures.rate_columns())

    def _correct(self, revisions: DataFrame, batch_id: int) -> None:
        with computed_once(self._keep_latest(revisions)) as latest_revisions:
            additions = latest_revisions.select(*self._GROUP, *measures.COUNTER_COLUMNS)
            candidates = self._versions.read_unmerged(before=batch_id).filter(
                build_key_range_filter(latest_revisions, "id")
            )
            superseded = self._superseded(candidates, latest_revisions)
            retractions = superseded.withColumns(
                {counter: -col(counter) for counter in measures.COUNTER_COLUMNS}
            )
            self._totals.update(additions.unionByName(retractions), batch_id)
            self._versions.append(latest_revisions, batch_id)
        self._publisher.publish_table(self.read(), "rates")

    @classmethod
    def _superseded(cls, stored: DataFrame, latest_revisions: DataFrame) -> DataFrame:
        """Return the earlier of the stored and incoming versions for each existing incident in the micro-batch."""
        output_columns = [*cls._GROUP, *measures.COUNTER_COLUMNS]
        version = struct(*ARRIVAL_ORDER, *output_columns)
        return (
            stored.select("id", version.alias("stored"))
            .join(latest_revisions.select("id", version.alias("new")), "id")
            .groupBy("id")
            .agg(F.max(least("stored", "new")).alias("earlier"))
            .select(*(f"earlier.{column}" for column in output_columns))
        )

    @staticmethod
    def _keep_latest(versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, "id", ARRIVAL_ORDER)

    @classmethod
    def _add_up(cls, counters: DataFrame) -> DataFrame:
        return (
            counters.groupBy(*cls._GROUP)
            .agg(*measures.sum_counters())
            .filter(col(measures.TOTAL_COLUMN) > 0)
        )


def stream_corrected_daily_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily district rates as revisions change an incident's flags, code, date or district."""
    job = CorrectedDailyRates(read_table(spark, data_dir, "offense_codes"), output)
    return job.replay(data_dir)
