"""Record linkage for duplicate reports of the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from blotter.functions.labels import has_text
from blotter.operators.components import connected_components
from blotter.operators.joins import join_skewed, join_lookup
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

# Records that match on all of these columns are treated as duplicate entries of one event.
_DUPLICATE_KEY_COLUMNS = ["block", "occurred_at", "iucr"]


def _get_candidate_duplicate_keys(incidents: DataFrame) -> DataFrame:
    """Return ``id`` and ``key`` rows for the case numbers and entry keys that several incidents may share.

    Most keys are unique, and those are filtered out by counting only their hashes.
    """
    case_keys = incidents.filter(has_text("case_number")).select("id", "case_number")
    entry_keys = incidents.dropna(subset=_DUPLICATE_KEY_COLUMNS).select(
        "id", *_DUPLICATE_KEY_COLUMNS
    )
    key = struct("case_number", *_DUPLICATE_KEY_COLUMNS)
    keyed = case_keys.unionByName(entry_keys, allowMissingColumns=True).select(
        "id", key.alias("key"), xxhash64(key).alias("key_hash")
    )
    duplicate_hashes = checkpoint(
        keyed.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )
    return join_lookup(keyed, duplicate_hashes, ["key_hash"], "left_semi")


def group_into_events(incidents: DataFrame) -> DataFrame:
    """Assign each incident an ``event_id`` (the smallest ID in its event) and an ``event_size``.

    An event is a connected component of incidents linked by case number or duplicate entry. Incidents that
    share a key link to its smallest ID, the anchor, rather than pairwise. Only incidents with two
    different anchors add an edge to the graph, and unlinked incidents are excluded from it.
    """
    candidates = checkpoint(_get_candidate_duplicate_keys(incidents))
    anchors = candidates.groupBy("key_hash", "key").agg(F.min("id").alias("anchor"))
    links = checkpoint(
        join_skewed(candidates, anchors, ["key_hash", "key"])
        .groupBy("id")
        .agg(F.min("anchor").alias("source"), F.max("anchor").alias("target"))
    )

    components = connected_components(links.filter(col("source") != col("target")))
    labelled = join_skewed(
        links, components.withColumnRenamed("node", "source"), ["source"], "left"
    )
    members = checkpoint(
        labelled.select("id", coalesce("component", "source").alias("event"))
    )
    events = members.groupBy("event").agg(
        F.min("id").alias("event_id"), count("*").alias("event_size")
    )
    return (
        incidents.select("id")
        .join(join_skewed(members, events, ["event"]), "id", "left")
        .select("id", coalesce("event_id", "id").alias("event_id"), "event_size")
        .fillna({"event_size": 1})
    )


def link_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records into events, so that each event can be counted once."""
    return group_into_events(read_table(spark, data_dir, "incidents"))
