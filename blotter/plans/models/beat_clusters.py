"""K-means clustering of beats by the hour-of-day distribution of their incidents.

MLlib's k-means uses a single initialization, depends on the partitioning and may leave clusters empty. A shift plan
should be reproducible across runs, so the initial centroids are chosen here from many seeded restarts. All restarts
are computed together in the same aggregations over all beats, and only their centroids are collected.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from blotter.operators.columns import evaluate_once
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

_HOURS = range(24)
_NUM_RESTARTS = 48
# Every restart runs this many iterations, then only the best one continues to convergence.
_TRIAL_ITERATIONS = 4
_TOLERANCE = 1e-12

Centroids = list[list[float]]


def hour_profiles(incidents: DataFrame) -> DataFrame:
    """Compute each beat's ``incidents`` count and ``profile``: the share of its incidents in each hour of the day."""
    shares = (
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / F.sum("count")
        for hour in _HOURS
    )
    valid_incidents = incidents.dropna(subset=["beat", "occurred_at"])
    hourly_counts = valid_incidents.groupBy(
        "beat", F.hour("occurred_at").alias("hour")
    ).count()
    return hourly_counts.groupBy("beat").agg(
        F.sum("count").alias("incidents"), array(*shares).alias("profile")
    )


def cluster_beats(incidents: DataFrame, clusters: int) -> DataFrame:
    """Return each beat's ``cluster_id`` and its ``distance`` from the cluster centroid.

    No cluster is empty, and there are fewer than ``clusters`` only if there are fewer distinct profiles.
    """
    profiles = checkpoint(hour_profiles(incidents))
    centroids = _initialize_centroids(profiles, clusters)
    while (
        new_centroids := _update_centroids(profiles, centroids, clusters)
    ) is not None:
        centroids = new_centroids
    return _assign_clusters(profiles, [centroids]).drop("profile", "attempt")


def _assign_clusters(profiles: DataFrame, restarts: list[Centroids]) -> DataFrame:
    """Assign each beat to its nearest centroid, returning one row per beat and restart (``attempt``)."""

    def compute_distance(centroid, cluster_id):
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    all_centroids = from_json(lit(json.dumps(restarts)), "array<array<array<double>>>")
    exploded = profiles.select(
        "*", posexplode(all_centroids).alias("attempt", "centres")
    )
    assigned = evaluate_once(
        exploded, "nearest", array_min(transform("centres", compute_distance))
    )
    return assigned.select(
        *profiles.columns, "attempt", "nearest.cluster_id", "nearest.distance"
    )


def _mean_profile() -> Column:
    return array(*(avg(col("profile")[hour]) for hour in _HOURS))


def _update_centroids(
    profiles: DataFrame, centroids: Centroids, clusters: int
) -> Centroids | None:
    """Run one iteration of Lloyd's algorithm over all beats. Return the new centroids, or None on convergence."""
    summaries = (
        _assign_clusters(profiles, [centroids])
        .groupBy("cluster_id")
        .agg(
            _mean_profile().alias("mean"),
            F.max(struct("distance", "profile")).alias("farthest"),
        )
        .collect()
    )
    means = [summary.mean for summary in sorted(summaries)]
    if len(means) < len(centroids) or not np.allclose(
        means, centroids, rtol=0, atol=_TOLERANCE
    ):
        return means
    distance, profile = max(
        (summary.farthest for summary in summaries), default=(0, None)
    )
    return (
        [*means, profile] if len(means) < clusters and distance > _TOLERANCE else None
    )


def _initialize_centroids(profiles: DataFrame, clusters: int) -> Centroids:
    """Return the lowest-cost centroids from multiple k-means++ restarts (Arthur and Vassilvitskii, 2007)."""
    restarts: list[Centroids] = [[] for _ in range(_NUM_RESTARTS)]
    for cluster_id in range(clusters):
        # Weighted sampling: the smallest exponential draw picks a beat with probability proportional to distance ** 2.
        uniform = (
            shiftrightunsigned(xxhash64("beat", "attempt", lit(cluster_id)), 12) + 0.5
        ) / 2**52
        draw = -log(uniform) / coalesce(F.pow("distance", 2), lit(1.0))
        candidates = _assign_clusters(profiles, restarts).filter(
            isnull("distance") | (col("distance") > _TOLERANCE)
        )
        for restart, profile in (
            candidates.groupBy("attempt")
            .agg(min_by("profile", struct(draw, "beat")))
            .collect()
        ):
            restarts[restart].append(profile)

    for _ in range(_TRIAL_ITERATIONS):
        groups = _assign_clusters(profiles, restarts).groupBy("attempt", "cluster_id")
        restarts, costs = [[] for _ in restarts], np.zeros(_NUM_RESTARTS)
        for restart, _, mean, cost in sorted(
            groups.agg(_mean_profile(), F.sum(F.pow("distance", 2))).collect()
        ):
            restarts[restart].append(mean)
            costs[restart] += cost
    # Floating-point sums vary with the partitioning, so use a tolerance to break ties between restarts consistently.
    return restarts[np.argmax(costs <= costs.min() * (1 + 1e-9) + _TOLERANCE)]


def cluster_beats_by_hour(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster beats with similar hour-of-day patterns, so that they can share a shift plan."""
    return cluster_beats(read_table(spark, data_dir, "incidents"), clusters)
