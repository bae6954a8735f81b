"""Connected components of a graph given as an edge list with ``source`` and ``target`` columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from blotter.workspace import scratch_tables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with a representative node as its ``component``.

    Uses randomized contraction, which handles graphs of any size and shape. Each iteration merges every node into
    its lowest-ranked neighbour under a new pseudo-random ranking, and that neighbour into its own parent. This removes
    a constant fraction of the nodes even from a long chain, so the number of iterations is
    logarithmic (Bögeholz et al., "In-database connected component analysis", 2020). Once no edges
    remain, the labels are propagated back through the iterations.

    High-degree nodes are aggregated before each shuffle. Every join ends its stage, so Spark splits skewed partitions.
    """
    with scratch_tables(edges.sparkSession, "components") as persist:
        edges = persist(edges.select("source", "target").distinct())
        parent_mappings: list[DataFrame] = []
        while not parent_mappings or not edges.isEmpty():
            parent_mappings.append(
                persist(_choose_parents(edges, len(parent_mappings), persist))
            )
            edges = persist(_contract_edges(edges, parent_mappings[-1]))

        labels = parent_mappings.pop()
        while parent_mappings:
            labels = _resolve_grandparents(parent_mappings.pop(), labels)
        return materialize(
            labels.select("node", col("parent").alias("component")), "components"
        )


def _choose_parents(
    edges: DataFrame, seed: int, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(rank_node("source"), rank_node("target")).alias("offer"),
    )
    parents = persist(
        candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))
    )
    return _resolve_grandparents(parents, parents)


def _resolve_grandparents(parents: DataFrame, next_parents: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's own parent in ``next_parents``, if it has one."""
    joined_df = parents.join(
        next_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined_df = edges.join(parents.toDF("source", "one"), "source").join(
        parents.toDF("target", "other"), "target"
    )
    return (
        joined_df.filter(col("one") != col("other"))
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )
