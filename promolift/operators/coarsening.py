"""Coarsen a weighted graph by contracting strong edges until few groups remain.

Each iteration selects a third of the groups as hosts by hash. Every other group merges into the adjacent host with
the heaviest edge, unless it has a much heavier edge elsewhere. Each iteration removes a constant fraction of the groups,
so the iteration count is logarithmic, and loosely connected subgraphs, such as cities, are merged last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import lookup
from promolift.sources.storage import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# An edge is strong if its weight is at least this fraction of its node's maximum edge weight.
STRONG_EDGE_THRESHOLD = 0.5


@frees_scratch
def coarse_groups(edges: DataFrame, max_groups: int) -> DataFrame:
    """Assign each ``node`` to a connected ``group``, identified by one of its nodes.

    A component that collapses to a single group has no remaining edges and is dropped. This keeps the result
    within ``max_groups`` regardless of the number of components.

    Args:
        edges: Rows of ``node``, ``other`` and a positive ``weight``, in either direction or both.
    """
    edges = _merge_parallel_edges(
        edges.unionByName(edges.selectExpr("other AS node", "node AS other", "weight"))
    )
    groups = materialize(edges.selectExpr("node", "node AS group").distinct())
    for iteration in count():
        merges, metrics = materialize_with_metrics(
            _propose_node_merges(edges, iteration), groups=F.count("*")
        )
        if metrics["groups"] <= max_groups:
            return materialize(
                lookup(
                    groups, merges.selectExpr("node AS group"), "group", how="left_semi"
                )
            )
        stale_tables = edges, groups, merges
        groups = materialize(_relabel_nodes(groups, merges, "group"))
        edges = _merge_parallel_edges(
            _relabel_nodes(_relabel_nodes(edges, merges, "node"), merges, "other")
        )
        release_scratch_tables(*stale_tables)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("node <> other")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )


def _propose_node_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``host`` it merges into in this iteration, or to itself if it does not merge."""
    node_is_host, other_is_host = (
        F.pmod(F.xxhash64(endpoint, F.lit(iteration)), F.lit(3)) == 0
        for endpoint in ("node", "other")
    )
    best_edge = F.max(
        F.when(other_is_host & ~node_is_host, F.struct("weight", "other"))
    )
    host = F.when(
        best_edge["weight"] >= STRONG_EDGE_THRESHOLD * F.max("weight"),
        best_edge["other"],
    ).otherwise(F.col("node"))
    return edges.groupBy("node").agg(host.alias("host"))


def _relabel_nodes(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup(
        df,
        merges.withColumnRenamed("node", column),
        column,
        how="inner",
        prefer_shuffle=True,
    )
    return joined.withColumn(column, F.col("host")).drop("host")
