"""Compute connected components with alternating large-star and small-star steps.

See Kiveris et al. (2014), "Connected Components in MapReduce and Beyond". A chain of n nodes takes about
log n steps, and the edge count never grows. No step collects an adjacency list: the minimum neighbour is
aggregated and joined back, so a high-degree node is split across partitions like any other hot key.

Edge tables have the columns ``high`` and ``low``, holding the larger and smaller node ID.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import lookup
from promolift.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges between nodes sharing a non-null value, as a star around the minimum node rather than all pairs."""
    node_values = df.select(value_col, F.col(node_col).alias("high")).dropna()
    hubs = node_values.groupBy(value_col).agg(
        F.min("high").alias("low"), F.count("*").alias("holders")
    )
    return (
        lookup(node_values, hubs.filter("holders > 1"), value_col, how="inner")
        .filter("high > low")
        .select("high", "low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes are omitted."""
    edges = materialize(edges)
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        previous_edges = edges
        updated_edges = (
            next(steps)(edges)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(
            updated_edges, moves=F.count_if("moved")
        )
        release_scratch_tables(previous_edges)
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return edges.selectExpr("high AS node", "low AS root")


def _min_smaller_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node that has smaller neighbours, as ``node_col``, with its minimum neighbour as ``least``."""
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_smaller_neighbour(edges, "low"), "low")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_smaller_neighbour(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low <> least AS moved"
    )
