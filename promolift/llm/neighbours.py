"""Exact top-k search by inner product, as a kNN join over Voronoi cells.

See Lu, Shen, Chen and Ooi (2012), "Efficient processing of k nearest neighbor joins using MapReduce". Queries and
data are assigned to their nearest pivot. Per-cell statistics bound the distance to a query's k-th neighbour, and
the triangle inequality then determines which data rows each query cell needs. Only those rows are replicated.
Tiles of bounded size are scored by matrix multiplication, and the per-tile top-k results are merged.

Inner products are not distances, so vectors are projected onto the unit sphere with one extra dimension (Neyshabur
and Srebro 2015): data is scaled by the maximum norm and augmented to unit length, and queries are normalised. In
that space a smaller distance is equivalent to a greater inner product. Scores come from the original vectors.

Duplicate vectors tie, and ties are broken by the smaller id, so only the first few of a group of duplicates can
appear in any result. The rest are dropped before replication.

The pivots are fitted on a bounded sample. They affect pruning efficiency, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from promolift.llm.corpus import named
from promolift.operators.joins import HotKeys, lookup
from promolift.sources.storage import materialize

SAMPLE_PER_PIVOT = 16
PIVOT_KMEANS_ITERATIONS = 8
# Slack added to every bound; far larger than the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-5
# Number of scores computed per batch within a tile.
SCORES_PER_STEP = 1 << 21


class CellStats(NamedTuple):
    """The row count and maximum distance from the pivot for each Voronoi cell."""

    count: np.ndarray
    radius: np.ndarray


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_pivots: int = 256,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` rows of ``data`` with the greatest inner product for each query.

    Ties are broken by the smaller id. A row is ignored if its integer id or its vector is null, or if a component
    is null or not finite. Shorter vectors are padded with zeros. Data rows with the same id remain separate
    candidates, and queries with the same id share one ranking.

    Args:
        exclude_own_id: Exclude candidates that have the same id as the query.
        max_pivots: Maximum number of cells; pivots are fitted on at most ``SAMPLE_PER_PIVOT`` times as many rows.
        block_rows: Approximate maximum number of queries, and of data rows, per tile. Larger cells are split.

    Returns:
        ``query_id``, the 1-based ``rank``, the candidate's id and ``score``. The score is an exact long if both
        tables hold integer vectors and no product can overflow, and otherwise a double.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = _select_valid_vectors(
        queries, id_col, vector_col
    ), _select_valid_vectors(data, id_col, vector_col)
    query_stats = _collect_vector_stats(queries)
    data_stats = _collect_vector_stats(data)
    is_integral = all(df.dtypes[1][1] == "array<bigint>" for df in (queries, data))
    max_score = query_stats.norm * data_stats.norm
    score_type = "long" if is_integral and max_score < 2.0**62 else "double"
    if not (query_stats.rows and data_stats.rows):
        return data.sparkSession.createDataFrame(
            [], f"query_id long, rank int, `{id_col}` long, score {score_type}"
        )

    width = max(query_stats.width, data_stats.width)
    queries, data = _drop_excess_duplicates(
        queries, k, "id", "vector"
    ), _drop_excess_duplicates(data, k, "vector")
    pivots = _fit_pivots(
        data, min(max_pivots, math.isqrt(data_stats.rows)), width, data_stats.norm
    )
    queries, data = _with_voronoi_cells(queries, pivots, None), _with_voronoi_cells(
        data, pivots, data_stats.norm
    )
    query_cells = _collect_cell_stats(queries, len(pivots))
    data_cells = _collect_cell_stats(data, len(pivots))
    nearest = _find_nearest_to_pivots(data, k + exclude_own_id)
    replication_bounds = _compute_replication_bounds(
        pivots, query_cells, data_cells, nearest, k + exclude_own_id
    )

    # Use smaller blocks for small inputs so that every core gets a tile.
    blocks_per_side = math.isqrt(data.sparkSession.sparkContext.defaultParallelism) + 1
    query_blocks = _BlockLayout(
        query_cells,
        min(block_rows, math.ceil(query_cells.count.sum() / blocks_per_side)),
    )
    data_blocks = _BlockLayout(
        data_cells, min(block_rows, math.ceil(data_cells.count.sum() / blocks_per_side))
    )
    query_bounds = np.where(np.isfinite(replication_bounds), 0.0, np.inf)
    tile_keys = "query_block", "data_block"
    tile_queries = _dealt(queries, query_blocks, data_blocks, query_bounds).toDF(
        "id", "vector", *tile_keys
    )
    tile_data = _dealt(data, data_blocks, query_blocks, replication_bounds.T).toDF(
        "id", "vector", *tile_keys[::-1]
    )

    # Doubles represent integers exactly up to 2**53 and multiply much faster.
    compute_dtype = (
        np.int64 if score_type == "long" and max_score >= 2.0**52 else np.float64
    )

    def score_tile(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        top_k = _top_k_in_tile(
            query_table, candidates, k, exclude_own_id, width, compute_dtype
        )
        return top_k.set_column(
            2,
            "score",
            top_k["score"].cast("int64" if score_type == "long" else "double"),
        )

    cogrouped = tile_queries.groupBy(*tile_keys).cogroup(tile_data.groupBy(*tile_keys))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        cogrouped.applyInArrow(
            score_tile, f"query_id long, id long, score {score_type}"
        )
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_col), "score")
        .filter(F.col("rank") <= k)
    )


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from the valid rows, casting the components to long or double."""
    rows = rows.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    vector_type = (
        "array<bigint>" if rows.dtypes[1][1].endswith("int>") else "array<double>"
    )
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return rows.filter(F.col("id").isNotNull() & is_finite).withColumn(
        "vector", F.col("vector").cast(vector_type)
    )


def _drop_excess_duplicates(rows: DataFrame, k: int, *key_cols: str) -> DataFrame:
    """Trim large groups of duplicates on ``key_cols`` to the k + 1 smallest ids, each at most k times.

    No other row of a group can appear in a top k; the extra id allows for excluding the query's own. Only hashes
    are counted, so other vectors are not shuffled, and Spark limits each partition to its smallest ids before it
    shuffles a group.
    """
    hashed = rows.withColumn("digest", F.xxhash64(*key_cols))
    frequent_hashes = materialize(
        hashed.groupBy("digest").count().filter(F.col("count") > k + 1)
    )
    if frequent_hashes.isEmpty():
        return rows
    hot_keys = HotKeys(hashed, "digest")
    duplicates, others = (
        lookup(hashed, frequent_hashes, "digest", how=how, hot=hot_keys)
        for how in ("left_semi", "left_anti")
    )
    id_rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy("id"))
    smallest_ids = (
        duplicates.groupBy("id", "vector")
        .count()
        .withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
    )
    retained = smallest_ids.selectExpr(
        f"explode(array_repeat(id, int(least(count, {k})))) AS id", "vector"
    )
    return others.select("id", "vector").union(materialize(retained))


def _collect_vector_stats(rows: DataFrame) -> Row:
    """Return the row count (``rows``) and the maximum vector ``width`` and ``norm``."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.agg(
        F.count("*").alias("rows"),
        F.max(F.size("vector")).alias("width"),
        F.coalesce(F.sqrt(F.max(squared_norm)), F.lit(0.0)).alias("norm"),
    ).first()


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _project_to_unit_sphere(
    matrix: np.ndarray, greatest_norm: float | None
) -> np.ndarray:
    """Project vectors onto the unit sphere with one extra dimension, which is 0 for queries (no ``greatest_norm``)."""
    if greatest_norm is None:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.pad(matrix / np.where(norms > 0, norms, 1), ((0, 0), (0, 1)))
    scaled = matrix / (greatest_norm or 1)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(
    data: DataFrame, count: int, width: int, greatest_norm: float
) -> np.ndarray:
    """Fit k-means centroids on a deterministic sample: the rows with the smallest hashes."""
    sample = (
        data.orderBy(F.xxhash64("id", "vector"))
        .limit(count * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    points = _project_to_unit_sphere(_to_matrix(sample["vector"], width), greatest_norm)
    pivots = points[:count]
    for _ in range(PIVOT_KMEANS_ITERATIONS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _with_voronoi_cells(
    rows: DataFrame, pivots: np.ndarray, greatest_norm: float | None
) -> DataFrame:
    """Add each row's ``cell`` and ``distance`` from its pivot, materialized so that the values stay fixed."""
    schema = f"id long, vector {rows.dtypes[1][1]}, cell long, distance double"
    return materialize(
        rows.mapInArrow(partial(_assign_nearest_pivot, pivots, greatest_norm), schema)
    )


def _assign_nearest_pivot(
    pivots: np.ndarray, greatest_norm: float | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = _pairwise_distances(
            _project_to_unit_sphere(
                _to_matrix(batch["vector"], pivots.shape[1] - 1), greatest_norm
            ),
            pivots,
        )
        columns = [*batch.columns, distances.argmin(axis=1), distances.min(axis=1)]
        yield pa.record_batch(columns, names=["id", "vector", "cell", "distance"])


def _collect_cell_stats(rows: DataFrame, cell_count: int) -> CellStats:
    stats = CellStats(np.zeros(cell_count, np.int64), np.zeros(cell_count))
    for cell, count, radius in (
        rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats.count[cell], stats.radius[cell] = count, radius
    return stats


def _find_nearest_to_pivots(data: DataFrame, count: int) -> pa.Table:
    """Return the ``cell`` and ``distance`` of the ``count`` rows nearest to each pivot, deduplicated by id."""
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    nearest = (
        data.select("id", "cell", "distance", distance_rank.alias("place"))
        .filter(F.col("place") <= count)
        .toArrow()
    )
    return nearest.take(np.unique(nearest["id"].to_numpy(), return_index=True)[1])


def _compute_replication_bounds(
    pivots: np.ndarray,
    query_cells: CellStats,
    data: CellStats,
    nearest: pa.Table,
    count: int,
) -> np.ndarray:
    """Return, per query cell and data cell, the minimum distance from its pivot at which a data row is replicated.

    The bound is inf if no row is needed. Every query in a cell has ``count`` rows within ``search_radius``. A row at
    distance d from its own pivot is at least ``pivot_distances - d - radius`` from those queries, and is needed
    only if that is within their search radius.
    """
    pivot_distances = _pairwise_distances(pivots, pivots)
    search_radius = np.full(len(pivots), 2.0)
    if len(nearest) >= count:
        upper_bounds = (
            pivot_distances[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy()
        )
        search_radius = np.minimum(
            search_radius,
            query_cells.radius
            + np.partition(upper_bounds, count - 1, axis=1)[:, count - 1],
        )
    bounds = (
        pivot_distances
        - (query_cells.radius + search_radius + DISTANCE_TOLERANCE)[:, None]
    )
    is_needed = (
        (query_cells.count > 0)[:, None] & (data.count > 0) & (bounds <= data.radius)
    )
    return np.where(is_needed, bounds, np.inf)


class _BlockLayout:
    """Maps consecutive cells to equal-sized blocks: small cells share a block, and large cells are split."""

    def __init__(self, cells: CellStats, size: int) -> None:
        self.size, self.count = size, cells.count
        self.origin = np.cumsum(cells.count) - cells.count

    def of_row(self) -> Column:
        """Return each row's block index, hashing the row to an offset within its cell."""
        origin, count = (
            F.lit(values)[F.col("cell").cast("int")]
            for values in (self.origin, self.count)
        )
        return F.floor((origin + F.pmod(F.xxhash64("id", "vector"), count)) / self.size)

    def spans(self, bounds: np.ndarray) -> list[dict]:
        """Return the block ranges of the cells with a finite bound, each with the minimum bound of its cells."""
        min_bounds: dict[tuple[int, int], float] = {}
        for cell in np.flatnonzero(np.isfinite(bounds)):
            span = (
                self.origin[cell] // self.size,
                (self.origin[cell] + self.count[cell] - 1) // self.size,
            )
            min_bounds[span] = min(min_bounds.get(span, np.inf), bounds[cell])
        return [
            {"bound": bound, "first": first, "last": last}
            for (first, last), bound in min_bounds.items()
        ]


def _dealt(
    rows: DataFrame, own: _BlockLayout, other: _BlockLayout, bounds: np.ndarray
) -> DataFrame:
    """Replicate each row's id, vector and block to every block on the other side of the join whose bound it meets."""
    span_type = pa.struct(
        {"bound": pa.float64(), "first": pa.int64(), "last": pa.int64()}
    )
    spans = pa.array(
        [other.spans(cell_bounds) for cell_bounds in bounds], pa.list_(span_type)
    )
    # Safe to broadcast: there is at most one span per pair of cells, regardless of table size.
    routing_table = F.broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({"cell": np.arange(len(bounds)), "spans": spans})
        )
    )
    matching_spans = F.filter("spans", lambda span: F.col("distance") >= span["bound"])
    target_blocks = F.array_distinct(
        F.flatten(
            F.transform(
                matching_spans, lambda span: F.sequence(span["first"], span["last"])
            )
        )
    )
    routed = rows.withColumn("block", own.of_row()).join(routing_table, "cell")
    return routed.select("id", "vector", "block", F.explode(target_blocks))


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    k: int,
    exclude_own_id: bool,
    width: int,
    compute_dtype: type,
) -> pa.Table:
    """Return the top ``k`` data rows for each query in one tile."""
    data = data.sort_by("id")
    ids = data["id"].to_numpy()
    vectors = _to_matrix(data["vector"], width, compute_dtype).T
    excluded_score = -np.inf if compute_dtype is np.float64 else np.iinfo(np.int64).min
    results = [
        pa.table(
            {"query_id": ids[:0], "id": ids[:0], "score": np.empty(0, compute_dtype)}
        )
    ]
    if k := min(k, len(ids)):
        for batch in queries.to_batches(max(SCORES_PER_STEP // len(ids), 1)):
            query_ids = batch["id"].to_numpy()
            scores = _to_matrix(batch["vector"], width, compute_dtype) @ vectors
            if exclude_own_id:
                scores[query_ids[:, None] == ids] = excluded_score
            kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
            query_idx, data_idx = np.nonzero(
                (scores >= kth_score) & (scores > excluded_score)
            )
            # The sort is stable, so tied rows stay in id order.
            sort_order = np.lexsort((-scores[query_idx, data_idx], query_idx))
            selected = sort_order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            query_idx = query_idx[selected]
            data_idx = data_idx[selected]
            results.append(
                pa.table(
                    {
                        "query_id": query_ids[query_idx],
                        "id": ids[data_idx],
                        "score": scores[query_idx, data_idx],
                    }
                )
            )
    return pa.concat_tables(results)
