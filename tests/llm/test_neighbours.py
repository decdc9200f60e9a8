"""Tests that the Voronoi-partitioned kNN join matches brute-force scoring while replicating fewer rows."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.llm import neighbours
from promolift.llm.neighbours import top_k_inner_products
from tests.frames import collect_multiset, create_df

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def brute_force_knn(queries: list[tuple], data: list[tuple], k: int) -> set[tuple]:
    top_k = set()
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        top_k |= {
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        }
    return top_k


@pytest.mark.parametrize("k", [1, 20, 1_000])
def test_matches_brute_force_with_ties_duplicates_and_varying_norms(spark, k):
    rng = np.random.default_rng(6)
    vectors = (rng.integers(-3, 4, (300, 4)) * rng.integers(1, 9, (300, 1))).tolist()
    vectors += [[5, 5, -5, 5]] * 150 + [[0, 0, 0, 0], [], [7], [1, 1, 1, 1, 30]]
    data = [*enumerate(vectors), (3, [9, 9, 9, 9]), (3, [9, 9, 9, 9])]
    queries = data[3:455:7] + data[450:451]
    vectors_df = create_df(spark, INTEGERS, data).withColumns(
        {name: F.lit(0) for name in ("id", "cell", "score", "rank")}
    )
    result_df = top_k_inner_products(
        create_df(spark, INTEGERS, queries), vectors_df, k, block_rows=40
    )
    assert collect_multiset(result_df) == dict.fromkeys(
        brute_force_knn(queries, data, k), 1
    )


def test_clustered_data_is_replicated_only_to_nearby_queries(spark):
    rng = np.random.default_rng(7)
    centroids = np.repeat(np.eye(8, dtype=int), 100, axis=0) * 1_000
    data = list(enumerate((centroids + rng.integers(-9, 9, (800, 8))).tolist()))
    vectors_df = create_df(spark, INTEGERS, data)
    tiled_dfs = []
    assign_tiles = neighbours._dealt
    with mock.patch.object(
        neighbours,
        "_dealt",
        lambda *args: tiled_dfs.append(assign_tiles(*args)) or tiled_dfs[-1],
    ):
        result_df = top_k_inner_products(
            vectors_df.filter("vec_id < 100"), vectors_df, 5
        )
    assert set(collect_multiset(result_df)) == brute_force_knn(data[:100], data, 5)
    assert {vec_id for (vec_id,) in collect_multiset(tiled_dfs[1], "id")} == set(
        range(100)
    )


def test_duplicate_vectors_and_rows_do_not_skew_tile_sizes(any_size):
    random_rows = list(
        enumerate(np.random.default_rng(8).integers(-9, 9, (30, 3)).tolist(), 1_000)
    )
    data = (
        [(n, [9, 9, 9]) for n in range(400)]
        + [(500, [-9, 9, 0])] * 400
        + [(1, [9, 9, 9])] * 50
        + random_rows
    )
    queries = [data[0], data[1], data[399], data[400], *random_rows[:9]]
    queries_df = create_df(any_size, INTEGERS, queries + [(600, [1, 1, 1])] * 300)
    tiled_dfs, assign_tiles = [], neighbours._dealt
    with mock.patch.object(
        neighbours,
        "_dealt",
        lambda *args: tiled_dfs.append(assign_tiles(*args)) or tiled_dfs[-1],
    ):
        result_df = top_k_inner_products(
            queries_df, create_df(any_size, INTEGERS, data), 3, block_rows=10
        )
    duplicate_query_ranking = {(600, rank, 0, 27) for rank in (1, 2, 3)}
    assert collect_multiset(result_df) == dict.fromkeys(
        brute_force_knn(queries, data, 3) | duplicate_query_ranking, 1
    )
    assert (
        max(
            size
            for tiled_df in tiled_dfs
            for size in collect_multiset(tiled_df, *tiled_df.columns[2:]).values()
        )
        <= 20
    )


def test_ignores_invalid_rows_and_preserves_double_scores(spark):
    data = [
        (1, [0.5]),
        (2, [1.5]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_df(spark, DOUBLES, data)
    assert set(
        collect_multiset(
            top_k_inner_products(vectors_df, vectors_df, 1, exclude_own_id=False)
        )
    ) == {(1, 1, 2, 0.75), (2, 1, 2, 2.25)}


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    data = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    vectors_df = create_df(spark, INTEGERS, data)
    assert set(
        collect_multiset(top_k_inner_products(vectors_df, vectors_df, 1))
    ) == brute_force_knn(data, data, 1)


def test_empty_and_single_row_tables(spark):
    single_row_df = create_df(spark, INTEGERS, [(1, [1])])
    empty_df = create_df(spark, INTEGERS, [])
    for queries_df, vectors_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = top_k_inner_products(queries_df, vectors_df)
        assert (result_df.columns, result_df.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
