"""Test running aggregates, as-of joins, percentiles and q-values against brute-force implementations."""

from __future__ import annotations

import operator
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.operators import running as scans
from promolift.operators.multiple_testing import with_q_values
from promolift.operators.quantiles import percentile, compute_cumulative_counts
from promolift.operators.running import (
    as_of,
    greatest,
    least,
    with_row_number,
    with_running_aggregates,
    total,
)
from tests.frames import collect_multiset, create_df, collect_by_key, collect_records

FOLDS = {"sum": total("v"), "min": least("v"), "max": greatest("v")}


def expected_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), min(non_null), max(non_null))
        if non_null
        else (None, None, None)
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_aggregates_match_brute_force(any_size, by):
    rng = random.Random(1)
    groups = [None] * 90 + ["big"] * 170 + [f"small{n % 9}" for n in range(40)]
    rows = [
        (group, n, rng.choice([None, rng.randint(-50, 50)]))
        for n, group in enumerate(rng.sample(groups, 300))
    ]
    running_df = with_running_aggregates(
        create_df(any_size, "g string, n int, v long", rows),
        [F.desc("n")],
        FOLDS,
        by,
        overall=True,
    )
    result = collect_by_key(running_df, "n")
    assert len(result) == len(rows)
    for group, n, _ in rows:
        group_rows = [
            (other_n, value) for name, other_n, value in rows if not by or name == group
        ]
        assert tuple(result[n][name] for name in FOLDS) == expected_aggregates(
            value for other_n, value in group_rows if other_n >= n
        )
        assert tuple(
            result[n][f"{name}_overall"] for name in FOLDS
        ) == expected_aggregates(value for _, value in group_rows)


def test_duplicate_rows_are_split_across_partitions_and_counted_without_gaps(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = scans.materialize
    monkeypatch.setattr(
        scans,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    duplicates_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "'same' AS g", "id * 0 + 1 AS one"
    )
    counts_df = with_running_aggregates(
        duplicates_df, ["one"], {"place": total("one")}, ["g"], repetitive=True
    )
    assert collect_multiset(counts_df, "place") == Counter(
        (row_number,) for row_number in range(1, 401)
    )
    assert max(collect_multiset(materialized_dfs[0], "_slice").values()) <= 150


def test_row_number_restarts_in_each_group(huge):
    df = huge.range(90).selectExpr("id", "nullif(id % 3, 0) AS g")
    assert collect_multiset(
        with_row_number(df, ["id"], "place", ["g"]), "id", "place"
    ) == Counter((n, n // 3 + 1) for n in range(90))


@pytest.mark.parametrize(
    ("forward", "strict", "qualifies"),
    [
        (False, False, operator.le),
        (False, True, operator.lt),
        (True, False, operator.ge),
        (True, True, operator.gt),
    ],
)
def test_as_of_join_matches_brute_force(any_size, forward, strict, qualifies):
    rng = random.Random(2)
    keys = ["hot"] * 6 + [None, None, *"abcdefgh"]
    times = [None, *range(12)]
    probes = [(n % 70, rng.choice(keys), rng.choice(times)) for n in range(70)] * 2
    events = [
        (rng.choice(keys), rng.choice(times), rng.randint(0, 99)) for _ in range(90)
    ]

    def compute_expected(key, time):
        candidates = [
            (event_time, v)
            for event_key, event_time, v in events
            if event_key == key and None not in (key, time, event_time)
        ]
        return expected_aggregates(
            v for event_time, v in candidates if qualifies(event_time, time)
        )

    probes_df = create_df(any_size, "n int, k string, t int", probes)
    events_df = create_df(any_size, "k string, at int, v long", events)
    result_df = as_of(probes_df, events_df, "k", ("t", "at"), FOLDS, forward, strict)
    assert collect_multiset(result_df) == Counter(
        (n, key, time, *compute_expected(key, time)) for n, key, time in probes
    )


def test_percentiles_match_numpy(any_size):
    rng = random.Random(3)
    groups = {
        "tied": [0.0] * 60 + [rng.uniform(-5, 90) for _ in range(41)],
        "pair": [1.0, 3.0],
        "single": [7.0],
    }
    df = create_df(
        any_size,
        "g string, v double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    percents = [0, 10, 50, 61, 99, 100]
    result_df = (
        compute_cumulative_counts(df, "v", by=["g"])
        .groupBy("g")
        .agg(F.array(*(percentile("v", p) for p in percents)))
    )
    for name, values in result_df.collect():
        assert values == pytest.approx(np.percentile(groups[name], percents))


def test_q_values_match_benjamini_hochberg(any_size):
    rng = random.Random(4)
    p_values = [0.0, 0.0, 0.03, 0.03, 0.03, 1.0] + [
        rng.random() ** 3 for _ in range(60)
    ]
    result = collect_records(
        with_q_values(
            create_df(
                any_size, "p_value double", [(p,) for p in [*p_values, *[None] * 30]]
            )
        )
    )
    scaled_p_values = {
        p: p * len(p_values) / sum(other_p <= p for other_p in p_values)
        for p in p_values
    }
    assert len(result) == len(p_values) + 30
    for row in result:
        p = row["p_value"]
        expected = (
            None
            if p is None
            else pytest.approx(
                min(q for other_p, q in scaled_p_values.items() if other_p >= p)
            )
        )
        assert row["q_value"] == expected
