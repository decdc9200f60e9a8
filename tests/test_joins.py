"""Test that skew handling redistributes hot keys without changing join results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolift.operators import joins
from promolift.operators.joins import HotKeys, fan_out, lookup
from promolift.operators.merging import first_per_key, latest_per_key, upsert
from tests.frames import collect_multiset, create_df, get_physical_plan

# A third of the rows are duplicates of one row, and another third have a null join key.
FACTS = [row for n in range(100) for row in (("hot", 0), (None, n), (f"k{n % 40}", n))]
DIMENSION = [
    ("hot", "a"),
    ("hot", "b"),
    (None, "never"),
    *((f"k{n}", str(n)) for n in range(0, 60, 2)),
]


def count_partitions_matching(joined_df, condition):
    return len(
        collect_multiset(
            joined_df.withColumn("task", F.spark_partition_id()).filter(condition),
            "task",
        )
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_size, how):
    fact_df = create_df(any_size, "k string, n int", FACTS)
    dim_df = create_df(any_size, "k string, v string", DIMENSION)
    assert collect_multiset(lookup(fact_df, dim_df, "k", how=how)) == collect_multiset(
        fact_df.join(dim_df, "k", how)
    )


def test_lookup_spreads_duplicates_and_null_keys_across_partitions(huge):
    fact_df = create_df(huge, "k string, n int", FACTS).repartition(5)
    dim_df = create_df(huge, "k string, v string", DIMENSION)
    assert sorted(HotKeys(fact_df, "k").parts.values()) == [5, 5]
    joined_df = lookup(fact_df, dim_df, "k")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert count_partitions_matching(joined_df, "k = 'hot'") > 1
    assert count_partitions_matching(joined_df, "k IS NULL") > 1


def test_lookup_broadcasts_small_dimension(spark):
    joined_df = lookup(
        create_df(spark, "k string, n int", FACTS),
        create_df(spark, "k string, v string", DIMENSION),
        "k",
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_lookup_with_prefer_shuffle_broadcasts_only_tiny_dimension(spark, monkeypatch):
    fact_df = create_df(spark, "k string, n int", FACTS)
    dim_df = create_df(spark, "k string, v string", DIMENSION)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(fact_df, dim_df, "k", how="inner", prefer_shuffle=True)
    )
    monkeypatch.setattr(joins, "TRIVIAL_BYTES", 0)
    joined_df = lookup(fact_df, dim_df, "k", how="inner", prefer_shuffle=True)
    assert Counter(map(tuple, joined_df.collect())) == collect_multiset(
        fact_df.join(dim_df, "k")
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_lookup_rejects_full_join_and_mismatched_key_types(huge):
    fact_df = create_df(huge, "k int", [(1,)] * 50)
    with pytest.raises(ValueError):
        lookup(fact_df, fact_df, "k", how="full")
    with pytest.raises(TypeError):
        lookup(fact_df, create_df(huge, "k long", [(1,)]), "k")


def test_fan_out_spreads_right_side_hot_key_across_partitions(huge):
    left_df = create_df(huge, "k string, v string", DIMENSION)
    right_df = create_df(huge, "k string, n int", FACTS).repartition(5)
    joined_df = fan_out(left_df, right_df, "k")
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "k", "left")
    )
    assert count_partitions_matching(joined_df, "k = 'hot'") > 1


def test_first_and_latest_per_key_deduplicate_rows(spark):
    versions = [("x", None, 1), ("x", 2, None), ("x", 2, 5), ("x", 3, 0), ("y", 1, 1)]
    df = create_df(spark, "k string, a int, b int", versions)
    assert set(collect_multiset(first_per_key(df, "k", F.col("a"), F.col("b")))) == {
        ("x", 2, 5, 4),
        ("y", 1, 1, 1),
    }
    assert set(collect_multiset(latest_per_key(df, "k", "a", "b"))) == {
        ("x", 3, 0),
        ("y", 1, 1),
    }


def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_rows(any_size):
    existing_df = create_df(
        any_size, "k string, n int", [("a", 1)] * 40 + [("b", 2), ("b", 2), (None, 3)]
    )
    merged_df = upsert(
        existing_df,
        create_df(any_size, "k string, n int", [("a", None), ("c", 4)]),
        "k",
    )
    expected = [
        ("a", None, "updated"),
        ("b", 2, "kept"),
        ("b", 2, "kept"),
        (None, 3, "kept"),
        ("c", 4, "inserted"),
    ]
    assert collect_multiset(merged_df) == Counter(expected)
