"""Test basket analysis on edge cases in nested order items."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from promolift.analysis import baskets
from tests.frames import at, collect_multiset, collect_single_row, table


def item(name, quantity=1, unit_price=10.0):
    return {"name": name, "quantity": quantity, "unit_price": unit_price}


def test_flattening_preserves_all_orders_and_items_for_array_and_json_input(spark):
    rows = [
        ("none", None),
        ("empty", []),
        ("mixed", [item("a", 2), None, item("a", 2), item("b", None)]),
    ]
    nested_df = table(spark, "food_orders", "order_id items", rows)
    expected = [
        ("none", None, None, None),
        ("empty", None, None, None),
        ("mixed", 1, None, None),
    ]
    expected += [
        ("mixed", 0, "a", 20.0),
        ("mixed", 2, "a", 20.0),
        ("mixed", 3, "b", None),
    ]
    for orders_df in (nested_df, nested_df.withColumn("items", F.to_json("items"))):
        flattened_df = baskets.order_items(orders_df)
        assert collect_multiset(
            flattened_df, "order_id", "item_index", "item_name", "line_total"
        ) == Counter(expected)


def test_totals_are_reconciled_in_integer_cents(spark):
    verifiable = [
        (0.3, [item("a", 3, 0.1)]),
        (10.01, [item("a")]),
        (-5.0, [item("a"), item("b", 0)]),
    ]
    unverifiable = [
        (None, [item("a")]),
        (0.0, []),
        (1.0, None),
        (10.0, [item("a"), None]),
        (1.0, [item("a", 1, None)]),
    ]
    orders_df = table(
        spark, "food_orders", "order_total_amount items", verifiable + unverifiable
    )
    counts = collect_single_row(baskets.reconcile_order_totals(orders_df))
    assert list(counts.values()) == [None, 8, 5, 1, 1, 1, 1 - 1500, 1500]


def test_dish_names_are_trimmed_and_lowercased_but_keep_accents(spark):
    names = ["Açaí", " AÇAÍ ", "acai", "  ", None]
    order = ("a", at("2018-12-01"), [item(name) for name in names])
    orders_df = table(
        spark, "food_orders", "customer_id order_created_at items", [order] * 5
    )
    assignments_df = table(
        spark, "ab_assignments", "customer_id is_target", [("a", "target")]
    )
    dish_mix_df = baskets.compare_dish_mix(orders_df, assignments_df)
    assert set(
        collect_multiset(dish_mix_df, "dish", "target_units", "target_buyers")
    ) == {("açaí", 10, 1), ("acai", 5, 1)}
    assert list(collect_multiset(baskets.find_frequent_itemsets(orders_df))) == [
        ("acai + açaí", 2, 5, 1.0, 1.0)
    ]
