"""Test edge cases in customer segmentation and arm assignment. Tax IDs and phone numbers are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from promolift.analysis import customers, design, profiles
from tests.frames import at, collect_multiset, table


def make_accounts(spark, customer_ids):
    return table(
        spark,
        "consumers",
        "customer_id",
        [(str(customer_id),) for customer_id in customer_ids],
    )


def test_members_only_includes_customers_assigned_to_exactly_one_arm(spark):
    rows = [
        ("a", "target"),
        ("a", "target"),
        ("a", "CONTROL"),
        ("b", "target"),
        ("b", "control"),
        (None, "control"),
    ]
    assert collect_multiset(
        profiles.members(table(spark, "ab_assignments", "customer_id is_target", rows))
    ) == {("a", "target"): 1}


def test_segments_use_pre_campaign_orders_and_exact_mean(spark):
    # Summed as doubles, these three amounts come to slightly less than 120.
    rows = [("cut", at("2018-11-01"), amount) for amount in (39.91, 40.29, 39.8)]
    rows += [
        ("lapsed", at("2018-10-31T23:59:59"), 39.99),
        ("lapsed", at("2018-12-01"), 500.0),
        ("new", None, 99.0),
    ]
    orders_df = table(
        spark, "food_orders", "customer_id order_created_at order_total_amount", rows
    )
    consumers_df = make_accounts(spark, ["cut", "lapsed", "new"])
    tiers = collect_multiset(
        customers.compute_historical_tier(consumers_df, orders_df),
        "customer_id",
        "tier",
    )
    assert set(tiers) == {("cut", "Prata"), ("lapsed", "Bronze"), ("new", None)}
    activity = collect_multiset(
        customers.recency(consumers_df, orders_df), "customer_id", "activity"
    )
    assert set(activity) == {
        ("cut", "Ativo"),
        ("lapsed", "Inativo"),
        ("new", "Inativo"),
    }


def test_account_linking_is_transitive_and_ignores_blank_identifiers(spark):
    phone_rows = [
        ("a", "1", "23"),
        ("b", "1", "23"),
        ("c", "12", "3"),
        ("d", "", "7"),
        ("e", "", "7"),
    ]
    consumers_df = table(
        spark,
        "consumers",
        "customer_id customer_phone_area customer_phone_number",
        phone_rows,
    )
    orders_df = table(
        spark,
        "food_orders",
        "customer_id cpf",
        [("b", "9"), ("z", "9"), (None, "9"), ("c", ""), ("d", "")],
    )
    assignment_rows = [
        ("a", "target"),
        ("z", "control"),
        ("c", "target"),
        ("d", "target"),
        ("d", "control"),
        ("ghost", "control"),
    ]
    groups_df = customers.flag_linked_accounts(
        consumers_df,
        orders_df,
        table(spark, "ab_assignments", "customer_id is_target", assignment_rows),
    )
    unlinked_rows = [("c", "c", 1, False), ("d", "d", 1, True), ("e", "e", 1, False)]
    assert collect_multiset(groups_df) == Counter(
        [*((customer_id, "a", 3, True) for customer_id in "abz"), *unlinked_rows]
    )


def test_arm_assignment_follows_weights_and_is_stable_when_customers_are_added(spark):
    weights = {"holdout": 1, "coupon": 3}
    all_assignments = collect_multiset(
        design.assign_arms(make_accounts(spark, range(4_000)), weights),
        "customer_id",
        "arm",
    )
    assert Counter(arm for _, arm in all_assignments) == pytest.approx(
        {"holdout": 1_000, "coupon": 3_000}, abs=90
    )
    assert (
        collect_multiset(
            design.assign_arms(make_accounts(spark, range(50)), weights),
            "customer_id",
            "arm",
        )
        <= all_assignments
    )
    with pytest.raises(ValueError):
        design.assign_arms(make_accounts(spark, []), {"holdout": 0})
