"""Test jobs on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from promolift.operators.proximity import count_within
from promolift.plans import (
    coupons,
    customers,
    design,
    effects,
    monitoring,
    report,
    segments,
)
from tests.frames import (
    at,
    collect_multiset,
    create_df,
    collect_by_key,
    collect_single_row,
    collect_records,
    write_inputs,
)

ORDERS = "customer_id order_created_at order_total_amount"
ARMS = "customer_id is_target"
BEFORE = at("2018-11-20")
DURING = at("2018-12-02")


def make_assignments(*customer_ids):
    return ARMS, [
        (customer, "target" if customer.startswith("t") else "control")
        for customer in customer_ids
    ]


@pytest.fixture(scope="module")
def small_test(tmp_path_factory):
    """Write inputs for four members who double their pre-period spend, plus 20 in the target arm. One redeems a coupon."""
    pre_period_spend = {"t1": 20, "t2": 10, "c1": 20, "c2": 10}
    orders = [(customer, BEFORE, spend) for customer, spend in pre_period_spend.items()]
    orders += [
        (customer, DURING, 2 * spend + 20 * customer.startswith("t"))
        for customer, spend in pre_period_spend.items()
    ]
    sends = [
        (1, "t1", 1, at("2018-12-01")),
        (2, "t2", 1, at("2018-12-01")),
        (3, "t1", 1, at("2018-12-20")),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        food_orders=(ORDERS, [*orders, ("t1", at("2019-02-02"), 30)]),
        ab_assignments=make_assignments(*pre_period_spend),
        coupon_offers=(
            "offer_id kind amount min_order_amount validity_hours",
            [(1, "fixed", 10, 35, 72)],
        ),
        coupon_sends=("coupon_id customer_id offer_id sent_at", sends),
        coupon_redemptions=(
            "redemption_id coupon_id customer_id used_at discount_amount",
            [(1, 1, "t1", DURING, 10)],
        ),
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            coupons.compare_variants,
            {
                "incremental_revenue": 20,
                "incentive": 5,
                "net_gain": -1,
                "t_stat": 2**0.5,
            },
        ),
        (
            coupons.coupon_user_effect,
            {"usage_gap": 0.5, "user_effect": 40, "std_error": 2 * 200**0.5},
        ),
        (
            coupons.minimum_order_bunching,
            {"target_n": 1, "control_n": 1, "target_share": 1, "z_stat": None},
        ),
        (
            effects.cuped_spend_lift,
            {
                "theta": 2,
                "adjusted_lift": 20,
                "variance_reduction": 0.5,
                "t_stat": None,
            },
        ),
        (
            effects.spend_rank_test,
            {"u_stat": 3.5, "z_stat": 1.5**0.5, "ks_distance": 0.5},
        ),
    ],
)
def test_single_row_analyses_match_expected_values_for_known_lift(
    spark, small_test, job, expected
):
    assert collect_single_row(
        job(spark, small_test).select(*expected)
    ) == pytest.approx(expected)


def test_payback_turns_positive_with_post_campaign_order(spark, small_test):
    weeks = sorted(
        collect_multiset(
            report.campaign_payback(spark, small_test), "week_start", "net_so_far"
        )
    )
    assert [net for _, net in weeks] == pytest.approx([-1] * 9 + [2] * 4)


def test_coupon_fatigue_and_repurchase_survival_with_one_repeat_customer(
    spark, small_test
):
    assert set(collect_multiset(coupons.coupon_fatigue(spark, small_test))) == {
        (0, False, 2, 1, 0.5),
        (1, True, 1, 0, 0),
    }
    assert set(collect_multiset(monitoring.repurchase_survival(spark, small_test))) == {
        ("target", 62, 2, 1, 0, 0.5),
        ("target", 88, 1, 0, 1, 0.5),
        ("control", 88, 2, 0, 2, 1),
    }


@pytest.mark.parametrize("control_amount", [29.9, 49.9])
def test_constant_amounts_have_zero_variance_regardless_of_order_count(
    spark, tmp_path, control_amount
):
    amounts = {
        f"{arm}{n}": amount
        for arm, amount in (("t", 49.9), ("c", control_amount))
        for n in range(1, 10)
    }
    orders = [
        (customer, created_at, amount)
        for customer, amount in amounts.items()
        for created_at in [BEFORE, DURING] * int(customer[1:])
    ]
    data_dir = write_inputs(
        tmp_path,
        food_orders=(ORDERS, orders),
        ab_assignments=make_assignments(*amounts),
    )
    assert (
        collect_single_row(report.ticket_welch_test(spark, data_dir))["t_stat"] is None
    )
    assert (
        collect_single_row(report.campaign_report(spark, data_dir))["ticket_p_value"]
        is None
    )
    for job in (effects.member_scorecard, design.covariate_balance):
        (ticket_row,) = [
            row
            for row in collect_records(job(spark, data_dir))
            if "ticket" in next(iter(row.values()))
        ]
        assert ticket_row["p_value"] is None


def test_heterogeneity_of_two_segments_with_known_lifts(spark, tmp_path):
    spends = {
        "t1": 29,
        "t2": 31,
        "c1": 19,
        "c2": 21,
        "t3": 19,
        "t4": 21,
        "c3": 19,
        "c4": 21,
    }
    orders = [(customer, DURING, spend) for customer, spend in spends.items()] + [
        (customer, BEFORE, 5) for customer in list(spends)[:4]
    ]
    data_dir = write_inputs(
        tmp_path, food_orders=(ORDERS, orders), ab_assignments=make_assignments(*spends)
    )
    row = collect_by_key(segments.lift_heterogeneity(spark, data_dir), "segmentation")[
        "activity"
    ]
    # The segment lifts are 10 and 0. Each has variance 2 and differs from the pooled mean by 5.
    assert (row["common_lift"], row["q_stat"], row["real_share"]) == pytest.approx(
        (5, 25, 0.96)
    )
    assert row["p_value"] == pytest.approx(math.erfc(5 / math.sqrt(2)))


def test_segment_history_changes_day_after_order_and_thirty_days_later(spark, tmp_path):
    orders = [
        ("a", at("2018-10-01T23:59"), None),
        ("a", at("2018-10-31"), 70),
        ("a", at("2018-12-01"), 10),
    ]
    history_df = customers.customer_segment_history(
        spark, write_inputs(tmp_path, food_orders=(ORDERS, orders))
    )
    assert sorted(collect_multiset(history_df.drop("customer_id"))) == [
        (date(2018, 10, 2), date(2018, 11, 1), "Ativo", None),
        (date(2018, 11, 1), date(2018, 12, 1), "Ativo", "Ouro"),
        (date(2018, 12, 1), date(2018, 12, 2), "Inativo", "Ouro"),
        (date(2018, 12, 2), date(2019, 1, 1), "Ativo", "Prata"),
        (date(2019, 1, 1), None, "Inativo", "Prata"),
    ]


def test_household_is_assigned_by_min_customer_id_even_if_unregistered(spark, tmp_path):
    phones = [("b", "1", "2"), ("c", "1", "2"), ("d", "", "")]
    accounts = "customer_id customer_phone_area customer_phone_number", phones
    data_dir = write_inputs(
        tmp_path,
        consumers=accounts,
        food_orders=("customer_id cpf", [("a", "7"), ("c", "7")]),
    )
    result = collect_by_key(
        design.household_arm_assignment(spark, data_dir), "customer_id"
    )
    assert result["b"] | {"customer_id": "c"} == result["c"]
    groups = [
        (result[customer]["group_id"], result[customer]["group_size"])
        for customer in sorted(result)
    ]
    assert groups == [("a", 3), ("a", 3), ("d", 1)]


def test_sites_are_counted_across_antimeridian_and_pole(any_size):
    # 0.01 degrees along a great circle is 1.112 km.
    sites = [
        ("a", 0, -179.99),
        ("a", 0, 179.98),
        ("b", 0, 179.9631),
        ("c", 0, 179.9629),
        ("d", 89.99, 180),
    ]
    points_df = create_df(
        any_size,
        "latitude double, longitude double",
        [(0, 179.99), (0, 179.99), (89.99, 0), (5, 5)],
    )
    counts_df = count_within(
        points_df,
        create_df(any_size, "id string, latitude double, longitude double", sites),
        "id",
        3,
    )
    assert collect_multiset(counts_df) == {
        (0, 179.99, 2): 1,
        (89.99, 0, 1): 1,
        (5, 5, 0): 1,
    }
