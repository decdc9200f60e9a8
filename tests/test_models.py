"""Evaluate models on held-out customers and check for leakage of future data."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolift import Campaign
from promolift.functions.hashing import is_held_out
from promolift.models import allocation, clusters, matching, rules, scores
from promolift.models.allocation import NO_OFFER, OfferOption
from promolift.plans import targeting
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs
from tests.frames import (
    at,
    collect_multiset,
    create_df,
    collect_by_key,
    collect_single_row,
    collect_records,
    table,
)

ORDER_COLUMNS = "customer_id order_created_at order_total_amount"
OCTOBER = at("2018-10-15")
NOVEMBER = at("2018-11-15")
DECEMBER = at("2018-12-15")


@pytest.fixture(scope="module")
def large(spark, data_root):
    return Inputs(spark, data_root / "sf0.1")


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Inputs(spark, data_root / "sf0.001")


def roc_auc(labels, predictions):
    positives = labels.sum()
    return (predictions.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_churn_risk_beats_recency_baseline_and_is_calibrated(large):
    prior_orders = large.orders.where(F.col("order_created_at") < at("2019-02-01"))
    recency_df = prior_orders.groupBy("customer_id").agg(
        (-F.unix_micros(F.max("order_created_at"))).alias("idle")
    )
    held_out = (
        scores.score_churn_risk(large.orders)
        .where("held_out")
        .join(recency_df, "customer_id")
        .toPandas()
    )
    assert roc_auc(held_out.churned, held_out.risk) > max(
        0.70, roc_auc(held_out.churned, held_out.idle)
    )
    assert held_out.risk.mean() == pytest.approx(held_out.churned.mean(), abs=0.05)


def test_redemption_propensity_meets_auc_threshold_and_is_calibrated(large):
    scored_df = scores.score_redemption_propensity(
        large.sends, large.redemptions, large.offers, large.orders
    )
    held_out = scored_df.where("held_out").toPandas()
    assert held_out.propensity.between(0, 1).all()
    assert roc_auc(held_out.redeemed, held_out.propensity) > 0.62
    assert held_out.propensity.mean() == pytest.approx(
        held_out.redeemed.mean(), abs=0.03
    )


def test_higher_predicted_uplift_has_higher_observed_lift(large):
    held_out = (
        scores.uplift(large.orders, large.assignments)
        .where("held_out")
        .orderBy("uplift", "customer_id")
        .toPandas()
    )

    def compute_lift(customers):
        rates = customers.groupby("is_target").converted.mean()
        return rates["target"] - rates["control"]

    assert compute_lift(held_out[len(held_out) // 2 :]) > compute_lift(
        held_out[: len(held_out) // 2]
    )
    assert held_out.uplift.mean() == pytest.approx(compute_lift(held_out), abs=0.06)


def test_scores_do_not_leak_held_out_outcomes(small):
    def drop_held_out_orders(period):
        return small.orders.where(
            ~(is_held_out() & period.holds()).eqNullSafe(True)
        ).repartition(3)

    campaign = Campaign()
    risks = [
        scores.score_churn_risk(orders)
        for orders in (small.orders, drop_held_out_orders(campaign.after))
    ]
    assert collect_multiset(risks[0], "customer_id", "risk") == collect_multiset(
        risks[1], "customer_id", "risk"
    )
    uplifts = [
        scores.uplift(orders, small.assignments)
        for orders in (small.orders, drop_held_out_orders(campaign.during))
    ]
    assert collect_multiset(uplifts[0], "customer_id", "uplift") == collect_multiset(
        uplifts[1], "customer_id", "uplift"
    )


def test_propensity_ignores_orders_at_or_after_send_time(small):
    orders_at_last_send = small.sends.groupBy("customer_id").agg(
        F.max("sent_at").alias("order_created_at")
    )
    augmented_orders = small.orders.unionByName(
        orders_at_last_send, allowMissingColumns=True
    )
    baseline_scores, augmented_scores = (
        scores.score_redemption_propensity(
            small.sends, small.redemptions, small.offers, orders
        )
        for orders in (small.orders, augmented_orders)
    )
    assert collect_multiset(baseline_scores) == collect_multiset(augmented_scores)


def test_clusters_are_compact_and_independent_of_partitioning(large):
    clustered = clusters.cluster_customers(large.orders).toPandas()
    points = np.column_stack(
        [
            np.log(clustered.order_count),
            np.log(clustered.avg_ticket),
            clustered.recency_days,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clustered.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(points)), clustered.cluster_id].sum()
        <= 0.42 * (points**2).sum()
    )
    assert np.mean(distances.argmin(axis=1) == clustered.cluster_id) >= 0.95
    reclustered_df = clusters.cluster_customers(large.orders.repartition(5))
    assert set(collect_multiset(reclustered_df, "customer_id", "cluster_id")) == set(
        zip(clustered.customer_id, clustered.cluster_id)
    )


def test_identical_customers_share_a_cluster(spark):
    rows = [(name, OCTOBER, 20.0) for name in "abc"] + [
        ("d", OCTOBER, 0.0),
        (None, OCTOBER, 5.0),
        ("e", None, 5.0),
    ]
    clustered_df = clusters.cluster_customers(
        table(spark, "food_orders", ORDER_COLUMNS, rows)
    )
    assert set(collect_multiset(clustered_df, "customer_id", "cluster_id")) == {
        ("a", 0),
        ("b", 0),
        ("c", 0),
    }


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        ("a", OCTOBER, 20.0),
        ("b", OCTOBER, 20.0),
        ("c", NOVEMBER, 90.0),
        ("c", NOVEMBER, 70.0),
    ]
    clustered_df = clusters.cluster_customers(
        table(spark, "food_orders", ORDER_COLUMNS, rows)
    )
    assert set(collect_multiset(clustered_df, "customer_id", "cluster_id")) == {
        ("a", 0),
        ("b", 0),
        ("c", 1),
    }


def test_matching_balances_covariates(spark, large, tmp_path):
    matches = targeting.matched_redeemer_effect(
        spark, large.location, output_dir=tmp_path
    )
    summary = collect_by_key(
        Outputs(spark, tmp_path).table("match_summary").read(), "measure"
    )
    assert all(
        abs(summary[feature]["std_difference"]) < 0.06
        for feature in matching.MATCHING_FEATURES
    )
    assert len(collect_multiset(matches, "match_id")) > matches.count() / 2


def test_redeemer_is_matched_to_nearest_control(any_size):
    history = {
        "user": [50.0],
        "big user": [90.0] * 5,
        "idle": [50.0],
        "near": [52.0],
        "far": [9.0],
        "big": [80.0] * 4,
    }
    rows = [
        (name, NOVEMBER, amount)
        for name, amounts in history.items()
        for amount in amounts
    ]
    rows.append(("near", DECEMBER, 7.0))
    arms = [
        (name, "target" if name in ("user", "big user", "idle") else "control")
        for name in history
    ]
    orders = table(any_size, "food_orders", ORDER_COLUMNS, rows)
    assignments = table(any_size, "ab_assignments", "customer_id is_target", arms)
    redeemers = [("user",), ("user",), ("big user",), ("far",), (None,)]
    redemptions = table(any_size, "coupon_redemptions", "customer_id", redeemers)
    matches = matching.match_redeemers(orders, assignments, redemptions)
    pairs = matches.selectExpr(
        "customer_id", "match.customer_id AS match_id", "match.spend"
    )
    assert collect_multiset(pairs) == {
        ("user", "near", 7.0): 1,
        ("big user", "big", 0.0): 1,
    }


def test_rules_recover_synthetic_responsive_segment(spark):
    rng, orders, arms = random.Random(1), [], []
    for n in range(4_000):
        state = rng.choice(["AA", "BB", "bb ", "CC", None])
        treated = n % 2 == 1
        arms.append((str(n), "target" if treated else "control"))
        orders += [(str(n), OCTOBER, 30.0, state)] * rng.randint(1, 3)
        if rng.random() < (0.8 if treated and state in ("BB", "bb ") else 0.3):
            orders.append((str(n), DECEMBER, 30.0, "ZZ"))
    segments_df = rules.find_responsive_segments(
        table(spark, "food_orders", f"{ORDER_COLUMNS} delivery_address_state", orders),
        table(spark, "ab_assignments", "customer_id is_target", arms),
        table(spark, "consumers"),
        min_z=4,
    )
    best, rest = collect_records(segments_df.orderBy("place"))
    assert (best["rule"], rest["rule"]) == ("state is BB", "state is not BB")
    assert (best["lift"], rest["lift"]) == pytest.approx((0.5, 0), abs=0.12)
    assert best["members"] + rest["members"] == len(arms) and best["p_value"] < 1e-6


def test_allocation_covers_every_account_within_budget(spark, large, tmp_path):
    plan = targeting.budgeted_offer_allocation(
        spark, large.location, output_dir=str(tmp_path), budget=9_000
    ).toPandas()
    assert plan.customer_id.is_unique and len(plan) == large.consumers.count()
    assert 9_000 - 30 < plan.expected_cost.sum() <= 9_000
    assert (plan.expected_profit > 0).equals(plan.offer_id.notna())
    evaluation = collect_single_row(
        Outputs(spark, str(tmp_path)).table("allocation_check").read()
    )
    assert (
        0 < evaluation["measured"] <= evaluation["recipients"]
        and evaluation["expected_cost"] <= 9_000
        and evaluation["std_error"] > 0
    )


def test_allocation_is_fit_on_training_set_and_evaluated_on_held_out_set(spark):
    ids_df = create_df(spark, "customer_id string", [(f"c{n}",) for n in range(60)])
    training, held_out = (
        sorted(
            customer
            for (customer,) in collect_multiset(ids_df.where(is_held_out() == flag))
        )[:4]
        for flag in (False, True)
    )
    # Each split has two recipients, then two controls. The coupon is profitable in training but not when held out.
    customer_spend = [
        *zip(training, (100.0, 100.0, 20.0, 20.0)),
        *zip(held_out, (20.0, 40.0, 20.0, 30.0)),
    ]
    arms = [
        (customer, "target" if n % 4 < 2 else "control")
        for n, (customer, _) in enumerate(customer_spend)
    ]
    sends = [
        (n, customer, 1) for n, (customer, arm) in enumerate(arms) if arm == "target"
    ]
    trials = allocation.compute_trial_results(
        table(
            spark,
            "food_orders",
            ORDER_COLUMNS,
            [(customer, DECEMBER, amount) for customer, amount in customer_spend],
        ),
        table(spark, "ab_assignments", "customer_id is_target", arms),
        table(spark, "coupon_sends", "coupon_id customer_id offer_id", sends),
        table(
            spark,
            "coupon_redemptions",
            "coupon_id redemption_id discount_amount",
            [(n, n, 4.0) for n, *_ in sends],
        ),
        table(spark, "coupon_offers", "offer_id", [(1,)]),
    )
    queue = allocation.build_account_queue(ids_df, table(spark, "food_orders"))
    assert collect_single_row(
        allocation.held_out_profit(queue, trials, budget=41)
    ) == pytest.approx(
        {
            "recipients": 10,
            "measured": 10,
            "expected_cost": 10 * 4,
            "expected_profit": 10 * (0.2 * 80 - 4),
            "held_out_cost": 10 * 4,
            "held_out_profit": 10 * (0.2 * 5 - 4),
            "std_error": 10 * 0.2 * (200 / 2 + 50 / 2) ** 0.5,
        }
    )
    training_only = collect_single_row(
        allocation.held_out_profit(queue, trials.where("part = 'training'"), budget=41)
    )
    assert [
        training_only[name]
        for name in ("recipients", "measured", "held_out_profit", "std_error")
    ] == [10, 0, 0, None]


def test_high_baseline_spend_does_not_inflate_offer_profit(spark):
    baseline_spend = {"office": 9_000.0, "a": 80.0, "b": 90.0, "c": 100.0}
    orders = [
        (customer, created_at, amount)
        for customer, amount in baseline_spend.items()
        for created_at in (NOVEMBER, DECEMBER)
    ]
    trials = allocation.compute_trial_results(
        table(spark, "food_orders", ORDER_COLUMNS, orders),
        table(
            spark,
            "ab_assignments",
            "customer_id is_target",
            zip(baseline_spend, ["target"] * 2 + ["control"] * 2),
        ),
        table(
            spark,
            "coupon_sends",
            "coupon_id customer_id offer_id",
            [(1, "office", 1), (2, "a", 1)],
        ),
        table(spark, "coupon_redemptions"),
        table(spark, "coupon_offers", "offer_id", [(1,)]),
    )
    assert collect_single_row(allocation.offer_economics(trials))[
        "expected_profit"
    ] == pytest.approx(0, abs=1e-6)


@settings(deadline=None, database=None, derandomize=True)
@given(
    menus=st.lists(
        st.lists(st.tuples(st.integers(0, 6), st.integers(-3, 9)), max_size=3),
        min_size=2,
        max_size=2,
    ),
    budget=st.integers(0, 30),
)
def test_allocation_maximizes_profit_for_amount_spent(menus, budget):
    options = {
        (str(n), None): [OfferOption(k, *terms) for k, terms in enumerate(offers)]
        for n, offers in enumerate(menus)
    }
    selected = {segment: [NO_OFFER] * 3 for segment in options}
    for segment, option, customer_count in allocation.plan_upgrades(
        options, dict.fromkeys(options, 3), budget
    ):
        selected[segment][:customer_count] = [option] * customer_count

    def sum_cost_and_profit(groups):
        return tuple(
            sum(getattr(option, name) for group in groups for option in group)
            for name in ("cost", "profit")
        )

    total_cost, total_profit = sum_cost_and_profit(selected.values())
    candidates = map(
        sum_cost_and_profit,
        product(
            *(
                combinations_with_replacement([NO_OFFER, *offers], 3)
                for offers in options.values()
            )
        ),
    )
    feasible = [(cost, profit) for cost, profit in candidates if cost <= budget]
    assert total_cost <= budget
    assert total_profit == max(
        profit for cost, profit in feasible if cost <= total_cost
    )
    assert total_profit >= max(profit for _, profit in feasible) - 9
