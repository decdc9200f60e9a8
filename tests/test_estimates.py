"""Test sketch-based and resampling estimates against exact results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.analysis import monitoring, robust
from promolift.operators import resampling
from tests.frames import (
    at,
    collect_multiset,
    create_df,
    collect_by_key,
    collect_records,
    table,
)

ORDER_COLUMNS = "customer_id order_created_at order_total_amount"
BEFORE = at("2018-11-15")
DURING = at("2018-12-15")


def get_arm(customer_id):
    return "target" if int(customer_id) % 2 else "control"


def assignments(spark, num_customers):
    return table(
        spark,
        "ab_assignments",
        "customer_id is_target",
        [(str(n), get_arm(n)) for n in range(num_customers)] * 2,
    )


@pytest.fixture(scope="module")
def busy_orders():
    rng = random.Random(1)
    return [
        (
            str(rng.choice([0, rng.randrange(9_000), rng.randrange(9_000)])),
            at("2018-09-25") + timedelta(days=rng.uniform(0, 165)),
            rng.choice([None, 40.0, *[round(rng.lognormvariate(3.7, 0.6), 2)] * 5]),
            rng.choice(["SP", "SP", "sp", None]),
        )
        for _ in range(60_000)
    ]


def test_rolling_buyers_are_within_tolerance_and_order_counts_are_exact(
    spark, busy_orders
):
    counts_by_window = defaultdict(Counter)
    for customer_id, created_at, _, state in busy_orders:
        for day in (created_at.date() + timedelta(days=offset) for offset in range(30)):
            if int(customer_id) < 8_000 and date(2018, 10, 30) <= day <= date(
                2019, 2, 28
            ):
                counts_by_window[day, get_arm(customer_id), False, state][
                    customer_id
                ] += 1
                counts_by_window[day, get_arm(customer_id), True, None][
                    customer_id
                ] += 1

    orders_df = table(
        spark, "food_orders", f"{ORDER_COLUMNS} delivery_address_state", busy_orders
    )
    estimates_df = monitoring.estimate_rolling_buyers(
        orders_df, assignments(spark, 8_000)
    )
    actual = collect_by_key(estimates_df, "as_of", "is_target", "all_states", "state")
    assert actual.keys() == counts_by_window.keys()
    for key, order_counts in counts_by_window.items():
        assert (actual[key]["order_count"], actual[key]["buyers"]) == (
            order_counts.total(),
            pytest.approx(len(order_counts), rel=0.04),
        )


def test_ticket_quantiles_are_within_rank_error_tolerance(spark, busy_orders):
    amounts_by_group = defaultdict(list)
    for customer_id, _, amount, state in busy_orders:
        if int(customer_id) < 8_000 and amount is not None:
            amounts_by_group[get_arm(customer_id), state].append(amount)

    orders_df = table(
        spark, "food_orders", f"{ORDER_COLUMNS} delivery_address_state", busy_orders
    )
    actual = collect_records(
        monitoring.estimate_ticket_quantiles(orders_df, assignments(spark, 8_000))
    )
    assert len(actual) == 5 * len(amounts_by_group)
    for row in actual:
        amounts = np.array(amounts_by_group[row["is_target"], row["state"]])
        assert row["priced_orders"] == len(amounts) and row["ticket"] in amounts
        assert (
            np.mean(amounts < row["ticket"]) - 0.002
            <= row["pct"] / 100
            <= np.mean(amounts <= row["ticket"]) + 0.002
        )


def test_blockwise_resampling_matches_whole_group_distribution(huge, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 2)
    # Use powers of ten so that each digit of a sum shows how often the corresponding row was sampled.
    values_df = create_df(
        huge, "g string, k int, v double", [(None, k, 10.0**k) for k in range(5)]
    )
    resamples = collect_records(
        resampling.bootstrap_means(values_df, ["v"], "k", "g", 3_000, 0).filter(
            "draw > 0"
        )
    )
    sample_counts = np.array(
        [[int(digit) for digit in f"{round(row['v'] * 5):05}"] for row in resamples]
    )
    assert set(sample_counts.sum(axis=1)) == {5}
    assert sample_counts.mean(axis=0) == pytest.approx(np.ones(5), abs=0.06)
    assert np.cov(sample_counts.T) == pytest.approx(np.eye(5) - 0.2, abs=0.08)

    subsets = collect_records(
        resampling.permutation_means(
            values_df, "v", F.col("k") < 2, "k", "g", 3_000, 0
        ).filter("draw > 0")
    )
    pair_counts = Counter(round(row["chosen_mean"] * 2) for row in subsets)
    assert pair_counts == pytest.approx(
        {10**a + 10**b: 300 for a, b in combinations(range(5), 2)}, abs=60
    )


def test_split_without_replacement_matches_hypergeometric_moments_above_a_billion_rows():
    sample_sizes = np.full(2_000, 3 * 10**9)
    left_counts = resampling._split_without_replacement(
        np.random.default_rng(0), sample_sizes, 4 * 10**9, 2 * 10**9
    )
    assert (left_counts.mean(), left_counts.std()) == (
        pytest.approx(2e9, rel=1e-6),
        pytest.approx((1e9 / 3) ** 0.5, rel=0.1),
    )


def test_bootstrap_interval_matches_numpy_reference_and_is_reproducible(
    spark, monkeypatch
):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 256)
    rng = np.random.default_rng(2)
    spend = np.round(rng.lognormal(4, 1, 1_200)) * (rng.random(1_200) < 0.6)
    orders_df = table(
        spark,
        "food_orders",
        ORDER_COLUMNS,
        [(str(n), DURING, amount) for n, amount in enumerate(spend) if amount],
    )
    intervals_df = robust.compute_bootstrap_intervals(
        orders_df, assignments(spark, 1_200)
    )
    actual = collect_by_key(intervals_df, "metric")
    repartitioned_result = collect_by_key(
        robust.compute_bootstrap_intervals(
            orders_df.repartition(3), assignments(spark, 1_200)
        ),
        "metric",
    )
    for metric, values in (("spend", spend), ("order_count", spend > 0)):
        target_means, control_means = (
            rng.choice(values[start::2], (10_000, 600)).mean(axis=1) for start in (1, 0)
        )
        expected_ci = np.percentile(target_means / control_means - 1, [2.5, 97.5])
        assert actual[metric]["relative_lift"] == pytest.approx(
            values[1::2].mean() / values[::2].mean() - 1
        )
        assert [actual[metric]["ci_low"], actual[metric]["ci_high"]] == pytest.approx(
            expected_ci, abs=0.1 * np.ptp(expected_ci)
        )
        assert list(repartitioned_result[metric].values())[1:] == pytest.approx(
            list(actual[metric].values())[1:], rel=1e-12
        )


def test_bootstrap_interval_is_null_when_control_has_no_orders(spark):
    orders_df = table(spark, "food_orders", ORDER_COLUMNS, [("1", DURING, 5.0)])
    intervals_df = robust.compute_bootstrap_intervals(orders_df, assignments(spark, 4))
    assert set(collect_multiset(intervals_df)) == {
        ("order_count", None, None, None),
        ("spend", None, None, None),
    }


def test_permutation_test_matches_exhaustive_enumeration(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 4)
    tickets = np.array(
        [20.1, 35.3, 20.1, 50.7, 31.9, 20.1, 12.3, 44.1, 38.3, 29.9, 25.7]
    )
    rows = [(str(n), DURING, ticket) for n, ticket in enumerate(tickets)] + [
        ("11", DURING, None)
    ]
    rows += [
        (str(n), created_at, amount)
        for n in range(12, 19)
        for created_at, amount in ((BEFORE, 10.0), (DURING, 0.1))
    ]
    rows += [("19", BEFORE, 70.0), ("19", DURING, 80.0)]
    orders_df = table(spark, "food_orders", ORDER_COLUMNS, rows)
    actual = collect_by_key(
        robust.run_permutation_test(orders_df, assignments(spark, 20)), "tier"
    )

    observed_diff = tickets[1::2].mean() - tickets[::2].mean()
    permuted_diffs = [
        tickets[list(target_indices)].mean() - np.delete(tickets, target_indices).mean()
        for target_indices in combinations(range(11), 5)
    ]
    exact_p_value = np.mean(np.abs(permuted_diffs) >= abs(observed_diff) - 1e-9)
    assert list(actual[None].values()) == [
        None,
        5,
        6,
        pytest.approx(observed_diff),
        pytest.approx(exact_p_value, abs=0.025),
    ]
    assert actual["Bronze"]["p_value"] == 1
    assert list(actual["Ouro"].values()) == ["Ouro", 1, 0, None, None]
