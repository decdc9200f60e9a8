"""Test iterative and multi-pass operators against direct reference solutions on small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.analysis import effects
from promolift.operators import fixed_effects, raking, resampling
from promolift.operators.coarsening import coarse_groups
from promolift.operators.components import connected_components
from promolift.operators.fixed_effects import absorbed_slope
from promolift.operators.itemsets import frequent_itemsets
from promolift.operators.regression import fit_logistic, fit_ols
from tests.frames import (
    at,
    collect_multiset,
    create_df,
    collect_by_key,
    noting_broadcasts,
    collect_single_row,
    collect_records,
    table,
)

ORDER_COLUMNS = "customer_id merchant_id order_created_at order_total_amount"
MONTHS = [
    at(f"{month}-15")
    for month in ("2018-10", "2018-11", "2018-12", "2019-01", "2019-02")
]
ARMS = {f"c{n}": "target" if n % 2 else "control" for n in range(40)}


def assignments(spark):
    edge_cases = [
        ("c1", "target"),
        ("both", "target"),
        ("both", "control"),
        (None, "target"),
        ("upper", "TARGET"),
    ]
    return table(
        spark, "ab_assignments", "customer_id is_target", [*ARMS.items(), *edge_cases]
    )


def generate_orders(seed, merchants=4):
    """Generate orders with nulls, duplicates, refunds, non-members and one customer who places a third of them."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice([*list(ARMS)[:34], *["c1"] * 18, "both", "upper", None]),
            rng.choice([*(f"m{n}" for n in range(merchants)), None]),
            rng.choice([*MONTHS * 3, None]),
            rng.choice([*[round(rng.uniform(5, 120), 2)] * 12, 0.0, -10.0, None]),
        )
        for _ in range(400)
    ]
    return rows + rows[:20]


def test_connected_components_of_chain_star_and_cycle_graphs(any_size):
    nodes = random.Random(1).sample([f"n{n:03}" for n in range(100)], 100)
    chain = nodes[:30]
    star = nodes[30:95]
    cycle = nodes[95:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star if leaf != max(star)),
        *pairwise(cycle + cycle[:2]),
    ]
    edges_df = create_df(
        any_size, "high string, low string", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_multiset(connected_components(edges_df)) == Counter(expected)


def test_frequent_itemsets_match_brute_force(any_size):
    rng = random.Random(2)
    baskets = [
        rng.choices([*"abcdefgh", None], k=rng.randint(0, 6)) for _ in range(150)
    ]
    baskets += [list("abcdefghijklmn")] * 6 + [None, [None], ["rare", "a"]]
    clean_baskets = [
        sorted(set(basket) - {None}) for basket in baskets if basket and any(basket)
    ]
    counts = Counter(
        subset
        for basket in clean_baskets
        for size in (1, 2, 3)
        for subset in combinations(basket, size)
    )

    baskets_df = create_df(
        any_size, "items array<string>", [(basket,) for basket in baskets]
    )
    result = {
        tuple(row["itemset"]): row
        for row in collect_records(frequent_itemsets(baskets_df, "items", 3, 2, 0.04))
    }
    assert {subset: row["baskets"] for subset, row in result.items()} == {
        subset: n
        for subset, n in counts.items()
        if len(subset) > 1 and n >= 0.04 * len(clean_baskets)
    }
    for subset, row in result.items():
        expected_support = math.prod(
            counts[(item,)] / len(clean_baskets) for item in subset
        )
        assert row["lift"] == pytest.approx(
            counts[subset] / len(clean_baskets) / expected_support
        )


def test_frequent_itemsets_handle_basket_with_300_frequent_items(spark):
    items = [f"d{n:03}" for n in range(300)]
    baskets = [items, *(items[start : start + 4] for start in range(0, 300, 4))]
    result_df = frequent_itemsets(
        create_df(spark, "items array<string>", zip(baskets)), "items", 4, 2, 0
    )
    expected = [
        list(subset)
        for basket in baskets[1:]
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    ]
    assert sorted(row["itemset"] for row in collect_records(result_df)) == sorted(
        expected
    )


def test_sampling_without_replacement_is_hypergeometric_for_small_and_large_populations():
    rng, num_draws = np.random.default_rng(1), 100_000
    small_draws = resampling._split_without_replacement(
        rng, np.full(num_draws, 5), 4, 7
    )
    expected_pmf = [
        math.comb(4, n) * math.comb(7, 5 - n) / math.comb(11, 5) for n in range(5)
    ]
    assert np.bincount(small_draws) / num_draws == pytest.approx(
        expected_pmf, abs=0.006
    )
    large_draws = resampling._split_without_replacement(
        rng, np.full(num_draws, 10**10), 10**10, 3 * 10**10
    )
    assert (large_draws.mean(), large_draws.var()) == (
        pytest.approx(2.5e9, abs=500),
        pytest.approx(1e10 * 9 / 64, rel=0.02),
    )


@pytest.mark.parametrize(
    ("length", "max_groups", "most_steps"),
    [(24, 0, 30), (150, 75, 30), (1_200, 2_048, 3)],
)
def test_fixed_effects_converge_on_chain_graph_and_clean_up_scratch_tables(
    spark, length, max_groups, most_steps
):
    rng = random.Random(8)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = [
        (n, n + step % 2, rng.random(), rng.random() + n, 1)
        for n in range(length)
        for step in range(3)
    ]
    customers, merchants, x, y, _ = map(list, zip(*rows))
    design_matrix = np.column_stack(
        [x, np.eye(length)[customers], np.eye(length + 1)[merchants]]
    )
    dirs_before = set(checkpoint_dir.glob("*/scratch-*"))
    observations_df = create_df(
        spark, "customer int, merchant int, a double, b double, w int", rows
    )
    original_store = fixed_effects._stored_with_dot_products
    with mock.patch.object(
        fixed_effects, "_stored_with_dot_products", wraps=original_store
    ) as store_spy:
        slope = absorbed_slope(
            observations_df,
            "b",
            "a",
            "w",
            ["customer", "merchant"],
            max_groups=max_groups,
        )
    assert slope == pytest.approx(np.linalg.lstsq(design_matrix, y)[0][0], rel=1e-7)
    assert store_spy.call_count <= most_steps
    assert set(checkpoint_dir.glob("*/scratch-*")) == dirs_before


def test_coarse_groups_are_connected_and_split_at_low_weight_edges(huge):
    chain_edges = [(n, n + 1, 0.01 if n == 39 else 1.0) for n in range(79)]
    star_edges = [(100, leaf, 1.0) for leaf in range(101, 160)]
    result = collect_multiset(
        coarse_groups(
            create_df(
                huge, "node int, other int, weight double", chain_edges + star_edges
            ),
            30,
        ),
        "node",
        "group",
    )
    groups = [
        sorted(node for node, group in result if group == group_id)
        for group_id in {group for _, group in result}
    ]
    assert 2 <= len(groups) <= 30
    assert sorted(node for node, _ in result.elements() if node < 100) == list(
        range(80)
    )
    for nodes in (nodes for nodes in groups if nodes[0] < 100):
        assert nodes == list(range(nodes[0], nodes[-1] + 1))
        assert not {39, 40} <= set(nodes)


def test_fixed_effects_are_invariant_to_factor_merging(spark):
    rng = random.Random(9)
    rows = [
        (*map(rng.randrange, (30, 7, 4)), rng.random(), rng.random(), rng.randint(1, 9))
        for _ in range(200)
    ]
    rows += [(30, 7, 0, 0.2, 0.9, 3), (30, 7, 1, 0.6, 0.1, 1)]
    customers, merchants, months, x, y, weights = map(list, zip(*rows))
    design_matrix = np.column_stack(
        [x, np.eye(31)[customers], np.eye(8)[merchants], np.eye(4)[months]]
    )
    sqrt_weights = np.sqrt(weights)
    observations_df = create_df(
        spark, "customer int, merchant int, month int, a double, b double, w int", rows
    )
    slope = absorbed_slope(
        observations_df, "b", "a", "w", ["customer", "merchant", "month"], max_groups=7
    )
    assert slope == pytest.approx(
        np.linalg.lstsq(design_matrix * sqrt_weights[:, None], y * sqrt_weights)[0][0],
        rel=1e-7,
    )


def test_fixed_effects_do_not_broadcast_per_level_tables(spark):
    rng = random.Random(10)
    rows = [
        (rng.randrange(12), rng.randrange(5), rng.random(), rng.random(), 1)
        for _ in range(60)
    ]
    customers, merchants, x, y, _ = map(list, zip(*rows))
    design_matrix = np.column_stack([x, np.eye(12)[customers], np.eye(5)[merchants]])
    observations_df = create_df(
        spark, "customer int, merchant int, a double, b double, w int", rows
    )
    with noting_broadcasts() as broadcast_columns:
        slope = absorbed_slope(
            observations_df, "b", "a", "w", ["customer", "merchant"], max_groups=3
        )
    assert slope == pytest.approx(np.linalg.lstsq(design_matrix, y)[0][0], rel=1e-7)
    assert "shift_x" in broadcast_columns
    assert not broadcast_columns & {"level", "source", "node", "host"}


def test_adjusted_lift_matches_dense_least_squares(spark):
    orders = generate_orders(3)

    def get_amounts(customer, months):
        return [
            amount or 0.0
            for customer_id, _, created_at, amount in orders
            if customer_id == customer and created_at in months
        ]

    def build_design_row(customer):
        pre_period_amounts = get_amounts(customer, MONTHS[:2])
        return [
            1,
            ARMS[customer] == "target",
            sum(pre_period_amounts),
            len(pre_period_amounts),
            bool(get_amounts(customer, MONTHS[1:2])),
        ]

    y = np.array([sum(get_amounts(customer, MONTHS[2:4])) for customer in ARMS])
    x = np.array([build_design_row(customer) for customer in ARMS])
    x_pinv = np.linalg.pinv(x)
    std_errors = np.sqrt(x_pinv**2 @ (y - x @ x_pinv @ y) ** 2 * len(y) / (len(y) - 5))

    orders_df = table(spark, "food_orders", ORDER_COLUMNS, orders)
    fit = collect_records(
        effects.estimate_regression_adjusted_lift(orders_df, assignments(spark))
    )
    assert [row["term"] for row in fit] == [
        "intercept",
        "target",
        "earlier_spend",
        "earlier_orders",
        "recent",
    ]
    assert [row["coefficient"] for row in fit] == pytest.approx(x_pinv @ y, rel=1e-8)
    assert [row["std_error"] for row in fit] == pytest.approx(std_errors, rel=1e-8)
    assert [row["z_stat"] for row in fit] == pytest.approx(
        x_pinv @ y / std_errors, rel=1e-8
    )


@pytest.mark.parametrize(
    ("size", "second"), [(9, "id * 0.1 + 7"), (9, "4.7"), (3, "id * id")]
)
def test_ols_returns_nulls_for_collinear_terms_or_too_few_rows(spark, size, second):
    fit_df = fit_ols(
        spark.range(size), F.sin("id"), {"first": F.col("id"), "second": F.expr(second)}
    )
    assert set(collect_multiset(fit_df)) == {
        (term, None, None, None) for term in ("intercept", "first", "second")
    }


def test_perfect_fit_has_zero_std_error_and_null_z_stat(spark):
    fit = collect_by_key(
        fit_ols(spark.range(9), F.col("id") * 0.3 + 1.1, {"slope": F.col("id")}), "term"
    )
    assert list(fit["slope"].values()) == ["slope", pytest.approx(0.3), 0, None]


def test_logistic_fit_recovers_rates_and_handles_degenerate_labels(spark):
    df = spark.range(4_000)
    features = {"odd": F.col("id") % 2, "constant": F.lit(1), "missing": F.lit(None)}

    def fit_and_predict(label_sql):
        model = fit_logistic(df, F.expr(label_sql), features)
        return [
            row["p"]
            for row in collect_records(
                spark.range(2).select(model.probability(features).alias("p"))
            )
        ]

    assert fit_and_predict("id div 2 % 10 < if(id % 2 = 1, 7, 2)") == pytest.approx(
        [0.2, 0.7], abs=0.005
    )
    assert fit_and_predict("id % 2 = 1") == pytest.approx([0, 1], abs=0.01)
    assert fit_and_predict("false") == pytest.approx([0, 0], abs=0.001)


def test_fixed_effects_match_dummy_variable_regression(huge):
    orders = generate_orders(4, merchants=24)
    valid_orders = [
        row for row in orders if row[0] in ARMS and None not in row and row[3] > 0
    ]
    treated = [
        ARMS[customer] == "target" and month in MONTHS[2:4]
        for customer, _, month, _ in valid_orders
    ]
    levels = {(factor, row[factor]) for row in valid_orders for factor in range(3)}
    design_matrix = np.array(
        [
            treated,
            *(
                [row[factor] == level for row in valid_orders]
                for factor, level in levels
            ),
        ],
        dtype=float,
    ).T
    slope = np.linalg.lstsq(design_matrix, np.log([row[3] for row in valid_orders]))[0][
        0
    ]

    result = collect_single_row(
        effects.estimate_fixed_effects_lift(
            table(huge, "food_orders", ORDER_COLUMNS, orders), assignments(huge)
        )
    )
    expected_counts = [
        len(valid_orders),
        len({row[0] for row in valid_orders}),
        len({row[1] for row in valid_orders}),
    ]
    assert list(result.values()) == [*expected_counts, pytest.approx(slope, rel=1e-8)]


def test_fixed_effects_lift_is_null_when_treatment_is_collinear_with_month(spark):
    orders_df = table(
        spark, "food_orders", ORDER_COLUMNS, generate_orders(5, merchants=2)
    )
    targets_df = assignments(spark).filter("is_target = 'target'")
    assert (
        collect_single_row(effects.estimate_fixed_effects_lift(orders_df, targets_df))[
            "effect"
        ]
        is None
    )


def test_fixed_effects_lift_is_zero_when_all_amounts_are_equal(spark):
    orders_df = table(
        spark,
        "food_orders",
        ORDER_COLUMNS,
        [(*row[:3], 49.9) for row in generate_orders(6)],
    )
    assert collect_single_row(
        effects.estimate_fixed_effects_lift(orders_df, assignments(spark))
    )["effect"] == pytest.approx(0, abs=1e-12)


@pytest.mark.parametrize(
    ("cell_limit", "sweeps"), [(raking.MAX_CELLS_IN_TASK, 20), (0, 20)]
)
def test_raking_weights_match_row_by_row_raking(spark, monkeypatch, cell_limit, sweeps):
    monkeypatch.setattr(raking, "MAX_CELLS_IN_TASK", cell_limit)
    rng, orders = random.Random(7), generate_orders(7)
    choices = [
        [at("2016-12-31T23:00"), at("2017-01-01"), None],
        ["01", "1", "", None],
        [True, False, None],
    ]
    attributes = {f"c{n}": tuple(map(rng.choice, choices)) for n in range(3, 60)} | {
        "loner": (None, "99", True)
    }
    weights = {
        customer: 1.0
        for customer, _, created_at, _ in orders
        if customer in ARMS and customer in attributes and created_at in MONTHS[2:4]
    }
    for dim in [0, 1, 2] * sweeps:
        target_margins = Counter(values[dim] for values in attributes.values())
        current_margins = Counter()
        for customer, weight in weights.items():
            current_margins[ARMS[customer], attributes[customer][dim]] += weight
        for customer in weights:
            weights[customer] *= (
                target_margins[attributes[customer][dim]]
                / current_margins[ARMS[customer], attributes[customer][dim]]
            )

    accounts = [(customer, *values) for customer, values in attributes.items()]
    consumers_df = table(
        spark,
        "consumers",
        "customer_id created_at customer_phone_area active",
        accounts,
    )
    orders_df = table(spark, "food_orders", ORDER_COLUMNS, orders)
    result = collect_by_key(
        effects.compute_raking_weights(
            orders_df, assignments(spark), consumers_df, sweeps=sweeps
        ),
        "customer_id",
    )
    assert {
        customer: row["weight"] for customer, row in result.items()
    } == pytest.approx(weights, rel=1e-10)
