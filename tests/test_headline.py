"""Test the report metrics on a nine-order dataset that can be verified by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from promolift import Campaign
from promolift.analysis import finance, headline
from promolift.analysis import segments as segment_analysis
from promolift.plans import report, segments
from promolift.sources.outputs import Outputs
from tests.frames import (
    collect_multiset,
    collect_by_key,
    collect_single_row,
    collect_records,
    table,
    write_inputs,
)

ORDER_COLUMNS = "order_id customer_id merchant_id order_total_amount"
ORDERS = [
    ("o1", "a", "m1", 30.0),
    ("o2", "a", "m2", 70.0),
    ("o3", "b", "m1", 40.0),
    ("o4", "c", "m1", 90.0),
    ("o5", "d", "m1", 20.0),
    ("o6", "d", "m1", 40.0),
    ("o7", "e", "m9", 60.0),
    ("o8", "e", "m2", None),
    ("o9", "x", "m1", 69.99),
]
ASSIGNMENTS = [(customer, "target") for customer in "abcf"] + [
    (customer, "control") for customer in "degh"
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("nine_orders"),
        food_orders=(ORDER_COLUMNS, ORDERS),
        ab_assignments=("customer_id is_target", ASSIGNMENTS),
        consumers=(
            "customer_id active",
            [("a", True), ("b", True), ("c", False), ("d", True), ("e", None)],
        ),
        merchants=("id merchant_state", [("m1", "SP"), ("m2", "RJ")]),
    )


def test_enrich_orders_keeps_all_orders_with_unique_column_names(spark, data):
    enriched_df = report.enrich_orders(spark, data)
    assert len(set(enriched_df.columns)) == len(enriched_df.columns) == 39
    rows = collect_by_key(enriched_df, "order_id")
    assert len(rows) == 9
    assert (
        rows["o7"]["merchant_state"],
        rows["o9"]["is_target"],
        rows["o2"]["merchant_state"],
    ) == (None, None, "RJ")


def test_customer_metrics(spark, data):
    assert set(collect_multiset(report.customer_metrics(spark, data))) == {
        ("a", "target", 2, 100.0, 50.0),
        ("b", "target", 1, 40.0, 40.0),
        ("c", "target", 1, 90.0, 90.0),
        ("d", "control", 2, 60.0, 30.0),
        ("e", "control", 2, 60.0, 60.0),
        ("x", None, 1, 69.99, 69.99),
    }


def test_ticket_welch_test(spark, data):
    actual = list(collect_single_row(report.ticket_welch_test(spark, data)).values())
    assert actual == pytest.approx(
        [3, 60, 700, 2, 45, 450, 0.700649, 2.698483, 0.539093], abs=1e-6
    )


def test_conversion_z_test(spark, data):
    results = collect_by_key(report.conversion_z_test(spark, data), "period")
    assert list(results["all"].values())[1:] == pytest.approx(
        [0.75, 0.5, 0.730297, 0.465209], abs=1e-6
    )
    assert list(results["campaign"].values())[1:] == [0, 0, None, None]


def test_viability_uses_configured_coupon_value(spark, data):
    assert set(collect_multiset(report.campaign_viability(spark, data))) == {
        ("order", 4, 40.0, 160.0, 40.0, 32.0, False),
        ("customer", 3, 40.0, 120.0, 30.0, 24.0, False),
    }
    assert set(
        collect_multiset(
            report.campaign_viability(spark, data, Campaign(coupon_value=5)), "viable"
        )
    ) == {(True,)}


@pytest.mark.parametrize(
    ("control_amount", "viable"), [(50.0, False), (50.01, True), (None, None)]
)
def test_breaking_even_is_not_viable(spark, control_amount, viable):
    orders = table(
        spark,
        "food_orders",
        "customer_id order_total_amount",
        [("a", 1.0)] * 7 + [("d", control_amount)],
    )
    assignments = table(spark, "ab_assignments", "customer_id is_target", ASSIGNMENTS)
    assert set(
        collect_multiset(finance.estimate_viability(orders, assignments), "viable")
    ) == {(viable,)}


def test_duplicate_assignment_double_counts_customer_orders(spark):
    assignments = table(
        spark,
        "ab_assignments",
        "customer_id is_target",
        [*ASSIGNMENTS, ("a", "target")],
    )
    metrics = headline.customer_metrics(
        table(spark, "food_orders", ORDER_COLUMNS, ORDERS), assignments
    )
    assert ("a", "target", 4, 200.0, 50.0) in collect_multiset(metrics)


def test_crossed_labels_inflate_segment_sample_size(spark, data):
    assert collect_records(segments.rank_segments(spark, data)) == []
    assert (
        sum(
            row["weight"]
            for row in collect_records(segments.labelled_orders_cross(spark, data))
        )
        == 27
    )
    result = collect_single_row(
        segments.segment_welch_cross(spark, data).dropna(subset="t_stat")
    )
    assert list(result.values())[:-1] == [
        "Ativo",
        "Bronze",
        "SP",
        2,
        4,
        50,
        30,
        pytest.approx(0.960769, abs=1e-6),
    ]


def test_crossed_segments_avoid_row_explosion_and_overflow_for_hot_customer(spark):
    orders = spark.range(3_000_000).selectExpr(
        "'a' AS customer_id", "'m' AS merchant_id", "10D + id % 2 AS order_total_amount"
    )
    dimensions = (
        table(spark, "ab_assignments"),
        table(spark, "consumers"),
        table(spark, "merchants"),
    )
    kpis = collect_single_row(
        segment_analysis.kpis(
            segment_analysis.summarize_by_crossed_segment(orders, *dimensions)
        )
    )
    assert kpis["priced_orders"] == 3_000_000**3
    assert (kpis["avg_ticket"], kpis["orders_per_100_customers"]) == pytest.approx(
        (10.5, 100 * 3e6**3)
    )


def test_arm_samples_are_partitioned_by_arm(spark, data, tmp_path):
    segments.export_arm_samples(spark, data, output_dir=tmp_path)
    folder = Outputs(spark, tmp_path).table("arm_samples").latest().folder
    for arm, customers in (("target", "abc"), ("control", "de")):
        sample = collect_records(spark.read.parquet(f"{folder}/is_target={arm}"))
        assert {row["customer_id"] for row in sample} == set(customers)


def test_failed_report_is_not_published_and_rerun_completes_it(
    spark, data, tmp_path, monkeypatch
):
    report_table = Outputs(spark, tmp_path).table("campaign_report")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(segment_analysis, "kpis", lambda summaries: 1 / 0)
        report.campaign_report(spark, data, output_dir=tmp_path)
    assert report_table.versions() == []

    headline_df = report.campaign_report(spark, data, output_dir=tmp_path).drop(
        "ticket_p_value", "conversion_p_value"
    )
    assert list(collect_single_row(headline_df).values()) == [
        "75.00%",
        "50.00%",
        "R$160.00",
        "R$40.00",
        "R$32.00",
        False,
    ]
    (version,) = report_table.versions()
    assert {path.name for path in Path(version.folder).iterdir() if path.is_dir()} == {
        "input_shapes",
        "customer_metrics",
        "segment_kpis",
        "segment_kpis_target",
        "segment_tests",
        "segment_ranking",
        "headline",
    }
