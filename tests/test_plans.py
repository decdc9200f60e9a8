"""Test the query plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from promolift.plans import (
    baskets,
    coupons,
    effects,
    exploration,
    monitoring,
    report,
    segments,
)
from tests.frames import get_physical_plan


def find_order_scans(plan):
    return [
        block
        for block in plan.split("\n\n")
        if re.search(r"Location: .*food_orders", block)
    ]


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", scan)[1]))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (report.ticket_welch_test, "customer_id order_total_amount"),
        (report.conversion_z_test, "customer_id order_created_at"),
        (report.campaign_viability, "customer_id order_total_amount"),
        (report.rollout_forecast, "customer_id order_created_at order_total_amount"),
        (segments.rank_segments_cross, "customer_id merchant_id order_total_amount"),
        (
            segments.labelled_orders,
            "order_id customer_id merchant_id order_total_amount",
        ),
        (coupons.response_time, "order_id customer_id order_created_at"),
        (coupons.compare_variants, "customer_id order_created_at order_total_amount"),
        (effects.cuped_spend_lift, "customer_id order_created_at order_total_amount"),
        (monitoring.retention_by_arm, "customer_id order_created_at"),
        (
            baskets.order_items,
            "order_id customer_id merchant_id items name quantity unit_price",
        ),
        (
            baskets.order_total_reconciliation,
            "merchant_id order_total_amount items quantity unit_price",
        ),
        (baskets.dish_mix_by_arm, "customer_id order_created_at items name quantity"),
    ],
)
def test_orders_are_scanned_once_with_column_pruning_and_no_python_udfs(
    spark, data_root, job, columns
):
    plan = get_physical_plan(job(spark, data_root / "sf0.001"))
    (scan,) = find_order_scans(plan)
    assert get_scanned_columns(scan) == set(columns.split())
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        effects.member_scorecard,
        monitoring.cumulative_daily_lift,
        monitoring.local_hour_lift,
    ],
)
def test_campaign_date_filter_is_pushed_down_to_pruned_scan_at_any_size(
    any_size, data_root, job
):
    (scan,) = find_order_scans(get_physical_plan(job(any_size, data_root / "sf0.001")))
    assert (
        "GreaterThanOrEqual(order_created_at" in scan
        and "LessThan(order_created_at" in scan
    )
    assert len(get_scanned_columns(scan)) == 3


def test_customer_tables_join_without_extra_shuffle(huge, data_root):
    plan = get_physical_plan(effects.cuped_spend_lift(huge, data_root / "sf0.001"))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 2
    assert "Broadcast" not in plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_campaign_report_scans_orders_once(spark, data_root, written_plans):
    report.campaign_report(spark, data_root / "sf0.001")
    (scan,) = find_order_scans("\n\n".join(written_plans))
    assert get_scanned_columns(scan) == {
        "order_id",
        "customer_id",
        "merchant_id",
        "order_total_amount",
    }


@pytest.mark.parametrize(
    "job", [segments.export_arm_samples, exploration.order_activity]
)
def test_labelling_does_not_persist_pii(huge, data_root, written_plans, job):
    job(huge, data_root / "sf0.001")
    assert written_plans and not re.search(
        "customer_name|customer_phone|language", "".join(written_plans)
    )


@pytest.mark.parametrize(
    "job",
    [exploration.order_counts, exploration.control_ticket, exploration.channel_tickets],
)
def test_orders_are_aggregated_before_joining_assignments(huge, data_root, job):
    plan_lines = (
        job(huge, data_root / "sf0.001")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
    )
    (join_index,) = [index for index, line in enumerate(plan_lines) if "Join" in line]
    assert "Aggregate [customer_id" in plan_lines[join_index + 1]


def test_coupon_validity_counts_are_broadcast(spark, data_root):
    assert "SortMergeJoin" not in get_physical_plan(
        coupons.coupon_validity_curve(spark, data_root / "sf0.01")
    )
