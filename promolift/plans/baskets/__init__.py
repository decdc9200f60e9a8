"""Basket analysis jobs on the line items nested in orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import baskets
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order item, with quantity, unit price and line total."""
    return baskets.order_items(Inputs(spark, data_dir).orders)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals against their line items, by restaurant."""
    return baskets.reconcile_order_totals(Inputs(spark, data_dir).orders)


def dish_mix_by_arm(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare the dish mix between arms to identify dishes that gain buyers from the coupon."""
    data = Inputs(spark, data_dir)
    return baskets.compare_dish_mix(data.orders, data.assignments, campaign)


def frequent_dish_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dishes that are frequently ordered together, as candidates for bundle coupons."""
    return baskets.find_frequent_itemsets(Inputs(spark, data_dir).orders)
