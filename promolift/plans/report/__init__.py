"""The campaign report and the jobs that compute its headline ticket, conversion and financial metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import finance, headline
from promolift.analysis.report import write_report
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full evaluation, write the report and return its headline row."""
    report_table = Outputs(spark, output_dir).table("campaign_report")
    return write_report(*Inputs(spark, data_dir).star, report_table, campaign)


def enrich_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalized order table, with each order joined to its arm, merchant and account."""
    return Outputs(spark, output_dir).write(
        "wide_orders", headline.enrich_orders(*Inputs(spark, data_dir).star)
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total spend and average ticket per buyer and arm."""
    data = Inputs(spark, data_dir)
    return headline.customer_metrics(data.orders, data.assignments)


def ticket_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for a difference in customers' average ticket between arms."""
    return headline.run_ticket_test(customer_metrics(spark, data_dir))


def conversion_by_arm(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each arm's conversion rate, over all time and during the campaign."""
    data = Inputs(spark, data_dir)
    return headline.compute_conversion_by_arm(
        data.orders, data.assignments, headline.get_conversion_periods(campaign)
    )


def conversion_z_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run a z-test for a difference in conversion rate between arms."""
    conversion = conversion_by_arm(spark, data_dir, campaign)
    return headline.run_conversion_test(
        conversion, headline.get_conversion_periods(campaign)
    )


def campaign_viability(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate whether the campaign breaks even at the assumed coupon value and margin."""
    data = Inputs(spark, data_dir)
    return finance.estimate_viability(data.orders, data.assignments, campaign)


def viability_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate viability per merchant state across a range of coupon values and margins."""
    data = Inputs(spark, data_dir)
    return finance.compute_viability_sensitivity(
        data.orders, data.assignments, data.merchants
    )


def incremental_roi_by_tier(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each tier's ROI from its measured incremental spend and the discounts actually granted."""
    data = Inputs(spark, data_dir)
    return finance.compute_incremental_roi_by_tier(
        data.orders, data.assignments, data.redemptions, campaign
    )


def rollout_forecast(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Forecast the net gain from rolling out the coupon to all customers in each segment."""
    data = Inputs(spark, data_dir)
    return finance.forecast_rollout(
        data.orders, data.assignments, data.consumers, data.redemptions, campaign
    )


def campaign_payback(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute weekly incremental margin and discounts per assigned customer, to find the payback period."""
    data = Inputs(spark, data_dir)
    return finance.compute_weekly_payback(
        data.orders, data.assignments, data.redemptions, campaign
    )
