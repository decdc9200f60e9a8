"""Jobs that track the arms over time: daily results, retention and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import monitoring, retention
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs


def cumulative_daily_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the cumulative spend lift and its significance for each day of the campaign."""
    data = Inputs(spark, data_dir)
    return monitoring.compute_cumulative_lift(data.orders, data.assignments, campaign)


def sequential_conversion_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run a sequential conversion test whose p-value stays valid under daily checks, allowing early stopping."""
    data = Inputs(spark, data_dir)
    return monitoring.run_sequential_test(data.orders, data.assignments, campaign)


def local_hour_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the lift in orders by local weekday and hour."""
    data = Inputs(spark, data_dir)
    return monitoring.local_hour_lift(data.orders, data.assignments, campaign)


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate rolling 30-day active customers per arm and day, by delivery state and overall."""
    data = Inputs(spark, data_dir)
    return monitoring.estimate_rolling_buyers(data.orders, data.assignments, campaign)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles by arm and delivery state, to set tier thresholds and coupon minimums."""
    data = Inputs(spark, data_dir)
    return monitoring.estimate_ticket_quantiles(data.orders, data.assignments)


def retention_by_arm(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute month-over-month buyer retention by arm."""
    data = Inputs(spark, data_dir)
    return retention.compute_monthly_retention(data.orders, data.assignments, campaign)


def reactivation_by_tier(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Measure the coupon's effect on reactivating inactive customers, by tier."""
    data = Inputs(spark, data_dir)
    return retention.compute_reactivation_by_tier(
        data.orders, data.assignments, campaign
    )


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Build each arm's cohort retention table, with cohorts defined by week of first order."""
    data = Inputs(spark, data_dir)
    return retention.build_weekly_cohorts(data.orders, data.assignments, campaign)


def repurchase_survival(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate each arm's survival curve for time to repeat purchase."""
    data = Inputs(spark, data_dir)
    return retention.estimate_repurchase_survival(
        data.orders, data.assignments, campaign
    )


def tier_migration(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute customer transitions between ticket tiers during the campaign, by arm."""
    data = Inputs(spark, data_dir)
    return retention.compute_tier_migration(data.orders, data.assignments, campaign)
