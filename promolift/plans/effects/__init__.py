"""Jobs that estimate the coupon's treatment effect across all members, using parametric and nonparametric methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import effects, robust
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs


def member_scorecard(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test the key metrics across all members, including non-buyers."""
    data = Inputs(spark, data_dir)
    return effects.build_scorecard(data.orders, data.assignments, campaign)


def cuped_spend_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate spend lift with CUPED, using pre-campaign spend to reduce variance."""
    data = Inputs(spark, data_dir)
    return effects.estimate_cuped_lift(data.orders, data.assignments, campaign)


def difference_in_differences(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the difference-in-differences in monthly spend against the pre-campaign month, with a placebo month."""
    data = Inputs(spark, data_dir)
    return effects.estimate_diff_in_diff(data.orders, data.assignments, campaign)


def clustered_ticket_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test average order value with standard errors clustered by customer."""
    data = Inputs(spark, data_dir)
    return effects.run_clustered_ticket_test(data.orders, data.assignments, campaign)


def regression_adjusted_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Regress campaign spend on the arm and pre-campaign covariates, with robust standard errors."""
    data = Inputs(spark, data_dir)
    return effects.estimate_regression_adjusted_lift(
        data.orders, data.assignments, campaign
    )


def fixed_effects_ticket_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the lift in order value with customer, restaurant and month fixed effects."""
    data = Inputs(spark, data_dir)
    return effects.estimate_fixed_effects_lift(data.orders, data.assignments, campaign)


def raked_buyer_weights(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute raking weights that align each arm's buyers with the overall customer base."""
    data = Inputs(spark, data_dir)
    return effects.compute_raking_weights(
        data.orders, data.assignments, data.consumers, campaign
    )


def spend_rank_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare the arms' spend distributions with a rank test."""
    data = Inputs(spark, data_dir)
    return robust.run_rank_test(data.orders, data.assignments, campaign)


def winsorized_spend_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test spend per member, winsorized at the 99th percentile."""
    data = Inputs(spark, data_dir)
    return robust.run_winsorized_test(data.orders, data.assignments, campaign)


def spend_quantile_effects(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare the arms' exact spend percentiles."""
    data = Inputs(spark, data_dir)
    return robust.estimate_quantile_effects(data.orders, data.assignments, campaign)


def bootstrap_lift_interval(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the relative lift in orders and in spend."""
    data = Inputs(spark, data_dir)
    return robust.compute_bootstrap_intervals(data.orders, data.assignments, campaign)


def permutation_ticket_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run a permutation test on the difference in order value between arms for each tier."""
    data = Inputs(spark, data_dir)
    return robust.run_permutation_test(data.orders, data.assignments, campaign)
