"""Jobs that design the next experiment and validate the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import design
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs


def assign_arms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a reproducible random assignment of all accounts to a control arm and three coupon arms."""
    return Outputs(spark, output_dir).write(
        "next_arms", design.assign_arms(Inputs(spark, data_dir).consumers)
    )


def household_arm_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cluster-randomized assignment for the next experiment that keeps linked accounts in the same arm."""
    data = Inputs(spark, data_dir)
    return Outputs(spark, output_dir).write(
        "household_arms", design.assign_arms_by_household(data.consumers, data.orders)
    )


def stratified_assignment(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an even split of all accounts into target and control, stratified by activity and tier."""
    data = Inputs(spark, data_dir)
    assignments_df = design.assign_arms_stratified(
        data.consumers, data.orders, campaign
    )
    return Outputs(spark, output_dir).write("stratified_arms", assignments_df)


def sample_ratio_check(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Check for sample ratio mismatch (SRM), overall and by sign-up year."""
    data = Inputs(spark, data_dir)
    return design.sample_ratio_check(data.assignments, data.consumers, campaign)


def covariate_balance(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Check pre-campaign covariate balance between the arms."""
    data = Inputs(spark, data_dir)
    return design.check_covariate_balance(
        data.orders, data.assignments, data.consumers, campaign
    )


def aa_test_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/A tests of order value on random 50/50 splits of the control arm to check for false positives."""
    data = Inputs(spark, data_dir)
    return design.run_aa_tests(data.orders, data.assignments)


def sample_size_plan(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the sample size per arm and tier that the next experiment needs to detect a given lift in spend."""
    data = Inputs(spark, data_dir)
    return design.estimate_sample_sizes(data.orders, data.assignments, campaign)
