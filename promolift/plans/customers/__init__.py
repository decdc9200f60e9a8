"""Jobs that build customer-level tables for downstream teams to join to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import customers
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs


def segment_recency(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Label each account as active or inactive based on its pre-campaign order recency."""
    data = Inputs(spark, data_dir)
    return customers.recency(data.consumers, data.orders, campaign)


def segment_historical_tier(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Assign each account a tier based on its pre-campaign average order value."""
    data = Inputs(spark, data_dir)
    return customers.compute_historical_tier(data.consumers, data.orders, campaign)


def customer_segment_history(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each buyer's activity and tier history as validity periods (SCD Type 2) for point-in-time lookups."""
    history_df = customers.segment_history(Inputs(spark, data_dir).orders, campaign)
    return Outputs(spark, output_dir).write("segment_history", history_df)


def segment_behaviour(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each buyer's order frequency, days since the last order and preferred channel."""
    return customers.summarize_buyer_behaviour(Inputs(spark, data_dir).orders, campaign)


def rfm_scores(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Inputs(spark, data_dir).orders, campaign)


def next_campaign_audience(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the next campaign's mailing list of customers with low order values, ranking inactive customers first."""
    data = Inputs(spark, data_dir)
    audience_df = customers.select_next_audience(data.consumers, data.orders, campaign)
    return Outputs(spark, output_dir).write("mailing_list", audience_df)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a tax ID or phone number, and flag groups that span both arms."""
    data = Inputs(spark, data_dir)
    return customers.flag_linked_accounts(data.consumers, data.orders, data.assignments)
