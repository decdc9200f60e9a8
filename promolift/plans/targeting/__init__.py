"""Jobs that train models for customer targeting and coupon allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.models import allocation, clusters, matching, rules, scores
from promolift.operators.shaping import sum_or_zero
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs
from promolift.sources.storage import materialize


def customer_clusters(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Cluster customers into five segments based on pre-campaign behaviour."""
    return clusters.cluster_customers(Inputs(spark, data_dir).orders, campaign)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Score each buyer's churn risk, for targeting retention coupons."""
    return scores.score_churn_risk(Inputs(spark, data_dir).orders, campaign)


def redemption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each coupon's redemption propensity as of its send time, for cost planning."""
    data = Inputs(spark, data_dir)
    return scores.score_redemption_propensity(
        data.sends, data.redemptions, data.offers, data.orders
    )


def uplift_scores(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Score the coupon's uplift in purchase probability for each assigned customer."""
    data = Inputs(spark, data_dir)
    return scores.uplift(data.orders, data.assignments, campaign)


def matched_redeemer_effect(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each redeemer to a similar control customer, and write the spend difference and covariate balance."""
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    pairs = matching.match_redeemers(
        data.orders, data.assignments, data.redemptions, campaign
    )
    matches = outputs.write("redeemer_matches", pairs)
    outputs.write("match_summary", matching.match_summary(matches))
    return matches.selectExpr(
        "customer_id",
        "spend",
        "match.customer_id AS match_id",
        "match.spend AS match_spend",
    )


def responsive_segment_discovery(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Learn interpretable rules that identify the most responsive segments, and evaluate them on a holdout set."""
    data = Inputs(spark, data_dir)
    return rules.find_responsive_segments(
        data.orders, data.assignments, data.consumers, campaign
    )


def budgeted_offer_allocation(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Allocate at most one offer per account to maximize expected profit within a budget.

    ``budget`` is in reais and defaults to half the total cost of the logged redemptions. The underlying
    estimates are written to ``offer_economics``, and the allocation policy's profit on a holdout set to
    ``allocation_check``.
    """
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    if budget is None:
        discounts = data.redemptions.select(
            "redemption_id", "discount_amount"
        ).distinct()
        budget = max(
            0, round(discounts.agg(sum_or_zero("discount_amount")).first()[0] / 2)
        )
    trial_results = materialize(
        allocation.compute_trial_results(
            data.orders,
            data.assignments,
            data.sends,
            data.redemptions,
            data.offers,
            campaign,
        )
    )
    account_queue = allocation.build_account_queue(
        data.consumers, data.orders, campaign
    )
    economics = outputs.write(
        "offer_economics", allocation.offer_economics(trial_results)
    )
    outputs.write(
        "allocation_check",
        allocation.held_out_profit(account_queue, trial_results, budget),
    )
    return outputs.write(
        "offer_allocation", allocation.allocate_offers(account_queue, economics, budget)
    )
