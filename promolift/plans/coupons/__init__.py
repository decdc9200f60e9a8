"""Jobs that analyze the coupon logs for usage, response, misuse and offer performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import coupons, offers
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs


def redemption_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each coupon's redemption status and return the engagement rate by offer and channel."""
    data = Inputs(spark, data_dir)
    usage_df = coupons.compute_coupon_usage(data.sends, data.redemptions, data.offers)
    return coupons.compute_coupon_funnel(
        Outputs(spark, output_dir).write("coupon_usage", usage_df)
    )


def coupon_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the redemption rate declines as customers receive more coupons."""
    data = Inputs(spark, data_dir)
    return coupons.compute_coupon_fatigue(
        coupons.compute_coupon_usage(data.sends, data.redemptions, data.offers)
    )


def response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each coupon send to the recipient's next order, within a two-week window."""
    data = Inputs(spark, data_dir)
    return coupons.responses(data.sends, data.orders).drop("offer_id", "channel")


def coupon_validity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative responses by days since send, to help choose the coupon validity period."""
    data = Inputs(spark, data_dir)
    return coupons.compute_validity_curve(data.sends, data.orders)


def coupon_barriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why coupons were not redeemed: minimum order not met, expiry or no purchase."""
    data = Inputs(spark, data_dir)
    return coupons.classify_redemption_outcomes(
        data.sends, data.redemptions, data.offers, data.orders
    )


def order_coupon_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the customer's latest valid coupon and flag whether it was redeemed on that order."""
    data = Inputs(spark, data_dir)
    return coupons.attribute_orders(
        data.orders, data.sends, data.redemptions, data.offers
    )


def redemption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each redemption to its coupon and order, and flag violations of the offer's terms."""
    data = Inputs(spark, data_dir)
    return coupons.audit_redemptions(
        data.redemptions, data.sends, data.offers, data.orders
    )


def top_coupon_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants in each state by coupon spend."""
    data = Inputs(spark, data_dir)
    return coupons.rank_merchants_by_coupon_spend(
        data.redemptions, data.orders, data.merchants
    )


def compare_variants(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare offers by incremental revenue net of incentive cost, with the marginal gain of each higher coupon value."""
    data = Inputs(spark, data_dir)
    return offers.compare_variants(
        data.orders,
        data.assignments,
        data.sends,
        data.redemptions,
        data.offers,
        campaign,
    )


def cannibalization_by_offer(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate how much each offer cannibalizes full-price orders or pulls future orders forward."""
    data = Inputs(spark, data_dir)
    return offers.estimate_cannibalization(
        data.orders,
        data.assignments,
        data.sends,
        data.redemptions,
        data.offers,
        campaign,
    )


def minimum_order_bunching(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Measure whether recipients increase their basket value to reach an offer's minimum order threshold."""
    data = Inputs(spark, data_dir)
    return offers.measure_minimum_order_bunching(
        data.orders, data.assignments, data.sends, data.offers, campaign
    )


def coupon_user_effect(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compare coupon users with non-users, and use the random assignment to estimate the treatment effect on users."""
    data = Inputs(spark, data_dir)
    return offers.user_effect(data.orders, data.assignments, data.redemptions, campaign)
