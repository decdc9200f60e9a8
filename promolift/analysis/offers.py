"""Compare coupon variants and estimate a coupon's effect on the customers who redeem it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.coupons import collect_offers
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import Period
from promolift.functions.labels import is_in_arms, when_arm
from promolift.operators.inference import (
    SIZE_COLUMNS,
    arm_moments,
    arm_paired_moments,
    compare_ratios,
    residual_variance,
    welch_test,
)
from promolift.operators.joins import lookup
from promolift.operators.shaping import named


def get_received_offers(sends: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Return one row per customer and offer sent, with the total ``discount`` redeemed, or null if none."""
    coupons = sends.select("coupon_id", "customer_id", "offer_id").dropna().distinct()
    return (
        coupons.join(
            profiles.sum_discounts_by(redemptions, "coupon_id"), "coupon_id", "left"
        )
        .groupBy("customer_id", "offer_id")
        .agg(F.sum("discount").alias("discount"))
    )


def build_offer_trials(
    members: DataFrame, received_offers: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build a two-arm trial for each offer: the target members who were sent it versus all control members.

    Returns one row per member and trial, identified by ``offer_id``. Aggregate the result by offer
    immediately to avoid shuffling the replicated control rows.
    """
    known_offer_ids = F.lit([offer.offer_id for offer in collect_offers(offers)]).cast(
        "array<long>"
    )
    trial_offer_ids = F.when(is_in_arms(CONTROL), known_offer_ids).otherwise(
        F.array_intersect(F.array("offer_id"), known_offer_ids)
    )
    join_condition = (F.col("customer_id") == F.col("recipient")) & is_in_arms(TARGET)
    joined = members.join(
        received_offers.withColumnRenamed("customer_id", "recipient"),
        join_condition,
        "left",
    )
    return joined.withColumn("offer_id", F.explode(trial_offer_ids)).drop("recipient")


def compare_variants(
    orders: DataFrame,
    assignments: DataFrame,
    sends: DataFrame,
    redemptions: DataFrame,
    offers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute each offer's incremental spend over control, ``incentive`` cost and ``net_gain``, per recipient.

    ``marginal_gain`` is the change in net gain from the next smaller offer of the same kind.
    """
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    incentive = F.avg(when_arm(TARGET, F.coalesce("discount", F.lit(0.0))))
    offer_stats = (
        build_offer_trials(outcomes, get_received_offers(sends, redemptions), offers)
        .groupBy("offer_id")
        .agg(*arm_moments("campaign_spend"), incentive.alias("incentive"))
    )
    incremental_spend = F.col("target_mean") - F.col("control_mean")
    net_gain = incremental_spend * campaign.margin - F.col("incentive")
    kind_window = Window.partitionBy("kind").orderBy("amount", "offer_id")
    metric_cols = {
        "customers": F.coalesce("target_n", F.lit(0)),
        "incremental_revenue": incremental_spend,
        "incentive": F.col("incentive"),
        "net_gain": net_gain,
        "marginal_gain": net_gain - F.lag(net_gain).over(kind_window),
    }
    offer_metrics = offers.join(offer_stats, "offer_id", "left").withColumns(
        metric_cols
    )
    return welch_test(offer_metrics).select(
        "offer_id", "kind", "amount", *metric_cols, "t_stat", "p_value"
    )


def estimate_cannibalization(
    orders: DataFrame,
    assignments: DataFrame,
    sends: DataFrame,
    redemptions: DataFrame,
    offers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Estimate how much each offer cannibalizes full-price or post-campaign orders, in orders per member.

    A ``cannibalization_rate`` of 1 means that all discounted orders replaced full-price ones, and 0 that all
    were incremental. A negative ``after_effect`` means that recipients ordered less than control after the
    campaign ended.
    """
    discounted_order_ids = (
        redemptions.select("order_id")
        .dropna()
        .distinct()
        .withColumn("discounted", F.lit(True))
    )
    flagged_orders = lookup(
        orders.filter(Period(campaign.start, campaign.as_of).holds()),
        discounted_order_ids,
        "order_id",
    )
    order_counts = profiles.with_order_totals(
        profiles.members(assignments),
        flagged_orders,
        F.count_if(F.col("discounted") & campaign.during.holds()).alias("discounted"),
        campaign=campaign.during,
        later=campaign.after,
    ).fillna(0, "discounted")

    avg_discounted = F.avg(when_arm(TARGET, "discounted"))
    avg_full_price = F.avg(
        when_arm(TARGET, F.col("campaign_orders") - F.col("discounted"))
    )
    avg_control = F.avg(when_arm(CONTROL, "campaign_orders"))
    offer_stats = (
        build_offer_trials(
            order_counts,
            sends.select("customer_id", "offer_id").dropna().distinct(),
            offers,
        )
        .groupBy("offer_id")
        .agg(
            F.count_if(is_in_arms(TARGET)).alias("customers"),
            *named(
                discounted_orders=avg_discounted,
                full_price_orders=avg_full_price,
                control_orders=avg_control,
            ),
            F.try_divide(avg_control - avg_full_price, avg_discounted).alias(
                "cannibalization_rate"
            ),
            (
                F.avg(when_arm(TARGET, "later_orders"))
                - F.avg(when_arm(CONTROL, "later_orders"))
            ).alias("after_effect"),
        )
    )
    return (
        offers.select("offer_id")
        .join(offer_stats, "offer_id", "left")
        .fillna(0, "customers")
    )


def measure_minimum_order_bunching(
    orders: DataFrame,
    assignments: DataFrame,
    sends: DataFrame,
    offers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    bandwidth: float = 10.0,
) -> DataFrame:
    """Test whether recipients' order values bunch above the minimum, for each offer with a minimum order amount.

    Among campaign orders within ``bandwidth`` reais of the minimum, ``<arm>_share`` is the share that meet it,
    for recipients and for control. Bunching among recipients indicates that the minimum raises order value.
    """
    offers_with_minimum = offers.filter("min_order_amount > 0").select(
        "offer_id", "min_order_amount"
    )
    offer_rows = collect_offers(offers_with_minimum)
    offer_arrays = (
        F.lit([offer[name] for offer in offer_rows]).cast(f"array<{dtype}>")
        for name, dtype in offers_with_minimum.dtypes
    )
    excess = F.col(AMOUNT_COL) - F.col("minimum")
    near_minimum_counts = (
        orders.filter(campaign.during.holds())
        .select(
            "customer_id",
            AMOUNT_COL,
            F.inline(F.arrays_zip(*offer_arrays)).alias("offer_id", "minimum"),
        )
        .filter((excess >= -bandwidth) & (excess < bandwidth))
        .groupBy("customer_id", "offer_id")
        .agg(*named(near=F.count("*"), reaching=F.count_if(excess >= 0)))
    )
    received_offers = (
        sends.select("customer_id", "offer_id")
        .distinct()
        .withColumn("received", F.lit(True))
    )
    trial_counts = (
        near_minimum_counts.join(received_offers, ["customer_id", "offer_id"], "left")
        .join(profiles.members(assignments), "customer_id")
        .filter(is_in_arms(CONTROL) | F.col("received"))
    )
    test_results = offers_with_minimum.join(
        compare_ratios(trial_counts, "reaching", "near", ["offer_id"]),
        "offer_id",
        "left",
    )
    share_exprs = (f"{arm}_ratio AS {arm}_share" for arm in ARMS)
    return test_results.fillna(0, SIZE_COLUMNS).selectExpr(
        *offers_with_minimum.columns, *SIZE_COLUMNS, *share_exprs, "z_stat", "p_value"
    )


def user_effect(
    orders: DataFrame,
    assignments: DataFrame,
    redemptions: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Return one row with the mean spend of coupon users and non-users, and the coupon's effect on its users.

    Users self-select, so the difference between ``user_mean`` and ``non_user_mean`` is not causal.
    ``user_effect`` is the causal estimate: the intent-to-treat effect divided by the difference in usage rate
    between the arms (the Wald estimator), with a delta-method ``std_error``.
    """
    coupon_users = (
        redemptions.filter(campaign.during.holds("used_at"))
        .select("customer_id")
        .distinct()
    )
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    flagged_outcomes = outcomes.join(
        coupon_users.withColumn("used", F.lit(1.0)), "customer_id", "left"
    ).fillna(0.0, "used")
    user_spend, non_user_spend = (
        F.when(F.col("used") == flag, when_arm(TARGET, "campaign_spend"))
        for flag in (1.0, 0.0)
    )
    usage_aggs = {
        "users": F.count(user_spend),
        "non_users": F.count(non_user_spend),
        "user_mean": F.avg(user_spend),
        "non_user_mean": F.avg(non_user_spend),
    }
    target_sampling_var, control_sampling_var = (
        F.try_divide(residual_variance(arm, "user_effect"), f"{arm}_n") for arm in ARMS
    )
    return (
        flagged_outcomes.agg(
            *named(**usage_aggs), *arm_paired_moments("campaign_spend", "used")
        )
        .selectExpr(
            "*",
            "target_x_mean - control_x_mean AS usage_gap",
            "target_mean - control_mean AS assigned_effect",
        )
        .selectExpr("*", "try_divide(assigned_effect, usage_gap) AS user_effect")
        .withColumn(
            "std_error",
            F.try_divide(
                F.sqrt(target_sampling_var + control_sampling_var), F.abs("usage_gap")
            ),
        )
        .select(
            *usage_aggs,
            "control_mean",
            "usage_gap",
            "assigned_effect",
            "user_effect",
            "std_error",
        )
    )
