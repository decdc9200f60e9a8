"""Campaign profitability: viability, ROI, rollout forecast and payback.

The viability estimates optimistically assume that every target order used a coupon and that all of its
revenue was incremental. The other analyses use measured lift and redemptions instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import Period, days_after
from promolift.functions.labels import is_in_arms, when_arm
from promolift.operators.inference import SIZE_COLUMNS, arm_moments
from promolift.operators.shaping import (
    explode_literals,
    named,
    pad_groups,
    stack_cases,
    sum_or_zero,
    union_all,
)


def estimate_viability(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate viability in two scenarios, one row each: one coupon per target order, and one per target buyer.

    Each coupon is assumed to generate one order at the control arm's mean order value. The campaign is
    ``viable`` if the margin on that ``revenue`` is strictly greater than the coupon ``cost``.
    """
    return estimate_viability_from_totals(
        _join_buyer_totals_to_arms(orders, assignments), campaign
    )


def estimate_viability_from_totals(
    buyer_totals: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the ``estimate_viability`` result from the output of ``profiles.join_totals_to_assignments``."""
    totals = buyer_totals.agg(
        *_viability_aggregates(), F.count_if(is_in_arms(TARGET)).alias("buyers")
    )
    scenarios = {
        "order": {"coupons": F.col("coupons")},
        "customer": {"coupons": F.col("buyers")},
    }
    revenue = F.col("coupons") * F.col("control_avg_ticket")
    cost = F.col("coupons") * float(campaign.coupon_value)
    profit = revenue * campaign.margin
    return totals.select(
        stack_cases("coupon_per", scenarios), "control_avg_ticket"
    ).withColumns(
        {"revenue": revenue, "cost": cost, "profit": profit, "viable": profit > cost}
    )


def compute_viability_sensitivity(
    orders: DataFrame,
    assignments: DataFrame,
    merchants: DataFrame,
    coupon_values: Sequence[int] = (10, 20, 30),
    margin_percents: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Compute the per-order viability estimate for each merchant state, coupon value and margin.

    ``break_even_value`` is the coupon value at which profit equals cost for that state and margin.
    """
    buyer_totals = _join_buyer_totals_to_arms(
        profiles.with_merchant_location(orders, merchants), assignments, "location"
    )
    break_even = F.col("control_avg_ticket") * F.col("margin_percent") / 100
    cost = F.col("coupons").cast("double") * F.col("coupon_value")
    profit = F.col("coupons") * break_even
    return (
        buyer_totals.groupBy("location")
        .agg(*_viability_aggregates())
        .withColumn("coupon_value", explode_literals(coupon_values))
        .withColumn("margin_percent", explode_literals(margin_percents))
        .select(
            "location",
            "coupon_value",
            "margin_percent",
            "coupons",
            "control_avg_ticket",
        )
        .withColumns(
            {
                "break_even_value": break_even,
                "cost": cost,
                "profit": profit,
                "viable": profit > cost,
            }
        )
    )


def compute_incremental_roi_by_tier(
    orders: DataFrame,
    assignments: DataFrame,
    redemptions: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute ROI per pre-campaign tier from the target arm's incremental margin and discount cost."""
    revenue = F.expr("(target_mean - control_mean) * target_n")
    profit = revenue * campaign.margin
    cost = F.col("cost")
    return (
        profiles.build_member_profiles(orders, assignments, campaign)
        .join(
            profiles.sum_discounts_by(redemptions, "customer_id"), "customer_id", "left"
        )
        .groupBy("tier")
        .agg(
            *arm_moments("campaign_spend"),
            sum_or_zero(when_arm(TARGET, "discount")).alias("cost"),
        )
        .select(
            "tier",
            *SIZE_COLUMNS,
            *named(incremental_revenue=revenue, profit=profit, cost=cost),
            *named(roi=F.try_divide(profit - cost, cost), viable=profit > cost),
        )
    )


def forecast_rollout(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    redemptions: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Forecast the net gain, with its standard error, of rolling out the coupon to every account in each segment.

    A member's net profit is the margin on their spend minus their discounts. The difference between arms is
    scaled to the segment's ``audience``: all its registered accounts, whether or not they are in the experiment.
    """
    registered = consumers.select("customer_id", F.lit(True).alias("registered"))
    customers = registered.join(profiles.members(assignments), "customer_id", "full")
    net_profit = F.col("campaign_spend") * campaign.margin - F.coalesce(
        "discount", F.lit(0.0)
    )
    return (
        profiles.with_campaign_profile(customers, orders, campaign)
        .join(
            profiles.sum_discounts_by(redemptions, "customer_id"), "customer_id", "left"
        )
        .groupBy("activity", "tier")
        .agg(F.count("registered").alias("audience"), *arm_moments(net_profit))
        .filter("audience > 0")
        .selectExpr(
            "activity",
            "tier",
            "audience",
            "target_mean - control_mean AS net_per_customer",
            "audience * (target_mean - control_mean) AS net_gain",
            "audience * sqrt(try_divide(target_var, target_n) + try_divide(control_var, control_n)) AS std_error",
        )
    )


def compute_weekly_payback(
    orders: DataFrame,
    assignments: DataFrame,
    redemptions: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute the weekly incremental net profit per target member, from the campaign start to ``as_of``.

    Discounts are paid up front, while incremental orders may continue after the campaign ends. ``net_so_far``
    is the running total of ``extra_margin`` minus ``extra_discount``; ``paid_back`` is true when it is positive.
    """
    period = Period(campaign.start, campaign.as_of)
    period_redemptions = redemptions.filter(period.holds("used_at")).select(
        "redemption_id", "customer_id", "used_at", "discount_amount"
    )
    transactions = union_all(
        [
            orders.filter(period.holds()).selectExpr(
                "customer_id", "order_created_at AS at", f"{AMOUNT_COL} AS sales"
            ),
            period_redemptions.distinct().selectExpr(
                "customer_id", "used_at AS at", "discount_amount AS discount"
            ),
        ]
    )
    week = F.floor(days_after(campaign.start, "at") / 7).cast("int")
    member_transactions = profiles.get_member_orders(
        transactions, assignments
    ).withColumn("week", week)
    arm_sums = (
        sum_or_zero(when_arm(arm, metric)).alias(f"{arm}_{metric}")
        for arm in ARMS
        for metric in ("sales", "discount")
    )

    def per_member_lift(metric: str) -> Column:
        return F.expr(
            f"try_divide(target_{metric}, target_n) - try_divide(control_{metric}, control_n)"
        )

    weeks = range(math.ceil((campaign.as_of - campaign.start).days / 7))
    return (
        pad_groups(member_transactions, week=weeks)
        .groupBy(
            F.date_add(F.lit(campaign.start), F.col("week") * 7).alias("week_start")
        )
        .agg(*arm_sums)
        .withColumns(profiles.get_arm_size_columns(assignments))
        .select(
            "week_start",
            *named(
                extra_margin=per_member_lift("sales") * campaign.margin,
                extra_discount=per_member_lift("discount"),
            ),
        )
        # An unpartitioned window is safe here: there is only one row per week.
        .withColumn(
            "net_so_far",
            F.expr("sum(extra_margin - extra_discount) OVER (ORDER BY week_start)"),
        )
        .withColumn("paid_back", F.col("net_so_far") > 0)
    )


def _join_buyer_totals_to_arms(
    orders: DataFrame, assignments: DataFrame, *group_cols: str
) -> DataFrame:
    """Join each buyer's totals to their assignments, keeping only the target and control arms."""
    return profiles.join_totals_to_assignments(
        profiles.aggregate_buyer_totals(orders, *group_cols), assignments
    ).filter(is_in_arms(*ARMS))


def _viability_aggregates() -> list[Column]:
    """Return aggregates over ``_join_buyer_totals_to_arms``: target order count and control mean order value."""

    def sum_for_arm(arm: str, metric: str) -> Column:
        return sum_or_zero(when_arm(arm, metric))

    control_mean = F.try_divide(
        sum_for_arm(CONTROL, "sales"), sum_for_arm(CONTROL, "priced")
    )
    return named(coupons=sum_for_arm(TARGET, "orders"), control_avg_ticket=control_mean)
