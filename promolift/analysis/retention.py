"""Measure the coupon's effect on customer retention and reactivation."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, INACTIVE, Campaign
from promolift.functions.dates import Period, days_after, get_full_months
from promolift.functions.labels import tier_for_mean_ticket
from promolift.operators.inference import (
    RATE_COLUMNS,
    SIZE_COLUMNS,
    arm_counts,
    compare_rates,
    proportion_test,
)
from promolift.operators.shaping import named, pad_groups, stack_cases


def compute_monthly_retention(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run a z-test per ``base_month`` on the share of its buyers who order again the following month."""
    months = get_full_months(campaign.history_start, campaign.as_of)
    if len(months) < 2:
        raise ValueError(
            "monthly retention needs two whole months between history_start and as_of"
        )
    periods = {f"month{index}": month for index, month in enumerate(months)}
    retention_flags = {
        periods[base_month].start: {
            "bought": F.col(f"{base_month}_orders") > 0,
            "again": F.col(f"{next_month}_orders") > 0,
        }
        for base_month, next_month in pairwise(periods)
    }
    monthly_totals = profiles.with_order_totals(
        profiles.members(assignments), orders, **periods
    )
    buyers = monthly_totals.select(
        "is_target", stack_cases("base_month", retention_flags)
    ).filter("bought")
    counts = (
        pad_groups(buyers, base_month=retention_flags)
        .groupBy("base_month")
        .agg(*arm_counts("buyers"), *arm_counts("retained", F.col("again")))
    )
    count_columns = [
        f"{arm}_{metric}" for arm in ARMS for metric in ("buyers", "retained")
    ]
    return proportion_test(counts, "retained", "buyers").select(
        "base_month", *count_columns, *RATE_COLUMNS, "z_stat", "p_value"
    )


def compute_reactivation_by_tier(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run a z-test per tier on the share of initially inactive members who ordered during the campaign."""
    inactive_members = profiles.build_member_profiles(
        orders, assignments, campaign
    ).filter(F.col("activity") == INACTIVE)
    tests = compare_rates(inactive_members, F.col("campaign_orders") > 0, ["tier"])
    return tests.select("tier", *SIZE_COLUMNS, *RATE_COLUMNS, "z_stat", "p_value")


def build_weekly_cohorts(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return weekly cohort retention per arm, with cohorts defined by the week of the first order.

    Weeks start on Monday, and weeks without buyers are included.
    """
    first_monday = campaign.history_start - timedelta(
        days=campaign.history_start.weekday()
    )
    last_week = ((campaign.as_of - first_monday).days - 1) // 7
    customer_weeks = (
        orders.filter(Period(campaign.history_start, campaign.as_of).holds())
        .select(
            "customer_id",
            F.floor(days_after(first_monday) / 7).cast("int").alias("week"),
        )
        .distinct()
    )
    active_counts = (
        customer_weeks.join(profiles.members(assignments), "customer_id")
        .withColumn("cohort", F.min("week").over(Window.partitionBy("customer_id")))
        .groupBy("is_target", "cohort", "week")
        .agg(F.count("*").alias("active"))
    )
    cohort_size = F.expr("sum(if(week = cohort, active, 0))")
    buyer_count = F.expr("sum(if(week = cohort + week_offset, active, 0))")
    return (
        active_counts.withColumn(
            "week_offset", F.explode(F.sequence(F.lit(0), last_week - F.col("cohort")))
        )
        .groupBy(
            "is_target",
            F.date_add(F.lit(first_monday), F.col("cohort") * 7).alias("cohort_week"),
            "week_offset",
        )
        .agg(
            *named(
                cohort_size=cohort_size,
                buyers=buyer_count,
                retention_rate=buyer_count / cohort_size,
            )
        )
    )


def estimate_repurchase_survival(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate a Kaplan-Meier curve per arm for the days from a first campaign order to an order on a later day.

    ``survival`` is the share who have not yet repurchased. Those who never do are censored on the last observed day.
    """
    last_day = (campaign.as_of - campaign.start).days - 1
    customer_days = (
        orders.filter(Period(campaign.start, campaign.as_of).holds())
        .select("customer_id", days_after(campaign.start).alias("day"))
        .distinct()
    )
    # Partitions of both windows hold at most one row per calendar day.
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    arm_window = Window.partitionBy("is_target").orderBy("elapsed_days")
    at_risk = F.sum(F.col("repurchases") + F.col("censored")).over(
        arm_window.orderBy(F.desc("elapsed_days"))
    )
    return (
        customer_days.join(profiles.members(assignments), "customer_id")
        .withColumns(
            {
                "visit": F.row_number().over(customer_window),
                "next_day": F.lead("day").over(customer_window),
            }
        )
        .filter((F.col("visit") == 1) & (F.col("day") < campaign.days))
        .groupBy(
            "is_target",
            (F.coalesce("next_day", F.lit(last_day)) - F.col("day")).alias(
                "elapsed_days"
            ),
        )
        .agg(
            *named(
                repurchases=F.count("next_day"),
                censored=F.count_if(F.isnull("next_day")),
            )
        )
        .select(
            "is_target",
            "elapsed_days",
            at_risk.alias("at_risk"),
            "repurchases",
            "censored",
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("repurchases") / F.col("at_risk")).over(arm_window),
        )
    )


def compute_tier_migration(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count each arm's members by pre-campaign and in-campaign tier. A null tier means no order amounts in that period."""
    transition_columns = named(
        tier_before=F.col("tier"),
        tier_during=tier_for_mean_ticket("campaign_cents", "campaign_priced", campaign),
    )
    initial_tier_size = F.sum("customers").over(
        Window.partitionBy("is_target", "tier_before")
    )
    return (
        profiles.build_member_profiles(orders, assignments, campaign)
        .groupBy("is_target", *transition_columns)
        .agg(F.count("*").alias("customers"))
        .withColumn("customer_share", F.col("customers") / initial_tier_size)
    )
