"""Experiment monitoring: results over time, and order breakdowns by local hour and delivery state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, Campaign
from promolift.functions.dates import (
    Period,
    days_after,
    utc_date,
    utc_hour,
    to_local_time,
)
from promolift.operators.inference import (
    MEAN_COLUMNS,
    RATE_COLUMNS,
    arm_counts,
    welch_test,
)
from promolift.operators.shaping import named, pad_groups, stack_cases
from promolift.operators.summaries import pooled_arm_moments, summarize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def compute_cumulative_lift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run Welch's t-test on cumulative spend per member for each campaign day.

    The p-values are not adjusted for peeking, so stopping at the first significant one is unsafe; use
    ``run_sequential_test`` for early stopping. A member's cumulative spend is constant between order days.
    These intervals are aggregated by start and end day before being exploded into days, which avoids
    producing a row per member per day.
    """
    daily_spend = (
        orders.filter(campaign.during.holds())
        .dropna(subset=AMOUNT_COL)
        .groupBy("customer_id", days_after(campaign.start).alias("day"))
        .agg(F.sum(AMOUNT_COL).alias("spent"))
    )
    # Each partition has at most one row per campaign day. Non-buyers get a sentinel row after the last day.
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    cumulative_spend = (
        profiles.members(assignments)
        .join(daily_spend, "customer_id", "left")
        .fillna(campaign.days, "day")
        .withColumns(
            {
                "so_far": F.sum("spent").over(customer_window),
                "next_day": F.lead("day", 1, campaign.days).over(customer_window),
                "first_day": F.when(
                    F.row_number().over(customer_window) == 1, F.col("day")
                ),
            }
        )
    )
    interval_cases = {
        "waiting": {
            "since": F.lit(0),
            "until": F.col("first_day"),
            "spend": F.lit(0.0),
        },
        "buying": {
            "since": F.col("day"),
            "until": F.col("next_day"),
            "spend": F.col("so_far"),
        },
    }
    daily_summaries = (
        cumulative_spend.select("is_target", stack_cases("kind", interval_cases))
        .filter("since < until")
        .groupBy("is_target", "since", "until")
        .agg(*summarize("spend"))
        .withColumn("day", F.explode(F.sequence("since", F.col("until") - 1)))
    )
    test_results = welch_test(
        pooled_arm_moments(
            pad_groups(daily_summaries, day=range(campaign.days)), ["day"]
        )
    )
    as_of = F.date_add(F.lit(campaign.start), "day")
    return test_results.select(
        as_of.alias("as_of"),
        *MEAN_COLUMNS,
        F.expr("target_mean - control_mean AS lift"),
        "t_stat",
        "p_value",
    )


def run_sequential_test(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    prior_variance: float = 0.0025,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute an always-valid p-value for the difference in conversion rate on each campaign day.

    Uses the mixture sequential probability ratio test (mSPRT) of Johari et al. (2017). ``prior_variance`` is
    the square of the difference in conversion rate that the test is tuned to detect.
    """
    first_orders = (
        orders.filter(campaign.during.holds())
        .groupBy("customer_id")
        .agg(F.min(days_after(campaign.start)).alias("day"))
    )
    conversion_days = (
        profiles.members(assignments)
        .join(first_orders, "customer_id", "left")
        .fillna(campaign.days, "day")
    )
    # This leaves one row per campaign day plus one for non-buyers, so the unpartitioned windows are safe.
    daily_conversions = (
        pad_groups(conversion_days, day=range(campaign.days))
        .groupBy("day")
        .agg(*arm_counts("new"))
    )
    cumulative_window = Window.orderBy("day")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate_cols = {}
    for arm in ARMS:
        rate_cols[f"{arm}_n"] = F.sum(f"{arm}_new").over(full_window)
        rate_cols[f"{arm}_rate"] = F.try_divide(
            F.sum(f"{arm}_new").over(cumulative_window), rate_cols[f"{arm}_n"]
        )

    rate_diff = F.col("target_rate") - F.col("control_rate")
    variance = F.expr(
        " + ".join(
            f"try_divide({arm}_rate * (1 - {arm}_rate), {arm}_n)" for arm in ARMS
        )
    )
    mixture_variance = variance + prior_variance
    inverse_likelihood_ratio = F.when(
        variance > 0,
        F.sqrt(mixture_variance / variance)
        * F.exp(
            -prior_variance * rate_diff * rate_diff / (2 * variance * mixture_variance)
        ),
    )
    return (
        daily_conversions.withColumns(rate_cols)
        .filter(F.col("day") < campaign.days)
        .withColumn(
            "p_value",
            F.min(F.least(inverse_likelihood_ratio, F.lit(1.0))).over(
                cumulative_window
            ),
        )
        .select(
            F.date_add(F.lit(campaign.start), "day").alias("as_of"),
            *RATE_COLUMNS,
            "p_value",
        )
        .withColumn("can_stop", F.col("p_value") < alpha)
    )


def local_hour_lift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute incremental campaign orders per 1,000 members by merchant-local weekday (1 is Monday) and hour.

    Orders whose time zone is not a valid IANA name are grouped into one row with a null weekday and hour.
    """
    member_orders = profiles.get_member_orders(
        orders.filter(campaign.during.holds()), assignments
    )
    localized_orders = member_orders.withColumn(
        "local",
        to_local_time(orders.sparkSession, "order_created_at", "merchant_timezone"),
    )
    group_cols = {
        "local_weekday": F.weekday(utc_date("local")) + 1,
        "local_hour": utc_hour("local"),
    }
    lift_expr = "1000 * (try_divide(target_orders, target_n) - try_divide(control_orders, control_n))"
    return (
        localized_orders.groupBy(*named(**group_cols))
        .agg(*arm_counts("orders"))
        .withColumns(profiles.get_arm_size_columns(assignments))
        .selectExpr(
            *group_cols,
            "target_orders",
            "control_orders",
            f"{lift_expr} AS lift_per_1000",
        )
    )


def estimate_rolling_buyers(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each arm's daily order count and approximate distinct buyers over a trailing ``recent_days`` window.

    Returns rows per delivery state, plus overall rows flagged with ``all_states``. Orders are pre-aggregated
    into one HLL sketch per day, arm and state, so only the sketches are exploded across the windows.
    """
    lookback_days = campaign.recent_days - 1
    first_date = campaign.history_start + timedelta(days=lookback_days)
    last_date = campaign.as_of - timedelta(days=1)
    orders_in_range = orders.filter(
        Period(campaign.history_start, campaign.as_of).holds()
    )
    daily_sketches = (
        profiles.get_member_orders(orders_in_range, assignments)
        .groupBy(
            "is_target", *named(day=utc_date(), state=F.col("delivery_address_state"))
        )
        .agg(
            *named(
                order_count=F.count("*"),
                sketch=F.hll_sketch_agg("customer_id", HLL_PRECISION_BITS),
            )
        )
    )
    merge_aggs = named(
        order_count=F.sum("order_count"), sketch=F.hll_union_agg("sketch")
    )
    group_cols = ["as_of", "is_target", "all_states", "state"]
    return (
        daily_sketches.groupingSets(
            [["day", "is_target"], ["day", "is_target", "state"]],
            "day",
            "is_target",
            "state",
        )
        .agg((F.grouping("state") == 1).alias("all_states"), *merge_aggs)
        .withColumn(
            "as_of", F.explode(F.sequence("day", F.date_add("day", lookback_days)))
        )
        .filter(F.col("as_of").between(first_date, last_date))
        .groupBy(*group_cols)
        .agg(*merge_aggs)
        .select(
            *group_cols, "order_count", F.hll_sketch_estimate("sketch").alias("buyers")
        )
    )


def estimate_ticket_quantiles(
    orders: DataFrame,
    assignments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order value percentiles by arm and delivery state, each within ``rank_error`` of its exact rank."""
    ticket_quantiles = F.percentile_approx(
        AMOUNT_COL, [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        profiles.get_member_orders(orders.dropna(subset=AMOUNT_COL), assignments)
        .groupBy("is_target", F.col("delivery_address_state").alias("state"))
        .agg(
            *named(
                priced_orders=F.count("*"),
                pct=F.lit(list(percentiles)),
                ticket=ticket_quantiles,
            )
        )
        .select(
            "is_target",
            "state",
            "priced_orders",
            F.inline(F.arrays_zip("pct", "ticket")),
        )
        .select("is_target", "state", "pct", "priced_orders", "ticket")
    )
