"""Estimate the coupon's effect on spend and order value, with adjustments that reduce variance or bias.

The estimates use all experiment members, including non-buyers. Conditioning on a purchase would introduce
selection bias, because the coupon itself affects who buys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ACTIVE, ARMS, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import get_month_period, utc_date, get_full_months
from promolift.functions.labels import is_in_arms
from promolift.operators.fixed_effects import absorbed_slope
from promolift.operators.inference import (
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    arm_paired_moments,
    compare_metrics,
    compare_ratios,
    paired_moments,
    residual_variance,
    welch_test,
)
from promolift.operators.raking import rake
from promolift.operators.regression import fit_ols
from promolift.operators.shaping import named, sum_or_zero
from promolift.sources.storage import materialize


def build_scorecard(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the relative lift and Welch's t-test for five per-member metrics. P-values are unadjusted."""
    metrics = {
        "converted": F.col("campaign_orders") >= 1,
        "repeat_buyer": F.col("campaign_orders") >= 2,
        "order_count": F.col("campaign_orders"),
        "spend": F.col("campaign_spend"),
        "avg_ticket": F.col("campaign_ticket"),
    }
    test_results = compare_metrics(
        profiles.build_member_outcomes(orders, assignments, campaign), "metric", metrics
    )
    lift_expr = "try_divide(target_mean, control_mean) - 1 AS relative_lift"
    return test_results.selectExpr(
        "metric", *SIZE_COLUMNS, *MEAN_COLUMNS, lift_expr, "t_stat", "dof", "p_value"
    )


def estimate_cuped_lift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return a single-row test of spend lift, adjusted for pre-campaign spend (CUPED; Deng et al., 2013).

    ``theta`` is the slope of campaign spend on pre-campaign spend, pooled over both arms. The adjusted
    moments are derived from the covariances, so a single pass is enough.
    """
    member_spend = profiles.with_order_totals(
        profiles.members(assignments),
        orders,
        earlier=campaign.before,
        campaign=campaign.during,
    )
    spend = F.col("campaign_spend")
    pre_spend = F.col("earlier_spend")
    moments = member_spend.agg(
        *paired_moments(spend, pre_spend, "all"), *arm_paired_moments(spend, pre_spend)
    ).selectExpr(
        "*",
        "coalesce(try_divide(all_cov, all_x_var), 0D) AS theta",
        "target_mean - control_mean AS raw_lift",
    )
    adjusted_cols = {
        "variance_reduction": 1
        - F.try_divide(residual_variance("all", "theta"), "all_var")
    }
    for arm in ARMS:
        adjusted_cols[f"{arm}_mean"] = F.expr(
            f"{arm}_mean - theta * ({arm}_x_mean - all_x_mean)"
        )
        adjusted_cols[f"{arm}_var"] = residual_variance(arm, "theta")
    return welch_test(moments.withColumns(adjusted_cols)).selectExpr(
        *SIZE_COLUMNS,
        "theta",
        "raw_lift",
        "target_mean - control_mean AS adjusted_lift",
        "variance_reduction",
        "t_stat",
        "p_value",
    )


def estimate_diff_in_diff(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the difference-in-differences in spend for each full month.

    The baseline is the last full month before the campaign. Earlier months act as placebo tests: an
    ``effect`` there means that the arms were already diverging.
    """
    baseline = get_month_period(campaign.start, -1)
    months = get_full_months(campaign.history_start, campaign.as_of)
    if baseline not in months or len(months) < 2:
        raise ValueError(
            "the stored orders must cover a whole month before the campaign, and one other"
        )
    periods = {
        f"month{index}": month
        for index, month in enumerate(months)
        if month != baseline
    }
    member_spend = profiles.with_order_totals(
        profiles.members(assignments), orders, base=baseline, **periods
    )
    spend_changes = {
        month.start: F.col(f"{name}_spend") - F.col("base_spend")
        for name, month in periods.items()
    }
    return compare_metrics(member_spend, "month_start", spend_changes).selectExpr(
        "month_start",
        "target_mean AS target_change",
        "control_mean AS control_change",
        "target_mean - control_mean AS effect",
        "t_stat",
        "p_value",
    )


def run_clustered_ticket_test(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return a single-row test of mean campaign order value, with standard errors clustered by customer."""
    buyers = profiles.build_member_outcomes(orders, assignments, campaign).filter(
        "campaign_priced > 0"
    )
    ticket_exprs = (f"{arm}_ratio AS {arm}_ticket" for arm in ARMS)
    test_result = compare_ratios(buyers, "campaign_spend", "campaign_priced")
    return test_result.selectExpr(
        *SIZE_COLUMNS, *ticket_exprs, "std_error", "z_stat", "p_value"
    )


def estimate_regression_adjusted_lift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Regress campaign spend on the arm and pre-campaign covariates. The "target" term is the adjusted lift."""
    regressors = {
        "target": is_in_arms(TARGET),
        "earlier_spend": F.col("earlier_spend"),
        "earlier_orders": F.col("earlier_orders"),
        "recent": F.col("activity") == ACTIVE,
    }
    return fit_ols(
        profiles.build_member_profiles(orders, assignments, campaign),
        F.col("campaign_spend"),
        regressors,
    )


def estimate_fixed_effects_lift(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimate the coupon's effect on log order value, with customer, merchant and month fixed effects.

    The comparison is within customer, so it is not biased by a coupon that attracts low-spending customers
    or shifts orders to cheaper merchants. Returns one row, whose ``effect`` is null if it is not identified.
    """
    valid_orders = orders.filter(F.col(AMOUNT_COL) > 0).dropna(
        subset=["merchant_id", "order_created_at"]
    )
    treated = (is_in_arms(TARGET) & campaign.during.holds()).cast("double")
    panel = materialize(
        profiles.get_member_orders(valid_orders, assignments)
        .groupBy(
            "customer_id",
            "merchant_id",
            *named(month=F.trunc(utc_date(), "month"), treated=treated),
        )
        .agg(*named(weight=F.count("*"), log_amount=F.avg(F.log(AMOUNT_COL))))
    )
    effect = absorbed_slope(
        panel,
        "log_amount",
        "treated",
        "weight",
        ["customer_id", "merchant_id", "month"],
    )
    return panel.agg(
        sum_or_zero("weight").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.lit(effect).cast("double").alias("effect"),
    )


def compute_raking_weights(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    sweeps: int = 20,
) -> DataFrame:
    """Compute a ``weight`` per campaign buyer so that each arm's buyers match the marginals of ``consumers``.

    The raking variables are the sign-up year, the phone area code and the account's active flag.
    """
    population = consumers.select(
        "customer_id",
        F.year(utc_date("created_at")).alias("signup_year"),
        "customer_phone_area",
        "active",
    )
    raking_cols = population.drop("customer_id").columns
    buyers = profiles.build_member_outcomes(orders, assignments, campaign).filter(
        "campaign_orders > 0"
    )
    sample = buyers.select("customer_id", "is_target").join(population, "customer_id")
    return rake(sample, population, raking_cols, "is_target", sweeps).select(
        "customer_id", "is_target", "weight"
    )
