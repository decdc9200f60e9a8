"""Outlier-robust and nonparametric statistical tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import ARMS, CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.distributions import normal_p_value
from promolift.functions.labels import is_in_arms, when_arm
from promolift.operators.inference import (
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    arm_counts,
    arm_moments,
    welch_test,
)
from promolift.operators.quantiles import (
    percentile,
    value_at_position,
    compute_cumulative_counts,
)
from promolift.operators.resampling import (
    OBSERVED_DRAW,
    bootstrap_means,
    permutation_means,
)
from promolift.operators.running import with_running_aggregates, total
from promolift.operators.shaping import (
    explode_literals,
    named,
    pad_groups,
    stack_cases,
    sum_or_zero,
)
from promolift.sources.storage import materialize

# Tolerance, relative to the means, for treating two differences as tied. Absorbs floating-point summation order error.
TIE_TOLERANCE = 1e-12


def run_rank_test(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return one row with the Mann-Whitney U test and the Kolmogorov-Smirnov distance between the arms' spend.

    ``win_rate`` is the probability that a target member spent more than a control member, with ties counted as half.
    Both statistics are derived from each arm's cumulative counts over distinct spend values, avoiding a cross join.
    """
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    spend_counts = outcomes.groupBy("campaign_cents").agg(*arm_counts("here"))
    cumulative_counts = {f"{arm}_reached": total(f"{arm}_here") for arm in ARMS}
    target_cdf, control_cdf = (
        F.try_divide(name, f"{name}_overall") for name in cumulative_counts
    )
    rank_aggregates = with_running_aggregates(
        spend_counts, ["campaign_cents"], cumulative_counts, overall=True
    ).agg(
        *(sum_or_zero(f"{arm}_here").alias(f"{arm}_n") for arm in ARMS),
        F.expr("sum(target_here * (control_reached - control_here / 2)) AS wins"),
        F.expr("sum(pow(target_here + control_here, 3)) AS tied_cubes"),
        F.max(F.abs(target_cdf - control_cdf)).alias("ks_distance"),
    )
    pair_count = F.expr("nullif(double(target_n) * control_n, 0)")
    total_n = F.expr("double(target_n + control_n)")
    variance = (
        pair_count
        / 12
        * F.try_divide(F.pow(total_n, 3) - F.col("tied_cubes"), total_n * (total_n - 1))
    )
    u_stat = F.when(pair_count.isNotNull(), F.col("wins"))
    statistics = {
        "u_stat": u_stat,
        "win_rate": u_stat / pair_count,
        "z_stat": F.try_divide(u_stat - pair_count / 2, F.sqrt(variance)),
    }
    p_value = normal_p_value("z_stat").alias("p_value")
    return rank_aggregates.withColumns(statistics).select(
        *SIZE_COLUMNS, *statistics, p_value, "ks_distance"
    )


def run_winsorized_test(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    cap_percentile: int = 99,
) -> DataFrame:
    """Return one row with Welch's t-test on spend per member, capped at an exact percentile of the pooled arms."""
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    member_spend = materialize(
        outcomes.select("is_target", (F.col("campaign_cents") / 100).alias("spend"))
    )
    cap_position = F.ceil(F.col("reached_overall") * cap_percentile / 100)
    cap = (
        compute_cumulative_counts(member_spend, "spend")
        .agg(value_at_position("spend", cap_position))
        .scalar()
    )
    moments = member_spend.withColumn("cap", cap).agg(
        F.max("cap").alias("cap"),
        F.count_if(F.col("spend") > F.col("cap")).alias("capped_members"),
        *arm_moments(F.least("spend", "cap")),
    )
    return welch_test(moments).select(
        "cap", "capped_members", *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def estimate_quantile_effects(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Return each arm's exact spend percentiles and their difference, to compare effects on low and high spenders."""
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    arm_percentiles = (
        compute_cumulative_counts(outcomes, "campaign_spend", by=["is_target"])
        .withColumn("pct", explode_literals(percentiles))
        .groupBy("is_target", "pct")
        .agg(percentile("campaign_spend", F.col("pct")).alias("spend"))
    )
    return (
        pad_groups(arm_percentiles, pct=percentiles)
        .groupBy("pct")
        .agg(*(F.max(when_arm(arm, "spend")).alias(f"{arm}_spend") for arm in ARMS))
        .withColumn(
            "effect", F.round(F.col("target_spend") - F.col("control_spend"), 4)
        )
    )


def compute_bootstrap_intervals(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the relative lift in orders and spend per member, with percentile bootstrap confidence intervals."""
    metrics = {"order_count": "campaign_orders", "spend": "campaign_spend"}
    outcomes = profiles.build_member_outcomes(orders, assignments, campaign)
    means = bootstrap_means(
        outcomes,
        list(metrics.values()),
        "customer_id",
        "is_target",
        num_resamples,
        seed,
    )
    lifts = (
        means.select(
            "draw",
            "is_target",
            stack_cases(
                "metric", {name: {"mean": F.col(metrics[name])} for name in metrics}
            ),
        )
        .groupBy("metric", "draw")
        .agg(
            (
                F.try_divide(
                    F.max(when_arm(TARGET, "mean")), F.max(when_arm(CONTROL, "mean"))
                )
                - 1
            ).alias("lift")
        )
    )
    # Each metric has only one row per resample at this point, so Spark's in-memory percentile is safe.
    observed_lift = F.max(F.when(F.col("draw") == OBSERVED_DRAW, F.col("lift")))
    resampled_lift = F.when(F.col("draw") != OBSERVED_DRAW, F.col("lift"))
    ci_low, ci_high = (
        F.when(
            observed_lift.isNotNull(),
            F.percentile(resampled_lift, (1 + sign * confidence) / 2),
        )
        for sign in (-1, 1)
    )
    intervals = named(relative_lift=observed_lift, ci_low=ci_low, ci_high=ci_high)
    return pad_groups(lifts, metric=metrics).groupBy("metric").agg(*intervals)


def run_permutation_test(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    num_permutations: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Run a two-sided permutation test on the arms' difference in mean ticket, per pre-campaign tier.

    The observed assignment counts as one of the permutations, so the p-value is never 0.
    """
    buyers = profiles.build_member_profiles(orders, assignments, campaign).dropna(
        subset="campaign_ticket"
    )
    means = permutation_means(
        buyers,
        "campaign_ticket",
        is_in_arms(TARGET),
        "customer_id",
        "tier",
        num_permutations,
        seed,
    )
    mean_diff = F.col("chosen_mean") - F.col("other_mean")
    # Each tier's window partition holds one row per permutation.
    observed_diff = F.max(F.when(F.col("draw") == OBSERVED_DRAW, mean_diff)).over(
        Window.partitionBy("tier")
    )
    tolerance = TIE_TOLERANCE * (F.abs("chosen_mean") + F.abs("other_mean"))
    return (
        means.withColumn("ticket_gap", observed_diff)
        .groupBy(
            "tier",
            *named(target_n=F.col("chosen_n"), control_n=F.col("other_n")),
            "ticket_gap",
        )
        .agg(
            F.avg(
                (F.abs(mean_diff) + tolerance >= F.abs("ticket_gap")).cast("int")
            ).alias("p_value")
        )
    )
