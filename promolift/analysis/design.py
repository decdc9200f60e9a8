"""Experiment design and validation: arm assignment, randomization checks and sample size estimation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.customers import group_linked_accounts
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import days_before, utc_date
from promolift.functions.distributions import chi_square_p_value
from promolift.functions.hashing import hash_bucket, salted_digest
from promolift.functions.labels import is_in_arms
from promolift.operators.inference import (
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    arm_counts,
    compare_metrics,
    sample_variance,
    welch_test,
)
from promolift.operators.running import with_row_number
from promolift.operators.shaping import explode_literals, named, pad_groups, stack_cases
from promolift.operators.summaries import (
    SUMMARY_COLUMNS,
    constant_summary,
    pooled_arm_moments,
    summarize,
)

# Percentage allocation per arm for the next test: a control and coupons of 10, 20 and 30 reais.
NEXT_TEST_ARMS = {"control": 40, "fixed_10": 20, "fixed_20": 20, "fixed_30": 20}

# Number of hex digits in an MD5 digest. Each digit gives an independent 50/50 split of the customers.
BISECTION_STEPS = 32


def assign_arms(
    customers: DataFrame,
    weights: Mapping[str, int] = NEXT_TEST_ARMS,
    salt: str = "next_test",
    unit: str = "customer_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign each customer an ``arm`` by hash bucketing, in proportion to the integer ``weights``.

    The arm depends only on the id and the salt, so reruns are deterministic and adding customers does not change
    existing assignments. Use a new salt for each test.

    Args:
        unit: The id column used as the randomization unit. Customers with the same value get the same arm.
        keep: Additional columns to include in the output.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every arm needs a positive weight")
    bucket = hash_bucket(salt, sum(weights.values()), unit)
    arm_cases = (
        F.when(F.col("hash_bucket") < upper_bound, arm)
        for arm, upper_bound in zip(weights, accumulate(weights.values()))
    )
    return customers.select(
        "customer_id", *keep, bucket.alias("hash_bucket")
    ).withColumn("arm", F.coalesce(*arm_cases))


def assign_arms_by_household(
    consumers: DataFrame,
    orders: DataFrame,
    weights: Mapping[str, int] = NEXT_TEST_ARMS,
    salt: str = "next_test",
) -> DataFrame:
    """Run ``assign_arms`` per group of linked accounts to prevent household spillover into the control arm."""
    registered_accounts = group_linked_accounts(consumers, orders).join(
        consumers, "customer_id", "left_semi"
    )
    return assign_arms(
        registered_accounts,
        weights,
        salt,
        unit="group_id",
        keep=["group_id", "group_size"],
    )


def assign_arms_stratified(
    customers: DataFrame,
    orders: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    salt: str = "strata",
) -> DataFrame:
    """Stratify customers by current activity and tier, then alternate between the two arms in salted hash order.

    Arm sizes within a stratum differ by at most one customer, so the arms are balanced by construction.
    """
    strata = ["activity", "tier"]
    segmented = profiles.with_segments(
        customers.select("customer_id"), orders, campaign.as_of, campaign
    )
    hashed = segmented.select(
        "customer_id", *strata, salted_digest(salt).alias("digest")
    )
    ranked = with_row_number(hashed, ["digest", "customer_id"], "turn", strata)
    return ranked.select(
        "customer_id",
        *strata,
        F.when(F.col("turn") % 2 == 1, TARGET).otherwise(CONTROL).alias("arm"),
    )


def sample_ratio_check(
    assignments: DataFrame,
    consumers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    alpha: float = 0.001,
) -> DataFrame:
    """Check for sample ratio mismatch (SRM) with Pearson's chi-square test, overall and by sign-up year.

    A ``mismatch`` between actual and planned arm sizes means that assignment or logging is broken, and that no
    other result can be trusted.
    """
    signups = consumers.select(
        "customer_id", F.year(utc_date("created_at")).cast("string").alias("year")
    )
    cohorts = (
        profiles.members(assignments)
        .join(signups, "customer_id", "left")
        .selectExpr(
            "is_target", "explode(array('all', coalesce(year, 'unknown'))) AS cohort"
        )
    )
    total_n = F.col("target_n") + F.col("control_n")
    expected_share = campaign.target_share
    chi_square = F.try_divide(
        F.pow(F.col("target_n") - total_n * expected_share, 2),
        total_n * expected_share * (1 - expected_share),
    )
    return (
        pad_groups(cohorts, cohort=["all"])
        .groupBy("cohort")
        .agg(*arm_counts())
        .withColumns(
            {
                "target_share": F.try_divide("target_n", total_n),
                "chi_square": chi_square,
            }
        )
        .withColumn("p_value", chi_square_p_value("chi_square", "1"))
        .withColumn("mismatch", F.col("p_value") < alpha)
    )


def check_covariate_balance(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compare the arms on four pre-campaign covariates, which should be balanced.

    ``std_difference`` is the standardized mean difference; a magnitude above 0.1 is usually considered imbalanced.
    """
    history = profiles.with_order_totals(
        profiles.members(assignments), orders, earlier=campaign.before
    )
    member_features = history.join(
        consumers.select("customer_id", "created_at"), "customer_id", "left"
    )
    covariates = {
        "order_count": F.col("earlier_orders"),
        "spend": F.col("earlier_spend"),
        "avg_ticket": F.col("earlier_ticket"),
        "account_age_days": days_before(campaign.start, "created_at"),
    }
    std_difference_expr = "try_divide(target_mean - control_mean, sqrt((target_var + control_var) / 2)) AS std_difference"
    test_results = compare_metrics(member_features, "covariate", covariates)
    return test_results.selectExpr(
        "covariate",
        *SIZE_COLUMNS,
        *MEAN_COLUMNS,
        std_difference_expr,
        "t_stat",
        "p_value",
    )


def run_aa_tests(
    orders: DataFrame, assignments: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Run A/A tests of average ticket between random halves of the control arm, at customer and order grain.

    Both halves received the same treatment, so every significant result is a ``false_positive``. At order grain
    the false positive rate is far above ``alpha``, because orders from the same customer are correlated.
    """
    amount_summaries = (
        orders.dropna(subset=AMOUNT_COL)
        .groupBy("customer_id")
        .agg(*summarize(AMOUNT_COL))
    )
    control_summaries = amount_summaries.join(
        profiles.members(assignments).filter(is_in_arms(CONTROL)), "customer_id"
    )
    grains = {
        "order": {name: F.col(name) for name in SUMMARY_COLUMNS},
        "customer": constant_summary(
            F.expr("if(low = high, low, total / n)"), F.lit(1).cast("long")
        ),
    }
    splits = range(1, BISECTION_STEPS + 1)
    in_first_half = F.substring("digest", F.col("split_no"), 1) < "8"
    split_samples = (
        control_summaries.withColumn("digest", F.md5("customer_id"))
        .select("digest", stack_cases("grain", grains))
        .withColumn("split_no", explode_literals(splits))
        .withColumn("is_target", F.when(in_first_half, TARGET).otherwise(CONTROL))
    )
    test_results = welch_test(
        pooled_arm_moments(
            pad_groups(split_samples, split_no=splits, grain=grains),
            ["split_no", "grain"],
        )
    )
    return test_results.selectExpr(
        "split_no",
        "grain",
        "target_n AS a_n",
        "control_n AS b_n",
        "t_stat",
        "p_value",
        f"coalesce(p_value < {alpha}, false) AS false_positive",
    )


def estimate_sample_sizes(
    orders: DataFrame,
    assignments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    lift_percents: Sequence[int] = (1, 2, 5, 10),
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Estimate, per tier, the sample size each arm needs for a two-sided test to detect each lift in spend.

    The mean and variance of spend are estimated from this campaign's control arm.
    """
    # Sum of the two normal quantiles, rounded to six decimals to match statistical tables: 2.801585 by default.
    z = round(NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power), 6)
    spend = F.col("campaign_spend")
    lift = F.col("mean_spend") * F.col("lift_percent") / 100
    return (
        profiles.build_member_profiles(orders, assignments, campaign)
        .filter(is_in_arms(CONTROL))
        .groupBy("tier")
        .agg(
            *named(
                customers=F.count("*"),
                mean_spend=F.avg(spend),
                var_spend=sample_variance(spend),
            )
        )
        .select(
            "tier",
            explode_literals(lift_percents).alias("lift_percent"),
            "customers",
            "mean_spend",
            "var_spend",
        )
        .withColumn(
            "needed_per_arm", F.try_divide(2 * z**2 * F.col("var_spend"), lift * lift)
        )
    )
