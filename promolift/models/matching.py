"""Match coupon redeemers to control customers with similar pre-campaign behaviour.

Matching balances observed covariates only. It cannot control for the purchase intent that leads to redemption,
so the difference in spend overstates the effect. See ``offers.user_effect`` for the randomized estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import ACTIVE, CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.labels import is_in_arms
from promolift.operators.inference import sample_variance
from promolift.operators.running import greatest, least, with_running_aggregates
from promolift.operators.scaling import standardize_features
from promolift.operators.shaping import named, stack_cases

# Ordered from coarsest to finest, so adjacent rows in sort order match exactly on the leading features.
MATCHING_FEATURES = ("recent", "log_orders", "log_spend")


def match_redeemers(
    orders: DataFrame,
    assignments: DataFrame,
    redemptions: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Return each target-arm redeemer with their ``spend``, features and matched control (``match``).

    Redeemers and controls are sorted together by feature. Each redeemer is matched to the preceding or following
    control, whichever is closer in standardized distance, which avoids a cross join. Ties are broken by a hash,
    which spreads redeemers with no history over many controls instead of one. Matching is with replacement.
    """
    redeemers = (
        redemptions.select("customer_id").distinct().withColumn("redeemer", F.lit(True))
    )
    members = (
        profiles.build_member_profiles(orders, assignments, campaign)
        .join(redeemers, "customer_id", "left")
        .filter(is_in_arms(CONTROL) | F.col("redeemer"))
        .select(
            "customer_id",
            "is_target",
            F.col("campaign_spend").alias("spend"),
            (F.col("activity") == ACTIVE).cast("double").alias("recent"),
            F.log1p("earlier_orders").alias("log_orders"),
            F.log1p(F.greatest("earlier_cents", F.lit(0)) / 100).alias("log_spend"),
            F.xxhash64("customer_id").alias("shuffle"),
        )
    )
    scaled, _ = standardize_features(
        members, {f"scaled_{feature}": F.col(feature) for feature in MATCHING_FEATURES}
    )
    sort_cols = [*MATCHING_FEATURES, "shuffle", "customer_id"]
    candidate = F.when(
        is_in_arms(CONTROL),
        F.struct(
            *sort_cols, "spend", *(f"scaled_{feature}" for feature in MATCHING_FEATURES)
        ),
    )
    with_previous = with_running_aggregates(
        scaled.withColumn("candidate", candidate),
        sort_cols,
        {"below": greatest("candidate")},
    )
    with_neighbours = with_running_aggregates(
        with_previous,
        [F.desc(name) for name in sort_cols],
        {"above": least("candidate")},
        keep=is_in_arms(TARGET),
    )
    nearest = F.when(
        _squared_distance("above") < _squared_distance("below"), F.col("above")
    ).otherwise(F.coalesce("below", "above"))
    return with_neighbours.select(
        "customer_id", "spend", *MATCHING_FEATURES, nearest.alias("match")
    )


def match_summary(matches: DataFrame) -> DataFrame:
    """Compare redeemer and matched-control means for spend and each feature, standardizing by the redeemers' SD."""
    measures = {
        name: {"own": F.col(name), "matched": F.col(f"match.{name}")}
        for name in ("spend", *MATCHING_FEATURES)
    }
    mean_diff = F.avg("own") - F.avg("matched")
    return (
        matches.select(stack_cases("measure", measures))
        .groupBy("measure")
        .agg(
            *named(
                users=F.count("*"),
                user_mean=F.avg("own"),
                match_mean=F.avg("matched"),
                difference=mean_diff,
            ),
            F.try_divide(mean_diff, F.sqrt(sample_variance(F.col("own")))).alias(
                "std_difference"
            ),
        )
    )


def _squared_distance(neighbour_col: str) -> Column:
    return F.expr(
        " + ".join(
            f"pow(scaled_{feature} - {neighbour_col}.scaled_{feature}, 2)"
            for feature in MATCHING_FEATURES
        )
    )
