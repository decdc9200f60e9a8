"""Allocate the next campaign's budget across offers and customers to maximize expected profit."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.offers import build_offer_trials, get_received_offers
from promolift.campaign import DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.hashing import is_held_out, salted_digest
from promolift.functions.labels import when_arm
from promolift.operators.inference import (
    MOMENT_COLUMNS,
    SIZE_COLUMNS,
    arm_moments,
    sample_variance,
)
from promolift.operators.running import with_row_number
from promolift.operators.shaping import sum_or_zero
from promolift.sources.storage import materialize

# An (activity, tier) pair.
Segment = tuple[str, str | None]
SEGMENT_COLUMNS = ["activity", "tier"]
EXPECTED_VALUE_COLUMNS = ["expected_cost", "expected_profit"]
# The data splits on which each offer is evaluated.
EVERYONE = "everyone"
TRAINING = "training"
HELD_OUT = "held_out"


class OfferOption(NamedTuple):
    """An offer with its expected discount cost and net profit per customer."""

    offer_id: int | None
    cost: float
    profit: float


NO_OFFER = OfferOption(None, 0.0, 0.0)


class OfferUpgrade(NamedTuple):
    """An upgrade of the first ``customers`` accounts in a segment to a more expensive option."""

    segment: Segment
    option: OfferOption
    customers: int


def compute_trial_results(
    orders: DataFrame,
    assignments: DataFrame,
    sends: DataFrame,
    redemptions: DataFrame,
    offers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Compute the mean ``cost`` and incremental ``profit`` per recipient for each tested segment and offer.

    Results are reported per data split (``part``): all members, training and holdout. Each arm's moments
    are computed on the margin on a member's residual spend, net of discounts.
    """
    members = _with_residual_spend(
        profiles.build_member_profiles(orders, assignments, campaign)
    )
    splits = F.array(
        F.lit(EVERYONE), F.when(is_held_out(), HELD_OUT).otherwise(TRAINING)
    )
    discount = F.coalesce("discount", F.lit(0.0))
    net_margin = F.col("unexpected_spend") * campaign.margin - discount
    return (
        build_offer_trials(members, get_received_offers(sends, redemptions), offers)
        .withColumn("part", F.explode(splits))
        .groupBy("part", *SEGMENT_COLUMNS, "offer_id")
        .agg(*arm_moments(net_margin), F.avg(when_arm(TARGET, discount)).alias("cost"))
        .filter("target_n > 0 AND control_n > 0")
        .withColumn("profit", F.expr("target_mean - control_mean"))
    )


def _with_residual_spend(members: DataFrame) -> DataFrame:
    """Add each member's campaign spend minus the amount predicted by their prior spend within their segment.

    This CUPED adjustment (Deng et al., 2013) preserves the expected difference between randomized arms, while
    preventing a consistently high-spending account from inflating the results of its arm or offer.
    """
    members = materialize(
        members.select(
            "customer_id",
            "is_target",
            *SEGMENT_COLUMNS,
            "earlier_spend",
            "campaign_spend",
        )
    )
    segmented = members.withColumn("segment", F.struct(*SEGMENT_COLUMNS))
    slope = F.try_divide(
        F.covar_samp("campaign_spend", "earlier_spend"),
        sample_variance(F.col("earlier_spend")),
    )
    # Small enough to broadcast: one row per activity and tier.
    slopes = F.broadcast(
        segmented.groupBy("segment").agg(F.coalesce(slope, F.lit(0.0)).alias("slope"))
    )
    residual = F.expr("campaign_spend - slope * earlier_spend")
    return segmented.join(slopes, "segment").select(
        *members.columns, residual.alias("unexpected_spend")
    )


def offer_economics(
    trials: DataFrame, split: str = EVERYONE, prior_recipients: int = 100
) -> DataFrame:
    """Estimate ``expected_cost`` and ``expected_profit`` per recipient from one split of ``compute_trial_results``.

    Small cells can look very profitable by chance, and an optimizer would favour them. Each estimate is therefore
    shrunk toward the offer's overall mean, with a prior weight of ``prior_recipients`` pseudo-observations.
    """
    size = F.col("target_n")
    offer_window = Window.partitionBy("offer_id")

    def shrink_to_mean(name: str) -> Column:
        offer_mean = F.sum(size * F.col(name)).over(offer_window) / F.sum(size).over(
            offer_window
        )
        return (
            (size * F.col(name) + prior_recipients * offer_mean)
            / (size + prior_recipients)
        ).alias(f"expected_{name}")

    cells = trials.filter(F.col("part") == split)
    return cells.select(
        *SEGMENT_COLUMNS,
        "offer_id",
        size.alias("recipients"),
        shrink_to_mean("cost"),
        shrink_to_mean("profit"),
    )


def build_account_queue(
    consumers: DataFrame, orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each account with its current segment and its rank in that segment (``turn``), ordered by ID hash."""
    segmented = profiles.with_segments(
        consumers.select("customer_id"), orders, campaign.as_of, campaign
    )
    hashed = segmented.select(
        "customer_id", *SEGMENT_COLUMNS, salted_digest("allocation").alias("digest")
    )
    return with_row_number(hashed, ["digest", "customer_id"], "turn", SEGMENT_COLUMNS)


def allocate_offers(queue: DataFrame, economics: DataFrame, budget: float) -> DataFrame:
    """Assign an ``offer_id``, or null for no offer, to each account from ``build_account_queue``.

    The total expected cost never exceeds ``budget``. Customers within a segment are interchangeable, so the
    optimization needs only the small ``economics`` table and the segment sizes. If the budget runs out within
    a segment, the accounts with the lowest ``turn`` get the more expensive offer.
    """
    if budget < 0:
        raise ValueError("the budget must not be negative")
    sizes = {
        (activity, tier): size
        for activity, tier, size in queue.groupBy(*SEGMENT_COLUMNS).count().collect()
    }
    options = {segment: [] for segment in sizes}
    for row in economics.collect():
        options.get((row.activity, row.tier), []).append(
            OfferOption(row.offer_id, row.expected_cost, row.expected_profit)
        )

    offer_cases = [
        F.when(
            (F.col("activity") == activity)
            & F.col("tier").eqNullSafe(tier)
            & (F.col("turn") <= customers),
            _option_to_struct(option),
        )
        for (activity, tier), option, customers in reversed(
            plan_upgrades(options, sizes, budget)
        )
    ]
    allocated = queue.withColumn(
        "choice", F.coalesce(*offer_cases, _option_to_struct(NO_OFFER))
    )
    return allocated.select("customer_id", *SEGMENT_COLUMNS, "choice.*")


def held_out_profit(queue: DataFrame, trials: DataFrame, budget: float) -> DataFrame:
    """Plan an allocation on the training split and evaluate it on the holdout, returning one summary row.

    The plan favours estimates that are high by chance, so its ``expected_profit`` is biased upward.
    ``held_out_cost`` and ``held_out_profit`` have no such selection bias. They cover only the ``measured`` subset
    of ``recipients``: those whose segment and offer also have a holdout trial. The profit's ``std_error`` assumes
    that the offers in a segment share a control group, and is null if any trial has a single member in an arm.
    """
    planned = (
        allocate_offers(queue, offer_economics(trials, TRAINING), budget)
        .filter("offer_id IS NOT NULL")
        .groupBy(*SEGMENT_COLUMNS, "offer_id")
        .agg(
            F.count("*").alias("recipients"),
            *(F.sum(name).alias(name) for name in EXPECTED_VALUE_COLUMNS),
        )
    )
    join_key = F.struct(*SEGMENT_COLUMNS, "offer_id").alias("cell")
    held_out = trials.filter(F.col("part") == HELD_OUT).select(
        join_key, *MOMENT_COLUMNS, "cost", "profit"
    )
    metric_exprs = {
        "recipients": "sum(recipients)",
        "measured": "sum(if(profit IS NULL, 0, recipients))",
        **{name: f"sum({name})" for name in EXPECTED_VALUE_COLUMNS},
        "held_out_cost": "sum(recipients * cost)",
        "held_out_profit": "sum(recipients * profit)",
    }
    segment_metrics = (
        planned.select("*", join_key)
        .join(held_out, "cell", "left")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *(F.expr(expr).alias(name) for name, expr in metric_exprs.items()),
            F.expr(
                "sum(pow(recipients, 2) * target_var / target_n) AS target_variance"
            ),
            F.expr(
                "pow(sum(recipients * sqrt(control_var / control_n)), 2) AS control_variance"
            ),
            F.min(F.least(*SIZE_COLUMNS)).alias("smallest_arm"),
        )
    )
    std_error = F.when(
        F.min("smallest_arm") > 1,
        F.sqrt(F.expr("sum(target_variance + control_variance)")),
    )
    return segment_metrics.agg(
        *(sum_or_zero(name).alias(name) for name in metric_exprs),
        std_error.alias("std_error"),
    )


def plan_upgrades(
    options: Mapping[Segment, Iterable[OfferOption]],
    sizes: Mapping[Segment, int],
    budget: float,
) -> list[OfferUpgrade]:
    """Greedily select upgrades in descending order of marginal ROI until the budget is exhausted.

    This solves the linear relaxation of the multiple-choice knapsack problem (Sinha and Zoltners, 1979), so
    the optimality gap is less than the profit from upgrading one customer.
    """
    steps = []
    for segment in sorted(sizes, key=str):
        current = NO_OFFER
        while candidates := [
            option for option in options[segment] if option.profit > current.profit
        ]:
            best = max(
                candidates,
                key=lambda option: (
                    _marginal_roi(current, option),
                    -option.cost,
                    -option.offer_id,
                ),
            )
            steps.append(
                (_marginal_roi(current, best), segment, best, best.cost - current.cost)
            )
            current = best

    upgrades = []
    for _, segment, option, marginal_cost in sorted(steps, key=lambda step: -step[0]):
        num_upgraded = (
            sizes[segment]
            if marginal_cost <= 0
            else min(sizes[segment], math.floor(budget / marginal_cost))
        )
        upgrades.append(OfferUpgrade(segment, option, num_upgraded))
        budget -= num_upgraded * marginal_cost
        if num_upgraded < sizes[segment]:
            break
    return upgrades


def _marginal_roi(current: OfferOption, candidate: OfferOption) -> float:
    marginal_cost = candidate.cost - current.cost
    return (
        round((candidate.profit - current.profit) / marginal_cost, 9)
        if marginal_cost > 0
        else math.inf
    )


def _option_to_struct(option: OfferOption) -> Column:
    return F.struct(
        F.lit(option.offer_id).cast("long").alias("offer_id"),
        F.lit(option.cost).alias("expected_cost"),
        F.lit(option.profit).alias("expected_profit"),
    )
