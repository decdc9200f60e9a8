"""Interpretable coupon targeting rules from an honest uplift tree (Athey and Imbens, 2016).

The tree is trained on 75% of the members and evaluated on the rest. Searching over many rules finds large
lifts by chance, and only the holdout metrics are free of that selection bias.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, Campaign
from promolift.functions.dates import days_before
from promolift.functions.hashing import is_held_out
from promolift.functions.labels import when_arm
from promolift.operators.inference import (
    RATE_COLUMNS,
    SIZE_COLUMNS,
    arm_counts,
    proportion_test,
)
from promolift.operators.shaping import named
from promolift.sources.storage import materialize

# A rule is a root-to-leaf path of (predicate, truth value) pairs.
Rule = tuple[tuple[str, bool], ...]

ROOT_RULE_LABEL = "everyone"
IS, AT_LEAST = " is ", " >= "


def find_responsive_segments(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    max_depth: int = 3,
    min_per_arm: int = 50,
    min_z: float = 2.5,
) -> DataFrame:
    """Split members into segments that differ in conversion lift, each described by a ``rule``.

    ``place`` ranks the segments by ``training_lift``. Arm sizes, rates, ``lift`` and the significance test are
    computed on the holdout set.

    Args:
        max_depth: Maximum number of predicates in a rule.
        min_per_arm: Minimum number of training members per arm in a segment.
        min_z: Minimum difference between two lifts, in standard errors, required to split a segment.
    """
    examples = materialize(
        _build_member_features(orders, assignments, consumers, campaign)
    )
    leaves: list[Rule] = []
    frontier: list[Rule] = [()]
    while frontier and len(frontier[0]) < max_depth:
        splits = _find_best_splits(
            examples.filter("NOT held_out"), frontier, min_per_arm, min_z
        )
        leaves += [rule for rule in frontier if rule not in splits]
        frontier = [
            (*rule, (predicate, is_true))
            for rule, predicate in splits.items()
            for is_true in (True, False)
        ]

    held_out = F.col("held_out")
    train_label = F.when(~F.col("held_out"), F.col("converted").cast("int"))
    train_target_rate, train_control_rate = (
        F.avg(when_arm(arm, train_label)) for arm in ARMS
    )
    segments = examples.groupBy(
        _matching_rule_description(leaves + frontier).alias("rule")
    ).agg(
        *named(
            members=F.count("*"), training_lift=train_target_rate - train_control_rate
        ),
        *arm_counts("n", held_out),
        *arm_counts("hits", held_out & F.col("converted")),
    )
    # An unpartitioned window is safe here: there are at most 2^max_depth segments to rank.
    ranked = segments.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("training_lift"), "rule"))
    )
    lift_expr = "target_rate - control_rate AS lift"
    return proportion_test(ranked).selectExpr(
        "place",
        "rule",
        "members",
        "training_lift",
        *SIZE_COLUMNS,
        *RATE_COLUMNS,
        lift_expr,
        "z_stat",
        "p_value",
    )


def _build_member_features(
    orders: DataFrame, assignments: DataFrame, consumers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return each member with the predicates (``statements``) they satisfied at the start of the campaign.

    A null average order value or account age is treated as low, and no prior orders as infinite idle time.
    The account's active flag is excluded to avoid leakage: it dates from the export, so the coupon may have changed it.
    """
    start = campaign.start
    idle_days = F.coalesce(days_before(start, "earlier_last_at"), F.lit(float("inf")))
    numeric_features = {
        "earlier orders": (F.col("earlier_orders"), (1, 2, 3, 5, 10)),
        "earlier ticket": (
            F.col("earlier_ticket"),
            (campaign.silver_from, campaign.gold_from),
        ),
        "days since last order": (idle_days, (8, 15, 31)),
        "account age in days": (days_before(start, "created_at"), (90, 365, 730)),
    }
    predicates = [
        F.concat(F.lit(feature + IS), F.upper(F.trim(feature)))
        for feature in ("state", "channel", "language")
    ]
    for feature, (value, thresholds) in numeric_features.items():
        predicates += [
            F.when(value >= threshold, f"{feature}{AT_LEAST}{threshold:g}")
            for threshold in thresholds
        ]
    latest_values = named(
        state=profiles.latest_value_before(start, "delivery_address_state"),
        channel=profiles.latest_value_before(start, "origin_platform"),
    )
    return (
        profiles.build_member_profiles(orders, assignments, campaign, *latest_values)
        .join(
            consumers.select("customer_id", "created_at", "language"),
            "customer_id",
            "left",
        )
        .select(
            "is_target",
            *named(held_out=is_held_out(), converted=F.col("campaign_orders") > 0),
            F.array_distinct(
                F.array_compact(F.array(F.lit(ROOT_RULE_LABEL), *predicates))
            ).alias("statements"),
        )
    )


def _find_best_splits(
    train_df: DataFrame, rules: list[Rule], min_per_arm: int, min_z: float
) -> dict[Rule, str]:
    """Return the predicate with the most significant lift difference for each splittable rule, in a single pass."""
    inside_counts = (
        train_df.withColumn("rule", _matching_rule_description(rules))
        .dropna(subset="rule")
        .withColumn("statement", F.explode("statements"))
        .groupBy("rule", "statement")
        .agg(*arm_counts("inside_n"), *arm_counts("inside_hits", F.col("converted")))
    )
    outside_cols = {}
    for name in inside_counts.drop("rule", "statement").columns:
        rule_total = F.max(
            F.when(F.col("statement") == ROOT_RULE_LABEL, F.col(name))
        ).over(Window.partitionBy("rule"))
        outside_cols[name.replace("inside", "outside")] = rule_total - F.col(name)

    cell_signs = {
        "target_inside": 1,
        "control_inside": -1,
        "target_outside": -1,
        "control_outside": 1,
    }
    rates = {cell: F.expr(f"try_divide({cell}_hits, {cell}_n)") for cell in cell_signs}
    contrast = sum(sign * rates[cell] for cell, sign in cell_signs.items())
    variance = sum(
        F.try_divide(rate * (1 - rate), f"{cell}_n") for cell, rate in rates.items()
    )
    best_splits = (
        inside_counts.withColumns(outside_cols)
        .withColumn("z", F.try_divide(F.abs(contrast), F.sqrt(variance)))
        .filter(
            (F.least(*(f"{cell}_n" for cell in cell_signs)) >= min_per_arm)
            & (F.col("z") >= min_z)
        )
        .groupBy("rule")
        .agg(F.max(F.struct("z", "statement"))["statement"])
    )
    # Safe to collect: at most one row per rule.
    split_by_rule = dict(best_splits.collect())
    return {
        rule: split_by_rule[_describe_rule(rule)]
        for rule in rules
        if _describe_rule(rule) in split_by_rule
    }


def _describe_rule(rule: Rule) -> str:
    """Format a rule as text. A later bound on a feature is tighter, so it replaces an earlier one in the same direction."""
    clauses = {}
    for predicate, is_true in rule:
        negation = (
            predicate.replace(IS, " is not ", 1)
            if IS in predicate
            else predicate.replace(AT_LEAST, " < ")
        )
        clause_key = predicate if IS in predicate else predicate.partition(AT_LEAST)[0]
        clauses[clause_key, is_true] = predicate if is_true else negation
    return " and ".join(clauses.values()) or ROOT_RULE_LABEL


def _matching_rule_description(rules: list[Rule]) -> Column:
    """Return the description of the rule each member matches, or null if none of ``rules`` match."""

    def matches_rule(rule: Rule) -> Column:
        return reduce(
            and_,
            (
                F.array_contains("statements", predicate) == is_true
                for predicate, is_true in rule
            ),
            F.lit(True),
        )

    return F.coalesce(
        *(F.when(matches_rule(rule), _describe_rule(rule)) for rule in rules)
    )
