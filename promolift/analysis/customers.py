"""Per-customer segmentations that other teams can join to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.campaign import (
    ACTIVE,
    ARMS,
    BRONZE,
    DEFAULT_CAMPAIGN,
    INACTIVE,
    Campaign,
)
from promolift.functions.dates import days_before, utc_date
from promolift.functions.labels import is_in_arms, tier_for_mean_ticket
from promolift.functions.money import cents
from promolift.operators.components import connected_components, link_by_shared_value
from promolift.operators.joins import lookup
from promolift.operators.quantiles import value_at_position, compute_cumulative_counts
from promolift.operators.running import with_row_number
from promolift.operators.shaping import named, stack_cases
from promolift.sources.storage import materialize


def recency(
    consumers: DataFrame, orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return each account's last pre-campaign order time and whether it is recent enough to count as active."""
    segmented = profiles.with_segments(
        consumers.select("customer_id"), orders, campaign.start, campaign
    )
    return segmented.selectExpr(
        "customer_id", "earlier_last_at AS last_order_at", "activity"
    )


def compute_historical_tier(
    consumers: DataFrame, orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each account's pre-campaign average ticket and tier. Both are null without order history."""
    segmented = profiles.with_segments(
        consumers.select("customer_id"), orders, campaign.start, campaign
    )
    return segmented.selectExpr(
        "customer_id",
        "earlier_priced AS priced_orders",
        "try_divide(earlier_cents, 100 * earlier_priced) AS avg_ticket",
        "tier",
    )


def segment_history(
    orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Build an SCD Type 2 history of each buyer's activity and tier, as [``valid_from``, ``valid_to``) intervals.

    Consecutive intervals with the same segment are merged. The segment on a date depends only on earlier dates'
    orders, so a history starts the day after the first order. The last interval has a null ``valid_to``. Orders
    are pre-aggregated by day, so the window functions process at most two rows per customer and day.
    """
    daily_totals = (
        orders.dropna(subset=["customer_id", "order_created_at"])
        .groupBy("customer_id", utc_date().alias("day"))
        .agg(
            *named(
                priced=F.count(profiles.AMOUNT_COL),
                cents=F.sum(cents(F.col(profiles.AMOUNT_COL))),
            )
        )
    )
    day_window, interval_window = (
        Window.partitionBy("customer_id").orderBy(name)
        for name in ("day", "valid_from")
    )
    running_totals = {
        name: F.sum(name).over(day_window) for name in ("priced", "cents")
    }
    transitions = {
        ACTIVE: {"valid_from": F.date_add("day", 1)},
        INACTIVE: {"valid_from": F.date_add("day", campaign.recent_days + 1)},
    }
    segment = F.struct("activity", "tier")
    return (
        daily_totals.withColumns(
            {**running_totals, "next_day": F.lead("day").over(day_window)}
        )
        .select(
            "*",
            tier_for_mean_ticket("cents", "priced", campaign).alias("tier"),
            stack_cases("activity", transitions),
        )
        .filter("next_day IS NULL OR valid_from <= next_day")
        .withColumn(
            "continues", segment.eqNullSafe(F.lag(segment).over(interval_window))
        )
        .filter("NOT continues")
        .select(
            "customer_id",
            "valid_from",
            F.lead("valid_from").over(interval_window).alias("valid_to"),
            "activity",
            "tier",
        )
    )


def summarize_buyer_behaviour(
    orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Summarize each buyer's order frequency, recency and most used channel.

    Ties between channels resolve to the first in code point order.
    """
    dated_orders = orders.filter(
        F.col("customer_id").isNotNull() & campaign.to_date.holds()
    ).withColumn("day", utc_date())
    # Grouping sets count each customer's orders by day and, separately, by channel in a single pass.
    order_counts = dated_orders.groupingSets(
        [["customer_id", "day"], ["customer_id", "origin_platform"]],
        "customer_id",
        "day",
        "origin_platform",
    ).agg(F.count("*").alias("uses"))
    channel_sort_key = F.when(
        F.isnotnull("origin_platform"), F.struct(-F.col("uses"), "origin_platform")
    )
    return order_counts.groupBy("customer_id").agg(
        F.sum(F.when(F.isnotnull("day"), F.col("uses"))).alias("order_count"),
        F.count("day").alias("order_days"),
        F.try_divide(F.datediff(F.max("day"), F.min("day")), F.count("day") - 1).alias(
            "mean_gap_days"
        ),
        F.datediff(F.lit(campaign.as_of), F.max("day")).alias("days_since_last"),
        F.min(channel_sort_key)["origin_platform"].alias("preferred_channel"),
    )


def compute_rfm_scores(
    orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN, num_bins: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``num_bins`` on recency, frequency and monetary value (RFM).

    A score is 1 + floor(num_bins * w / n), where w of the n buyers have a strictly worse value. Equal values
    get the same score, so it is enough to compute the exact quantile cutoffs and compare against them.
    """
    buyers = materialize(
        profiles.aggregate_order_totals(orders, past=campaign.to_date).select(
            "customer_id",
            days_before(campaign.as_of, "past_last_at").alias("recency_days"),
            F.col("past_orders").alias("order_count"),
            F.coalesce("past_cents", F.lit(0)).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days").cast("long"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend_cents"),
    }
    unpivoted = buyers.select(
        stack_cases(
            "score", {score: {"merit": metric} for score, metric in metrics.items()}
        )
    )
    cutoff_aggs = (
        value_at_position("merit", F.ceil(F.col("reached_overall") * i / num_bins))
        for i in range(1, num_bins)
    )
    cutoffs_df = (
        compute_cumulative_counts(unpivoted, "merit", by=["score"])
        .groupBy("score")
        .agg(F.array(*cutoff_aggs))
    )
    # Safe to collect: at most three rows, one per score.
    cutoffs = dict(cutoffs_df.collect())
    scores = {
        score: sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
            F.lit(1),
        )
        for score, metric in metrics.items()
    }
    return buyers.select(
        "customer_id",
        "recency_days",
        "order_count",
        *named(total_spend=F.col("spend_cents") / 100, **scores),
    )


def select_next_audience(
    consumers: DataFrame, orders: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Rank the accounts currently in the lowest tier by mailing ``priority``: inactive first, then most orders."""
    audience = (
        profiles.with_segments(
            consumers.select("customer_id"), orders, campaign.as_of, campaign
        )
        .filter(F.col("tier") == BRONZE)
        .selectExpr(
            "customer_id",
            "earlier_cents / (100 * earlier_priced) AS avg_ticket",
            "earlier_orders AS order_count",
            "earlier_last_at AS last_order_at",
            "activity",
        )
    )
    return with_row_number(
        audience,
        [F.col("activity") == ACTIVE, F.desc("order_count"), "customer_id"],
        "priority",
    )


def flag_linked_accounts(
    consumers: DataFrame, orders: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the output of ``group_linked_accounts``, flagging groups that have accounts in both arms.

    Large groups suggest coupon farming. A group with ``mixed_arms`` is one person or household assigned
    to both arms, which contaminates the test.
    """
    accounts = group_linked_accounts(consumers, orders)
    assigned_accounts = profiles.listings(assignments.filter(is_in_arms(*ARMS))).join(
        accounts.drop("group_size"), "customer_id"
    )
    has_mixed_arms = F.least(*(F.bool_or(is_in_arms(arm)) for arm in ARMS)).alias(
        "mixed_arms"
    )
    flagged = lookup(
        accounts, assigned_accounts.groupBy("group_id").agg(has_mixed_arms), "group_id"
    ).fillna({"mixed_arms": False})
    return flagged.select(*accounts.columns, "mixed_arms")


def group_linked_accounts(consumers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group accounts that share a tax id (CPF) or phone number, directly or transitively.

    Every account in either table gets a ``group_id`` (the lowest ``customer_id`` in its group) and a ``group_size``.
    """
    cpf_tokens = orders.dropna(subset="customer_id").selectExpr(
        "customer_id", "if(cpf <> '', 'cpf ' || cpf, NULL) AS token"
    )
    # Prefix the area code's length so that area 1, number 23 does not collide with area 12, number 3.
    phone_tokens = consumers.selectExpr(
        "customer_id",
        """if(customer_phone_area <> '' AND customer_phone_number <> '',
              'phone ' || length(customer_phone_area) || ' ' || customer_phone_area || customer_phone_number,
              NULL) AS token""",
    )
    tokens = materialize(cpf_tokens.distinct().unionByName(phone_tokens))
    components = connected_components(
        link_by_shared_value(tokens, "customer_id", "token")
    )

    with_root = (
        tokens.select("customer_id")
        .distinct()
        .join(components, F.col("customer_id") == F.col("node"), "left")
    )
    accounts = materialize(
        with_root.select(
            "customer_id", F.coalesce("root", "customer_id").alias("group_id")
        )
    )
    group_sizes = accounts.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return materialize(
        lookup(accounts, group_sizes, "group_id").select(
            "customer_id", "group_id", "group_size"
        )
    )
