"""Experiment membership and per-customer order aggregates, shared by most analyses.

The assignment table is read in one of two ways:

* ``listings`` preserves duplicate counts, as a plain join would: a customer assigned twice counts twice.
  The headline report and the order segments use this.
* ``members`` deduplicates customers and drops those assigned to both arms. All other analyses use this.

Orders are aggregated by customer before joining, so partial aggregation reduces a skewed customer key to one
row per input partition before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.campaign import ARMS, CONTROL, TARGET, Campaign
from promolift.functions.dates import Period
from promolift.functions.labels import activity_label, is_in_arms, tier_for_mean_ticket
from promolift.functions.money import cents
from promolift.operators.joins import lookup

AMOUNT_COL = "order_total_amount"


def listings(assignments: DataFrame) -> DataFrame:
    """Count the assignment rows per non-null ``customer_id`` and raw ``is_target`` value, as ``copies``."""
    valid_assignments = assignments.dropna(subset="customer_id")
    return valid_assignments.groupBy("customer_id", "is_target").agg(
        F.count("*").alias("copies")
    )


def members(assignments: DataFrame) -> DataFrame:
    """Return one row per customer assigned to exactly one of the two arms, with that arm as ``is_target``."""
    return (
        assignments.filter(f"customer_id IS NOT NULL AND is_target IN {ARMS}")
        .groupBy("customer_id")
        .agg(*(F.expr(f"bool_or(is_target = '{arm}') AS in_{arm}") for arm in ARMS))
        .filter("in_target <> in_control")
        .selectExpr(
            "customer_id", f"if(in_target, '{TARGET}', '{CONTROL}') AS is_target"
        )
    )


def get_arm_size_columns(assignments: DataFrame) -> dict[str, Column]:
    """Return the member counts ``target_n`` and ``control_n`` as scalar subquery columns for any DataFrame."""
    arm_counts = F.struct(*(F.count_if(is_in_arms(arm)).alias(arm) for arm in ARMS))
    arm_sizes = members(assignments).agg(arm_counts).scalar()
    return {f"{arm}_n": arm_sizes[arm] for arm in ARMS}


def get_member_orders(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the orders placed by experiment members, with each customer's ``is_target``."""
    return lookup(orders, members(assignments), "customer_id", how="inner")


def get_merchant_locations(merchants: DataFrame) -> DataFrame:
    """Return each ``merchant_id`` with the merchant's state as ``location``."""
    return merchants.selectExpr("id AS merchant_id", "merchant_state AS location")


def with_merchant_location(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the ``location`` of each row's merchant, or null if it is unknown."""
    return lookup(df, get_merchant_locations(merchants), "merchant_id")


def aggregate_buyer_totals(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate all-time order totals by customer and ``group_cols``, including the null customer.

    The totals are ``orders`` (row count), ``identified`` (rows with an order id), ``priced`` (rows with an
    amount), ``sales`` (sum of amounts) and ``ticket`` (mean amount, exact when all amounts are equal).
    """
    agg_exprs = (
        "count(*) AS orders",
        "count(order_id) AS identified",
        f"count({AMOUNT_COL}) AS priced",
        f"sum({AMOUNT_COL}) AS sales",
        f"if(min({AMOUNT_COL}) = max({AMOUNT_COL}), min({AMOUNT_COL}), avg({AMOUNT_COL})) AS ticket",
    )
    return orders.groupBy("customer_id", *group_cols).agg(*map(F.expr, agg_exprs))


def join_totals_to_assignments(
    buyer_totals: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Left-join the output of ``aggregate_buyer_totals`` to each arm the buyer is assigned to.

    Unassigned buyers get a null arm. Counts and sums are multiplied by the number of matching assignment rows.
    """
    scaled_cols = {
        name: F.expr(f"{name} * coalesce(copies, 1)")
        for name in ("orders", "identified", "priced", "sales")
    }
    return buyer_totals.join(listings(assignments), "customer_id", "left").withColumns(
        scaled_cols
    )


def aggregate_order_totals(
    orders: DataFrame, *extra: Column, **periods: Period
) -> DataFrame:
    """Aggregate orders into one row per customer, reading only the time range spanned by ``periods``.

    Each period produces six columns prefixed with its name: ``_orders`` (row count), ``_priced`` (rows with
    an amount), ``_spend`` (sum of amounts), ``_cents`` (exact sum in cents), ``_ticket`` (mean amount) and
    ``_last_at`` (latest order time). Spark prunes the unused ones. ``extra`` aggregates are computed over
    the whole time range.
    """
    agg_templates = {
        "orders": "count(*) {rows}",
        "priced": "count({amount}) {rows}",
        "spend": "sum({amount}) {rows}",
        "cents": "sum(amount_cents) {rows}",
        # The mean of equal amounts must be exact, or statistical tests would treat rounding error as variance.
        "ticket": "if(min({amount}) {rows} = max({amount}) {rows}, min({amount}) {rows}, avg({amount}) {rows})",
        "last_at": "max(order_created_at) {rows}",
    }
    aggregates = (
        F.expr(
            template.format(
                amount=AMOUNT_COL, rows=f"FILTER (WHERE {period.condition()})"
            )
            + f" AS {name}_{metric}"
        )
        for name, period in periods.items()
        for metric, template in agg_templates.items()
    )
    orders_in_range = orders.filter(
        f"customer_id IS NOT NULL AND {Period.spanning(periods.values()).condition()}"
    )
    return (
        orders_in_range.withColumn("amount_cents", cents(F.col(AMOUNT_COL)))
        .groupBy("customer_id")
        .agg(*aggregates, *extra)
    )


def with_order_totals(
    customers: DataFrame, orders: DataFrame, *extra: Column, **periods: Period
) -> DataFrame:
    """Left-join ``aggregate_order_totals`` to a one-row-per-customer table. Counts and sums are 0 for non-buyers."""
    additive_cols = [
        f"{name}_{metric}"
        for name in periods
        for metric in ("orders", "priced", "spend", "cents")
    ]
    return customers.join(
        aggregate_order_totals(orders, *extra, **periods), "customer_id", "left"
    ).fillna(0, additive_cols)


def with_segments(
    customers: DataFrame,
    orders: DataFrame,
    cutoff: date,
    campaign: Campaign,
    /,
    *extra: Column,
    **periods: Period,
) -> DataFrame:
    """Add each customer's ``activity`` and ``tier`` as of ``cutoff``.

    Also adds the order totals before ``cutoff`` as ``earlier_*``, and the totals for each of ``periods``.
    """
    totals = with_order_totals(
        customers, orders, *extra, earlier=Period(end=cutoff), **periods
    )
    return totals.withColumns(
        {
            "activity": activity_label(
                campaign.recent(cutoff).holds("earlier_last_at")
            ),
            "tier": tier_for_mean_ticket("earlier_cents", "earlier_priced", campaign),
        }
    )


def build_member_outcomes(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return every member, including non-buyers, with their campaign order totals as ``campaign_*``."""
    return with_order_totals(members(assignments), orders, campaign=campaign.during)


def build_member_profiles(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign, *extra: Column
) -> DataFrame:
    """Return the ``build_member_outcomes`` columns plus each member's pre-campaign order totals and segments."""
    return with_campaign_profile(members(assignments), orders, campaign, *extra)


def with_campaign_profile(
    customers: DataFrame, orders: DataFrame, campaign: Campaign, *extra: Column
) -> DataFrame:
    """Add the segments as of the campaign start, ``earlier_*`` and ``campaign_*``, in one pass over the orders."""
    return with_segments(
        customers, orders, campaign.start, campaign, *extra, campaign=campaign.during
    )


def latest_value_before(cutoff: date, column: str) -> Column:
    """Return an aggregate for a column's latest non-null value in orders before ``cutoff``.

    Ties on order time resolve to the smallest value.
    """
    is_candidate = Period(end=cutoff).holds() & F.col(column).isNotNull()
    return F.min(
        F.when(is_candidate, F.struct(-F.unix_micros("order_created_at"), column))
    )[column]


def sum_discounts_by(redemptions: DataFrame, key_col: str) -> DataFrame:
    """Return the total ``discount`` per non-null value of ``key_col``, deduplicating redelivered log rows."""
    deduplicated = (
        redemptions.select("redemption_id", key_col, "discount_amount")
        .dropna()
        .distinct()
    )
    return deduplicated.groupBy(key_col).agg(F.sum("discount_amount").alias("discount"))
