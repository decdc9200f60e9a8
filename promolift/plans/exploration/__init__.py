"""Exploratory queries for profiling campaign data and checking the report's intermediate steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.analysis import headline, profiles, segments
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, CONTROL, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import Period
from promolift.functions.labels import (
    activity_label,
    is_in_arms,
    when_arm,
    tier_for_amount,
)
from promolift.functions.money import format_percent, format_reais
from promolift.operators.inference import MEAN_COLUMNS, welch_test
from promolift.operators.shaping import named, sum_or_zero
from promolift.sources.inputs import Inputs


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each order's customer ID, delivery city and amount, excluding personal details."""
    return Inputs(spark, data_dir).orders.select(
        "order_id", "customer_id", "delivery_address_city", AMOUNT_COL
    )


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders eligible for testing: those with a non-null customer ID and amount."""
    return (
        order_amounts(spark, data_dir)
        .filter("customer_id IS NOT NULL")
        .filter(F.col(AMOUNT_COL).isNotNull())
    )


def order_margins(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each order's margin before and after deducting one coupon."""
    margin = F.col(AMOUNT_COL) * campaign.margin
    amounts = Inputs(spark, data_dir).orders.select("order_id", AMOUNT_COL)
    return amounts.withColumns(
        {"margin": margin, "margin_after_coupon": margin - campaign.coupon_value}
    )


def leading_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first item of each order into top-level columns."""
    first_items = Inputs(spark, data_dir).orders.select(
        "order_id", F.get("items", 0).alias("item")
    )
    return first_items.select(
        "order_id", "item.name", "item.quantity", "item.unit_price"
    )


def merchant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ID and state, using the segment reports' column names."""
    return profiles.get_merchant_locations(Inputs(spark, data_dir).merchants)


def merchant_tiers(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Assign each merchant a tier based on its declared average ticket."""
    tier = tier_for_amount(F.col("average_ticket"), campaign)
    return Inputs(spark, data_dir).merchants.select(
        "id", "average_ticket", tier.alias("tier")
    )


def declared_and_real_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's actual average order amount with its declared average ticket."""
    data = Inputs(spark, data_dir)
    actual = (
        data.orders.groupBy("merchant_id")
        .agg(F.avg(AMOUNT_COL).alias("real_ticket"))
        .alias("sold")
    )
    declared = data.merchants.select("id", "average_ticket").alias("register")
    return actual.join(
        declared, F.col("sold.merchant_id") == F.col("register.id"), "left"
    ).drop(F.col("register.id"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's activity segment from its ``active`` flag."""
    return Inputs(spark, data_dir).consumers.select(
        "customer_id", activity_label(F.col("active")).alias("activity")
    )


def account_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's lifetime order count and spend, with 0 for accounts that have no orders."""
    data = Inputs(spark, data_dir)
    totals = profiles.with_order_totals(data.consumers, data.orders, lifetime=Period())
    return totals.select("customer_id", "lifetime_orders", "lifetime_spend")


def top_spenders(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the top customers by lifetime spend, who have the most influence on any mean."""
    totals = profiles.aggregate_order_totals(
        Inputs(spark, data_dir).orders, lifetime=Period()
    )
    top_customers = totals.orderBy(
        F.desc_nulls_last("lifetime_cents"), "customer_id"
    ).limit(top)
    return top_customers.selectExpr(
        "customer_id", "lifetime_orders", "lifetime_cents / 100 AS lifetime_spend"
    )


def orders_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its arm and its account's language and ``active`` flag (null if unmatched)."""
    return _orders_with_account(Inputs(spark, data_dir), "language", "active")


def orders_with_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its arm and its merchant's city and price range (null if unmatched)."""
    data = Inputs(spark, data_dir)
    merchants = data.merchants.select("id", "merchant_city", "price_range")
    enriched = headline.enrich_orders(
        data.orders, data.assignments, merchants=merchants
    )
    return enriched.select(
        "order_id", "is_target", "merchant_id", "merchant_city", "price_range"
    )


def target_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the target arm."""
    data = Inputs(spark, data_dir)
    with_arms = headline.enrich_orders(data.orders, data.assignments)
    return with_arms.filter(is_in_arms(TARGET)).select(
        "order_id", "customer_id", AMOUNT_COL
    )


def order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order with its arm and activity segment. Unmatched accounts are treated as inactive."""
    enriched = _orders_with_account(Inputs(spark, data_dir), "active")
    return enriched.withColumn("activity", activity_label(F.col("active"))).drop(
        "active"
    )


def order_tiers(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Assign each order a tier based on its amount."""
    tier = tier_for_amount(F.col(AMOUNT_COL), campaign)
    return Inputs(spark, data_dir).orders.select(
        "order_id", "customer_id", AMOUNT_COL, tier.alias("tier")
    )


def order_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each order with its merchant's state."""
    data = Inputs(spark, data_dir)
    return profiles.with_merchant_location(data.orders, data.merchants).select(
        "order_id", "customer_id", "location"
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows after the join to arm assignments, in total and in the target arm."""
    counts = named(
        joined_rows=sum_or_zero("orders"),
        target_rows=sum_or_zero(when_arm(TARGET, "orders")),
    )
    return _aggregate_with_arms(Inputs(spark, data_dir)).agg(*counts)


def control_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control arm's average ticket, the baseline order value without a coupon."""
    return (
        _aggregate_with_arms(Inputs(spark, data_dir))
        .filter(is_in_arms(CONTROL))
        .agg(_avg_ticket())
    )


def arm_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignment rows for each distinct arm label."""
    return (
        Inputs(spark, data_dir)
        .assignments.groupBy("is_target")
        .agg(F.count("*").alias("assigned"))
    )


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buyer and assigned arm."""
    data = Inputs(spark, data_dir)
    return (
        data.orders.select("customer_id")
        .distinct()
        .join(data.assignments.distinct(), "customer_id", "left")
    )


def arm_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignment rows and distinct buyers per arm, with 0 for an arm that has no buyers."""
    buyers = (
        distinct_buyers(spark, data_dir)
        .groupBy("is_target")
        .agg(F.count("*").alias("buyers"))
    )
    return (
        arm_spellings(spark, data_dir)
        .join(buyers, "is_target", "left")
        .fillna(0, "buyers")
    )


def buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of buyers per delivery state."""
    by_state = Inputs(spark, data_dir).orders.groupBy("delivery_address_state")
    return by_state.agg(F.count_distinct("customer_id").alias("buyers"))


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, total sales and average ticket per ordering channel and arm."""
    agg_exprs = named(order_count=F.sum("identified"), total_sales=F.sum("sales"))
    totals = _aggregate_with_arms(Inputs(spark, data_dir), "origin_platform")
    return totals.groupBy("origin_platform", "is_target").agg(*agg_exprs, _avg_ticket())


def channel_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the average ticket per ordering channel into one column per arm."""
    by_channel = channel_sales(spark, data_dir).groupBy("origin_platform")
    return by_channel.pivot("is_target", list(ARMS)).agg(F.first("avg_ticket"))


def channel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, non-null amounts and non-null customer IDs per ordering channel."""
    counts = named(
        priced=F.count_if(F.isnotnull(AMOUNT_COL)),
        identified=F.count_if(F.isnotnull("customer_id")),
    )
    return (
        Inputs(spark, data_dir)
        .orders.groupBy("origin_platform")
        .agg(F.count("*").alias("order_count"), *counts)
    )


def merchant_coupon_cover(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the coupon as a percentage of each merchant's average ticket, and whether the margin covers it."""
    ticket = F.col("avg_ticket")
    tickets = (
        Inputs(spark, data_dir)
        .orders.groupBy("merchant_id")
        .agg(F.avg(AMOUNT_COL).alias("avg_ticket"))
    )
    return tickets.withColumns(
        {
            "coupon_percent": F.try_divide(F.lit(campaign.coupon_value), ticket) * 100,
            "covered": ticket * campaign.margin > campaign.coupon_value,
        }
    )


def printed_conversion(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Format each arm's conversion rate and coupon cost (at one coupon per buyer) as display strings."""
    data = Inputs(spark, data_dir)
    return headline.compute_conversion_by_arm(
        data.orders, data.assignments, {"campaign": campaign.during}
    ).select(
        "is_target",
        format_percent(F.col("conversion_rate")).alias("conversion"),
        format_reais(F.col("converted") * float(campaign.coupon_value)).alias(
            "coupon_cost"
        ),
    )


def merchant_moments(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the count, mean and sample variance of campaign order amounts per merchant and arm."""
    data = Inputs(spark, data_dir)
    return segments.merchant_moments(data.orders, data.assignments, campaign)


def merchant_arm_moments(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Pivot each merchant's moments by arm, with nulls for an arm that has no orders."""
    return segments.pivot_arms(
        merchant_moments(spark, data_dir, campaign), ["merchant_id"]
    )


def merchant_ticket_gaps(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute each merchant's absolute difference in mean ticket between arms, with its standard error."""
    target_se, control_se = (
        F.sqrt(F.col(f"{arm}_var") / F.col(f"{arm}_n")) for arm in ARMS
    )
    return merchant_arm_moments(spark, data_dir, campaign).select(
        "merchant_id",
        F.abs(F.col("target_mean") - F.col("control_mean")).alias("gap_size"),
        F.sqrt(F.pow(target_se, 2) + F.pow(control_se, 2)).alias("std_error"),
    )


def merchant_ticket_tests(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run Welch's t-test on each merchant's moments and return unadjusted p-values."""
    tests = welch_test(merchant_arm_moments(spark, data_dir, campaign))
    return tests.select("merchant_id", "t_stat", "dof", "p_value")


def segments_by_p_value(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return all testable order segments, sorted by ascending p-value."""
    tests = segments.run_amount_tests(
        segments.summarize_by_order_segment(*Inputs(spark, data_dir).star, campaign)
    )
    testable = tests.dropna(subset="t_stat").select(
        *segments.SEGMENT_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )
    return testable.orderBy("p_value", *segments.SEGMENT_COLUMNS)


def _orders_with_account(data: Inputs, *columns: str) -> DataFrame:
    enriched = headline.enrich_orders(
        data.orders, data.assignments, data.consumers.select("customer_id", *columns)
    )
    return enriched.select("order_id", "customer_id", "is_target", *columns)


def _aggregate_with_arms(data: Inputs, *group_cols: str) -> DataFrame:
    """Pre-aggregate orders, then join to assignments. Gives the same totals as an order-level join."""
    return profiles.join_totals_to_assignments(
        profiles.aggregate_buyer_totals(data.orders, *group_cols), data.assignments
    )


def _avg_ticket() -> Column:
    return F.try_divide(F.sum("sales"), F.sum("priced")).alias("avg_ticket")
