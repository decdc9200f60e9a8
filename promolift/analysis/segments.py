"""Analyze the coupon's effect by customer and order segment.

An order segment is a combination of ``activity`` (the account's flag), ``tier`` (based on the order amount) and
``location`` (the merchant's state). Orders are segmented at one of two grains:

* ``summarize_by_order_segment`` labels each order once, from its own values.
* ``summarize_by_crossed_segment`` gives each order every tier and every location among its customer's orders,
  reproducing the fan-out of joining three per-order label tables on the customer. A customer's k orders then
  count k^3 times, so frequent buyers dominate and p-values are far too small. Use it to reconcile with reports
  built that way.

Both return summary statistics of the amounts per customer, arm and segment, which feed the KPIs and tests.
At either grain the tier depends on the amount being tested; ``compute_lift_by_precampaign_segment`` avoids this bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.headline import enrich_orders
from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, INACTIVE, TIERS, Campaign
from promolift.functions.distributions import chi_square_p_value
from promolift.functions.labels import activity_label, is_in_arms, tier_for_amount
from promolift.operators.inference import (
    MEAN_COLUMNS,
    SIZE_COLUMNS,
    arm_moments,
    compare_means,
    sample_variance,
    welch_test,
)
from promolift.operators.joins import lookup
from promolift.operators.multiple_testing import with_q_values
from promolift.operators.shaping import named, pad_groups, stack_cases
from promolift.operators.summaries import (
    SUMMARY_COLUMNS,
    pooled_arm_moments,
    pool_over_window,
    replicate_summaries,
    summarize,
)

SEGMENT_COLUMNS = ["activity", "tier", "location"]
MEMBER_SEGMENT_COLUMNS = ["activity", "tier", "state"]

# P-values below this are close to double-precision underflow and cannot be compared reliably.
MIN_P_VALUE = 1e-300


def label_orders(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Return each order with its arm, three segment labels and amount, repeated for each matching assignment row."""
    dimension_tables = consumers.select("customer_id", "active"), merchants.select(
        "id", "merchant_state"
    )
    return enrich_orders(orders, assignments, *dimension_tables).select(
        "order_id",
        "customer_id",
        "is_target",
        activity_label(F.col("active")).alias("activity"),
        tier_for_amount(F.col(AMOUNT_COL), campaign).alias("tier"),
        F.col("merchant_state").alias("location"),
        AMOUNT_COL,
    )


def label_orders_crossed(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Return each order once per arm and crossed segment of its customer, with its ``weight`` in that segment."""
    segment_weights = _compute_crossed_segment_weights(
        aggregate_by_customer_location(orders, merchants, campaign),
        assignments,
        consumers,
    )
    labels = segment_weights.select(
        "customer_id", "is_target", *SEGMENT_COLUMNS, F.col("weight").cast("double")
    )
    labeled_orders = lookup(orders, labels, "customer_id").fillna(
        {"activity": INACTIVE, "weight": 1.0}
    )
    return labeled_orders.select(
        "order_id", "customer_id", "is_target", *SEGMENT_COLUMNS, AMOUNT_COL, "weight"
    )


def summarize_by_order_segment(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Summarize amounts per customer, arm and segment, segmenting each order by its own values."""
    aggregates = (
        profiles.with_merchant_location(orders, merchants)
        .groupBy(
            "customer_id",
            tier_for_amount(F.col(AMOUNT_COL), campaign).alias("tier"),
            "location",
        )
        .agg(*summarize(AMOUNT_COL))
    )
    enriched = _join_arms_and_activity(
        aggregates, profiles.listings(assignments), consumers
    )
    return replicate_summaries(enriched, F.coalesce("copies", F.lit(1))).select(
        "customer_id", "is_target", *SEGMENT_COLUMNS, *SUMMARY_COLUMNS
    )


def summarize_by_crossed_segment(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Summarize amounts per customer, arm and segment, as if each customer's labels were cross joined with their orders."""
    return summarize_crossed_from_aggregates(
        aggregate_by_customer_location(orders, merchants, campaign),
        assignments,
        consumers,
    )


def aggregate_by_customer_location(
    orders: DataFrame, merchants: DataFrame, campaign: Campaign, *extra: Column
) -> DataFrame:
    """Return the row count (``location_rows``), per-tier counts and amount summary per customer and location."""
    tier = tier_for_amount(F.col(AMOUNT_COL), campaign)
    return (
        profiles.with_merchant_location(orders, merchants)
        .groupBy(
            "customer_id",
            F.when(F.isnotnull("customer_id"), F.col("location")).alias("location"),
        )
        .agg(
            F.count("*").alias("location_rows"),
            *(F.count_if(tier == label).alias(label) for label in TIERS),
            *summarize(AMOUNT_COL),
            *extra,
        )
    )


def summarize_crossed_from_aggregates(
    location_aggregates: DataFrame, assignments: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Compute the ``summarize_by_crossed_segment`` result from the output of ``aggregate_by_customer_location``."""
    segment_weights = _compute_crossed_segment_weights(
        location_aggregates, assignments, consumers
    )
    return replicate_summaries(segment_weights, F.col("weight")).select(
        "customer_id", "is_target", *SEGMENT_COLUMNS, *SUMMARY_COLUMNS
    )


def kpis(summaries: DataFrame) -> DataFrame:
    """Return customers, sales, mean ticket and priced orders per segment and arm.

    Crossed counts are exact decimals, because a customer with millions of orders would overflow a bigint.
    """
    kpi_exprs = _kpi_aggregates(F.count("customer_id"))
    return summaries.groupBy(*SEGMENT_COLUMNS, "is_target").agg(*named(**kpi_exprs))


def build_kpi_cube(summaries: DataFrame) -> DataFrame:
    """Return both arms' KPIs for every subset of the three segment columns, including subtotals and grand totals.

    ``rolled_up`` is a bitmask of the columns aggregated over: 4 for activity, 2 for tier, 1 for location.
    """
    grouping_sets = [
        ["is_target", *columns]
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for columns in combinations(SEGMENT_COLUMNS, size)
    ]
    kpi_exprs = _kpi_aggregates(F.count_distinct("customer_id"))
    del kpi_exprs["orders_per_100_customers"]
    return (
        summaries.filter(is_in_arms(*ARMS))
        .groupingSets(grouping_sets, "is_target", *SEGMENT_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *named(**kpi_exprs))
        .select("is_target", "rolled_up", *SEGMENT_COLUMNS, *kpi_exprs)
    )


def run_amount_tests(
    summaries: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Run Welch's t-test on order amounts in each segment. Untestable segments are kept, with null results."""
    return welch_test(pooled_arm_moments(summaries, by))


def rank(
    tests: DataFrame, top_n: int = 20, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return the ``top_n`` testable segments by ascending p-value, with their rank in ``place``. P-values are unadjusted."""
    p_value = F.when(F.col("p_value") < MIN_P_VALUE, 0.0).otherwise(F.col("p_value"))
    sort_keys = [
        F.col("p_value"),
        F.round(F.abs("t_stat"), 6).desc(),
        *map(F.asc_nulls_last, by),
    ]
    top_segments = (
        tests.dropna(subset="t_stat")
        .withColumn("p_value", p_value)
        .orderBy(*sort_keys)
        .limit(top_n)
    )
    # This unpartitioned window is safe because its input is limited to top_n rows.
    segment_rank = F.row_number().over(Window.orderBy(*sort_keys))
    return top_segments.select(
        segment_rank.alias("place"), *by, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def compute_delivery_area_kpis(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each arm's KPIs by delivery state and by city within a state. ``area_level`` identifies the grain."""
    area_columns = named(
        state=F.col("delivery_address_state"), city=F.col("delivery_address_city")
    )
    aggregates = orders.groupBy("customer_id", *area_columns).agg(
        *summarize(AMOUNT_COL)
    )
    enriched = aggregates.join(profiles.listings(assignments), "customer_id", "left")
    area_level = F.when(F.grouping("city") == 1, "state").otherwise("city")
    kpi_exprs = _kpi_aggregates(F.count_distinct("customer_id"))
    return (
        replicate_summaries(enriched, F.coalesce("copies", F.lit(1)))
        .groupingSets(
            [["state", "is_target"], ["state", "city", "is_target"]],
            "state",
            "city",
            "is_target",
        )
        .agg(area_level.alias("area_level"), *named(**kpi_exprs))
        .select("area_level", "state", "city", "is_target", *kpi_exprs)
    )


def compute_lift_by_precampaign_segment(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run Welch's t-test on spend per member, by pre-campaign activity, tier and delivery state.

    Segments are fixed before the campaign and include non-buyers, which avoids post-treatment selection bias.
    """
    tests = compare_means(
        _build_precampaign_profiles(orders, assignments, campaign),
        "campaign_spend",
        MEMBER_SEGMENT_COLUMNS,
    )
    return tests.select(
        *MEMBER_SEGMENT_COLUMNS, *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def compute_lift_heterogeneity(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test whether spend lift differs across segments, separately for pre-campaign activity, tier and state.

    One segment being significant and another not does not show that they differ. Cochran's Q (``q_stat``) tests
    this directly, over the testable ``segments``. ``real_share`` (I-squared) is the share of the variation in
    lift not explained by sampling noise. Only target by a segmentation if this share is large.
    """
    segmentations = {name: {"segment": F.col(name)} for name in MEMBER_SEGMENT_COLUMNS}
    lifts = (
        _build_precampaign_profiles(orders, assignments, campaign)
        .select(
            "is_target", "campaign_spend", stack_cases("segmentation", segmentations)
        )
        .groupBy("segmentation", "segment")
        .agg(*arm_moments("campaign_spend"))
        .selectExpr(
            "segmentation",
            "target_mean - control_mean AS lift",
            "try_divide(1, try_divide(target_var, target_n) + try_divide(control_var, control_n)) AS weight",
        )
        .dropna()
    )
    q_stat_sql = "greatest(0D, sum(weight * lift * lift) - pow(sum(weight * lift), 2) / sum(weight))"
    return (
        pad_groups(lifts, segmentation=MEMBER_SEGMENT_COLUMNS)
        .groupBy("segmentation")
        .agg(
            F.count("lift").alias("segments"),
            F.expr("sum(weight * lift) / sum(weight) AS common_lift"),
            F.expr(f"if(count(lift) > 1, {q_stat_sql}, NULL) AS q_stat"),
        )
        .selectExpr(
            "*",
            "if(q_stat <= segments - 1, 0D, 1 - (segments - 1) / q_stat) AS real_share",
        )
        .withColumn("p_value", chi_square_p_value("q_stat", "segments - 1"))
    )


def merchant_moments(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return ``n``, ``mean`` and sample ``var`` of members' campaign order amounts per merchant and arm."""
    priced_orders = orders.filter(campaign.during.holds()).dropna(
        subset=["merchant_id", AMOUNT_COL]
    )
    return (
        profiles.get_member_orders(priced_orders, assignments)
        .groupBy("merchant_id", "is_target")
        .agg(
            *named(
                n=F.count("*"),
                mean=F.avg(AMOUNT_COL),
                var=sample_variance(F.col(AMOUNT_COL)),
            )
        )
    )


def pivot_arms(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot each group's ``n``, ``mean`` and ``var`` into ``<arm>_<moment>`` columns, which are null for a missing arm."""
    moment_exprs = (F.first(moment).alias(moment) for moment in ("n", "mean", "var"))
    return moments.groupBy(*by).pivot("is_target", list(ARMS)).agg(*moment_exprs)


def run_merchant_tests(moments: DataFrame) -> DataFrame:
    """Run Welch's t-test per merchant, with a ``q_value`` that corrects for multiple testing."""
    tests = welch_test(pivot_arms(moments, ["merchant_id"]).fillna(0, SIZE_COLUMNS))
    return with_q_values(
        tests.select(
            "merchant_id", *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "dof", "p_value"
        )
    )


def _compute_crossed_segment_weights(
    location_aggregates: DataFrame, assignments: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Return the summary of all a customer's amounts and its ``weight``, per customer, arm and crossed segment.

    The k^3 rows are never materialized. Within a segment, each of a customer's amounts occurs once for every pair
    of their rows in that tier and their rows in that location, so the weight is the product of those counts.
    Orders with a null customer count once, with a null tier and location.
    """
    has_customer_id = F.col("customer_id").isNotNull()
    # Each window partition holds one row per merchant state, or per arm, regardless of the customer's order volume.
    customer_window = Window.partitionBy("customer_id")
    tier_counts = {label: F.sum(label).over(customer_window) for label in TIERS}
    assignment_counts = profiles.listings(assignments).withColumn(
        "listings", F.sum("copies").over(customer_window)
    )
    customer_summaries = _join_arms_and_activity(
        pool_over_window(location_aggregates.withColumns(tier_counts), customer_window),
        assignment_counts,
        consumers,
    )

    tier_cases = {
        label: {"tier_rows": F.when(has_customer_id, F.col(label))} for label in TIERS
    }
    tier_cases[None] = {"tier_rows": F.when(~has_customer_id, F.col("location_rows"))}
    # Each assignment row duplicates the customer's rows, and so both label counts. Cubed counts can overflow a bigint.
    pair_count_sql = "CAST(tier_rows AS DECIMAL(19)) * location_rows"
    fanout_sql = "coalesce(CAST(copies AS DECIMAL(19)) * listings * listings, 1)"
    weight = F.when(
        has_customer_id, F.expr(f"{pair_count_sql} * {fanout_sql}")
    ).otherwise(1)
    return (
        customer_summaries.select("*", stack_cases("tier", tier_cases))
        .filter("tier_rows > 0")
        .withColumn("weight", weight)
    )


def _build_precampaign_profiles(
    orders: DataFrame, assignments: DataFrame, campaign: Campaign
) -> DataFrame:
    """Build member profiles with the ``state`` of each member's last pre-campaign delivery."""
    state = profiles.latest_value_before(
        campaign.start, "delivery_address_state"
    ).alias("state")
    return profiles.build_member_profiles(orders, assignments, campaign, state)


def _join_arms_and_activity(
    aggregates: DataFrame, assignment_counts: DataFrame, consumers: DataFrame
) -> DataFrame:
    """Left join per-customer aggregates to their arm assignments and ``activity``. Both joins share one shuffle."""
    return (
        aggregates.join(assignment_counts, "customer_id", "left")
        .join(consumers.select("customer_id", "active"), "customer_id", "left")
        .withColumn("activity", activity_label(F.col("active")))
    )


def _kpi_aggregates(customers: Column) -> dict[str, Column]:
    """Return the KPI aggregate expressions over summary rows, using ``customers`` as the customer count."""
    sales, priced_orders = F.sum("total"), F.sum("n")
    return {
        "total_customers": customers,
        "total_sales": sales,
        "avg_ticket": F.try_divide(sales, priced_orders),
        "priced_orders": priced_orders,
        "orders_per_100_customers": F.try_divide(
            priced_orders.cast("double") * 100, customers
        ),
    }
