"""Headline experiment results: the coupon's effect on average ticket and conversion.

Inputs are not deduplicated. Duplicate orders are counted each time, and a customer's orders are counted once
per assignment row. Use ``quality.audit_keys`` to measure the duplication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis.profiles import (
    aggregate_buyer_totals,
    join_totals_to_assignments,
    aggregate_order_totals,
)
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, Campaign
from promolift.functions.dates import Period
from promolift.functions.labels import is_in_arms, when_arm
from promolift.functions.money import format_percent, format_reais
from promolift.operators.inference import RATE_COLUMNS, compare_means, proportion_test
from promolift.operators.joins import HotKeys, fan_out, fits_broadcast, lookup
from promolift.operators.shaping import (
    named,
    pad_groups,
    stack_cases,
    sum_or_zero,
    union_all,
)
from promolift.sources.storage import materialize


def enrich_orders(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame | None = None,
    merchants: DataFrame | None = None,
) -> DataFrame:
    """Left-join each order to its arm, merchant and consumer, leaving nulls where there is no match.

    An order appears once per assignment row of its customer. Conflicting column names are prefixed with
    ``merchant_`` or ``consumer_``. Pass only the dimension tables and columns that are needed.
    """
    output_cols = [*orders.columns, "is_target"]
    customer_dim = assignments.select("customer_id", "is_target")
    enriched = orders
    hot_keys = HotKeys(orders, "customer_id")
    if merchants is not None:
        merchants = merchants.withColumnsRenamed(
            {"id": "merchant_id", "created_at": "merchant_created_at"}
        )
        output_cols += merchants.drop("merchant_id").columns
        enriched = lookup(enriched, merchants, "merchant_id")
    if consumers is not None:
        renames = {name: f"consumer_{name}" for name in ("created_at", "customer_name")}
        consumers = consumers.withColumnsRenamed(renames)
        output_cols += consumers.drop("customer_id").columns
        if fits_broadcast(consumers) or fits_broadcast(customer_dim):
            enriched = lookup(enriched, consumers, "customer_id", hot=hot_keys)
        else:
            # Join the two customer tables first to avoid a second shuffle of the wide order rows.
            unassigned = consumers.join(
                customer_dim.select("customer_id").distinct(),
                "customer_id",
                "left_anti",
            )
            customer_dim = materialize(
                union_all([lookup(customer_dim, consumers, "customer_id"), unassigned])
            )
    return fan_out(enriched, customer_dim, "customer_id", hot_keys).select(*output_cols)


def customer_metrics(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``order_count``, ``total_spend`` and ``avg_ticket`` per buyer and assigned arm.

    Unassigned buyers have a null arm, and orders with a null customer are grouped into one row.
    ``order_count`` counts only orders with a non-null id.
    """
    return customer_metrics_from_totals(
        join_totals_to_assignments(aggregate_buyer_totals(orders), assignments)
    )


def customer_metrics_from_totals(buyer_totals: DataFrame) -> DataFrame:
    """Select the ``customer_metrics`` columns from the output of ``profiles.join_totals_to_assignments``."""
    metric_exprs = (
        "identified AS order_count",
        "sales AS total_spend",
        "ticket AS avg_ticket",
    )
    return buyer_totals.selectExpr("customer_id", "is_target", *metric_exprs)


def run_ticket_test(metrics: DataFrame, value_col: str = "avg_ticket") -> DataFrame:
    """Return a single-row Welch's t-test of a ``customer_metrics`` column, weighting all customers equally."""
    return compare_means(metrics.filter(is_in_arms(*ARMS)), value_col)


def get_conversion_periods(campaign: Campaign = DEFAULT_CAMPAIGN) -> dict[str, Period]:
    """Return the all-time and campaign periods.

    Nearly every customer has ordered at some point, so the campaign period is more informative.
    """
    return {"all": Period(), "campaign": campaign.during}


def compute_conversion_by_arm(
    orders: DataFrame, assignments: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute the ``assigned`` row count, distinct ``converted`` customers and their ratio per period and arm.

    Arm labels are not normalised, so each spelling gets its own row. Rows with a null arm are reported but
    never count as converted.
    """
    assignment_counts = assignments.groupBy("customer_id", "is_target").agg(
        F.count("*").alias("copies")
    )
    conversion_flags = {
        name: {"bought": F.expr(f"is_target IS NOT NULL AND {name}_orders > 0")}
        for name in periods
    }
    return (
        assignment_counts.join(
            aggregate_order_totals(orders, **periods), "customer_id", "left"
        )
        .select("is_target", "copies", stack_cases("period", conversion_flags))
        .groupBy("period", "is_target")
        .agg(*named(assigned=F.sum("copies"), converted=F.count_if("bought")))
        .withColumn("conversion_rate", F.col("converted") / F.col("assigned"))
    )


def compute_lifetime_conversion(
    buyer_totals: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return unaggregated counts for the "all" period, to be summed by ``run_conversion_test``.

    ``buyer_totals`` is the output of ``profiles.join_totals_to_assignments``.
    """
    count_dfs = [
        assignments.selectExpr("is_target", "1L AS assigned"),
        buyer_totals.selectExpr("is_target", "1L AS converted"),
    ]
    return union_all(count_dfs).withColumn("period", F.lit("all"))


def run_conversion_test(
    conversion: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Run a two-proportion z-test on the rates from ``compute_conversion_by_arm``, returning one row per period."""
    count_aggs = [
        sum_or_zero(when_arm(arm, count_col)).alias(f"{arm}_{count_col}")
        for arm in ARMS
        for count_col in ("assigned", "converted")
    ]
    by_period = (
        pad_groups(conversion, period=periods).groupBy("period").agg(*count_aggs)
    )
    return proportion_test(by_period, "converted", "assigned").select(
        "period", *RATE_COLUMNS, "z_stat", "p_value"
    )


def build_headline_row(
    ticket_test: DataFrame, conversion_test: DataFrame, viability: DataFrame
) -> DataFrame:
    """Combine one row each of the ticket test, conversion test and viability results into a formatted summary row."""
    results = union_all(
        [
            ticket_test.select(F.col("p_value").alias("ticket_p_value")),
            conversion_test.select(
                *(
                    format_percent(F.col(f"{arm}_rate")).alias(f"{arm}_conversion")
                    for arm in ARMS
                ),
                F.col("p_value").alias("conversion_p_value"),
            ),
            viability.select(
                *(
                    format_reais(F.col(name)).alias(name)
                    for name in ("revenue", "cost", "profit")
                ),
                "viable",
            ),
        ]
    )
    return results.agg(*(F.max(name).alias(name) for name in results.columns))
