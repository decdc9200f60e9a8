"""Jobs that compare the arms by segment. Those ending in ``_cross`` cross join each customer's segment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis import competition, segments
from promolift.campaign import ARMS, DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.labels import is_in_arms
from promolift.operators.inference import MEAN_COLUMNS, SIZE_COLUMNS
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs


def labelled_orders(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Label each order with its arm, activity, tier and location."""
    return segments.label_orders(*Inputs(spark, data_dir).star, campaign)


def export_arm_samples(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the labelled orders of the target and control arms, partitioned by arm."""
    samples = labelled_orders(spark, data_dir, campaign).filter(is_in_arms(*ARMS))
    return Outputs(spark, output_dir).write(
        "arm_samples", samples, partition_by=["is_target"]
    )


def labelled_orders_cross(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Label each order with every combination of its customer's tiers and locations, weighted by frequency."""
    return segments.label_orders_crossed(*Inputs(spark, data_dir).star, campaign)


def arm_samples_cross(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return both arms' order amounts with cross-joined labels and weights, for testing in an external tool."""
    return (
        labelled_orders_cross(spark, data_dir, campaign)
        .filter(is_in_arms(*ARMS))
        .drop("order_id", "customer_id")
    )


def segment_kpis(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write customer count, sales and ticket per segment and arm, plus a separate table for the target arm."""
    summaries = segments.summarize_by_order_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    return _write_kpis(summaries, "segment_kpis", Outputs(spark, output_dir))


def segment_kpis_cross(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the segment KPIs, cross joining each customer's labels with all of their orders."""
    summaries = segments.summarize_by_crossed_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    return _write_kpis(summaries, "segment_kpis_cross", Outputs(spark, output_dir))


def segment_kpis_target(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the segment KPIs for the target arm only."""
    summaries = segments.summarize_by_order_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    return segments.kpis(summaries.filter(is_in_arms(TARGET)))


def segment_kpi_cube(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Build each arm's KPI cube over activity, tier and location, including subtotals and grand totals."""
    return segments.build_kpi_cube(
        segments.summarize_by_order_segment(*Inputs(spark, data_dir).star, campaign)
    )


def segment_welch_test(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run Welch's t-test on order amounts per segment. The 20 smallest p-values are also written separately."""
    outputs = Outputs(spark, output_dir)
    summaries = segments.summarize_by_order_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    tests = outputs.write("segment_tests", segments.run_amount_tests(summaries))
    outputs.write("segment_ranking", segments.rank(tests))
    return tests


def segment_welch_cross(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Run Welch's t-test on order amounts per segment, cross joining each customer's labels with their orders."""
    summaries = segments.summarize_by_crossed_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    tests = segments.run_amount_tests(summaries)
    return tests.select(
        *segments.SEGMENT_COLUMNS, *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
    )


def rank_segments(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the 20 segments with the smallest p-values."""
    summaries = segments.summarize_by_order_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    return segments.rank(segments.run_amount_tests(summaries.filter(is_in_arms(*ARMS))))


def rank_segments_cross(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Return the 20 segments with the smallest p-values, using cross-joined labels."""
    summaries = segments.summarize_by_crossed_segment(
        *Inputs(spark, data_dir).star, campaign
    )
    return segments.rank(segments.run_amount_tests(summaries.filter(is_in_arms(*ARMS))))


def segment_delivery_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's KPIs by delivery state and by delivery city."""
    data = Inputs(spark, data_dir)
    return segments.compute_delivery_area_kpis(data.orders, data.assignments)


def precampaign_segment_lift(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test the lift in spend per assigned customer within segments defined on pre-campaign data."""
    data = Inputs(spark, data_dir)
    return segments.compute_lift_by_precampaign_segment(
        data.orders, data.assignments, campaign
    )


def lift_heterogeneity(
    spark: SparkSession, data_dir: str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Test for heterogeneity in spend lift by pre-campaign activity, tier and state."""
    data = Inputs(spark, data_dir)
    return segments.compute_lift_heterogeneity(data.orders, data.assignments, campaign)


def local_competition_lift(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the number of merchants within 3 km of each assigned customer, and compare lift by competition band."""
    data = Inputs(spark, data_dir)
    merchant_counts = competition.member_competition(
        data.orders, data.assignments, campaign
    )
    stored_counts = Outputs(spark, output_dir).write(
        "member_competition", merchant_counts
    )
    return competition.compute_lift_by_competition_band(
        stored_counts, data.orders, campaign
    )


def merchant_welch_fdr(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the moments per merchant and arm, then run Welch's t-tests with false discovery rate control."""
    data = Inputs(spark, data_dir)
    moments = segments.merchant_moments(data.orders, data.assignments, campaign)
    return segments.run_merchant_tests(
        Outputs(spark, output_dir).write("merchant_moments", moments)
    )


def _write_kpis(summaries: DataFrame, name: str, outputs: Outputs) -> DataFrame:
    kpis = outputs.write(name, segments.kpis(summaries))
    outputs.write(f"{name}_target", kpis.filter(is_in_arms(TARGET)))
    return kpis
