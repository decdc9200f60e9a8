"""Jobs that populate a live table by replaying stored rows as a stream, and return its final state.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and rejects input that has changed
since the previous run. To consume a growing source, pass its stream to the table's ``start`` method instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs
from promolift.streaming.experiment import CouponUsage, DailyArmKpis, LocationTests
from promolift.streaming.live_table import replay
from promolift.streaming.orders import CurrentOrders, CustomerState


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the JSON feed into a table of current orders, applying corrections and flagging late arrivals."""
    outputs = Outputs(spark, output_dir)
    feed_stream = replay(
        Inputs(spark, data_dir).order_feed, outputs.table("current_orders_replay")
    )
    current_orders = CurrentOrders(outputs).catch_up(feed_stream)
    return current_orders.select(
        "order_id",
        "customer_id",
        "order_created_at",
        AMOUNT_COL,
        "line_count",
        "first_received_at",
        "late",
    )


def stream_daily_arm_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream orders into a daily table of order count, buyers and sales per arm."""
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    orders = data.orders.select("customer_id", "order_created_at", AMOUNT_COL)
    return DailyArmKpis(outputs, data.assignments).catch_up(
        replay(orders, outputs.table("daily_arm_kpis_replay"))
    )


def stream_customer_state(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream orders into a table of each customer's current tier and latest order."""
    outputs = Outputs(spark, output_dir)
    orders = Inputs(spark, data_dir).orders.select(
        "customer_id", "merchant_id", "order_created_at", AMOUNT_COL
    )
    return CustomerState(outputs, campaign).catch_up(
        replay(orders, outputs.table("customer_state_replay"))
    )


def stream_coupon_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the send and redemption streams to track whether and when each coupon was redeemed."""
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sends = replay(data.sends, outputs.table("sends_replay"))
    redemptions = replay(data.redemptions, outputs.table("redemptions_replay"))
    return CouponUsage(outputs, data.offers).catch_up(
        CouponUsage.merged(sends, redemptions)
    )


def stream_segment_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream orders into an incrementally updated ticket significance test per merchant state."""
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    orders = replay(
        data.orders.select("customer_id", "merchant_id", AMOUNT_COL),
        outputs.table("location_tests_replay"),
    )
    return LocationTests(outputs, data.assignments, data.merchants).catch_up(orders)
