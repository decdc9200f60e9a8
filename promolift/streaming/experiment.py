"""Streaming results of a running A/B test: daily KPIs, order value t-tests by merchant state, and coupon usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis import coupons, profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.functions.dates import add_hours, utc_date
from promolift.operators.inference import MEAN_COLUMNS, SIZE_COLUMNS, welch_test
from promolift.operators.joins import HotKeys, lookup
from promolift.operators.shaping import explode_literals, named, sum_or_zero, union_all
from promolift.operators.summaries import pool_summaries, pivot_arms, summarize
from promolift.sources.outputs import Outputs
from promolift.sources.storage import materialize
from promolift.streaming.accumulating import AccumulatingTable
from promolift.streaming.live_table import LiveTable, add_stateful_batch


class DailyArmKpis(LiveTable):
    """Order count, exact distinct buyers and sales per UTC date and arm. Non-members have a null arm.

    Distinct counts are not additive, so (date, customer) pairs are deduplicated in Spark's state store and each
    batch counts only new pairs. A batch looks up only its own keys instead of scanning the full state.
    """

    name = "daily_arm_kpis"

    def __init__(self, outputs: Outputs, assignments: DataFrame) -> None:
        super().__init__(outputs)
        self.members = materialize(profiles.members(assignments))
        self.days = AccumulatingTable(
            outputs.table(self.name), self._merge, max_parts=1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        orders = stream.dropna(subset="order_created_at").select(
            utc_date().alias("order_date"), "customer_id", AMOUNT_COL
        )
        sales = orders.selectExpr(
            "*",
            "1L AS order_count",
            f"bigint({AMOUNT_COL} IS NOT NULL) AS priced_orders",
        )
        daily_buyers = (
            orders.drop(AMOUNT_COL)
            .dropna()
            .dropDuplicates()
            .selectExpr("*", "1L AS buyers")
        )
        return union_all(
            [sales.withColumnRenamed(AMOUNT_COL, "total_sales"), daily_buyers]
        ).fillna(0, "buyers")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        customer_totals = self._merge(batch, by="customer_id").join(
            self.members, "customer_id", "left"
        )
        add_stateful_batch(self.days, self._merge(customer_totals), batch_id)

    def read(self) -> DataFrame:
        avg_ticket = F.try_divide("total_sales", "priced_orders")
        return (
            self.days.read().withColumn("avg_ticket", avg_ticket).drop("priced_orders")
        )

    @staticmethod
    def _merge(df: DataFrame, by: str = "is_target") -> DataFrame:
        metric_columns = ("order_count", "buyers", "priced_orders", "total_sales")
        return df.groupBy("order_date", by).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )


class LocationTests(LiveTable):
    """Welch's t-test on experiment members' order amounts per merchant state, published after every batch.

    Only one row of summary statistics per location and arm is retained between batches.
    """

    name = "location_tests"

    def __init__(
        self, outputs: Outputs, assignments: DataFrame, merchants: DataFrame
    ) -> None:
        super().__init__(outputs)
        self.members = materialize(profiles.members(assignments))
        self.merchants = merchants
        self.tests = outputs.table(self.name)
        self.summaries = AccumulatingTable(
            outputs.table("location_summaries"),
            lambda df: pool_summaries(df, ["location", "is_target"]),
            max_parts=1,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("customer_id", "merchant_id", AMOUNT_COL).dropna(
            subset=["customer_id", AMOUNT_COL]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        enriched_orders = profiles.with_merchant_location(batch, self.merchants)
        member_orders = lookup(
            enriched_orders,
            self.members,
            "customer_id",
            how="inner",
            hot=HotKeys(batch, "customer_id"),
        )
        self.summaries.add(
            member_orders.groupBy("location", "is_target").agg(*summarize(AMOUNT_COL)),
            batch_id,
        )
        results = welch_test(pivot_arms(self.summaries.read(), ["location"]))
        self.tests.write(
            results.select(
                "location", *SIZE_COLUMNS, *MEAN_COLUMNS, "t_stat", "p_value"
            ),
            f"batch-{batch_id}",
        )

    def read(self) -> DataFrame:
        return self.tests.read()


class CouponUsage(LiveTable):
    """Valid redemption count and first redemption time per coupon, from the ``merged`` send and redemption streams.

    Redemptions are deduplicated and matched to their coupons in a stateful stream-stream join, so a batch touches
    only the coupons it references. Events on either side may be out of order, arbitrarily late or duplicated. Each
    redemption within the validity window is emitted once and aggregated into its coupon's row. Sends are also
    emitted directly, so unused coupons appear immediately.

    Args:
        num_shards: Number of salt buckets that spread one coupon's redemptions across tasks, at the cost of
            replicating each send in state that many times. It cannot change once the stream has started.
    """

    name = "coupon_states"

    def __init__(
        self, outputs: Outputs, offers: DataFrame, num_shards: int = 8
    ) -> None:
        super().__init__(outputs)
        self.validities = {
            offer.offer_id: offer.validity_hours
            for offer in coupons.collect_offers(offers)
        }
        self.shards = num_shards
        self.states = AccumulatingTable(outputs.table(self.name), self._merge)

    @staticmethod
    def merged(sends: DataFrame, redemptions: DataFrame) -> DataFrame:
        """Union sends and redemptions into one event stream, in which only redemptions have a ``redemption_id``."""
        send_events = sends.select("coupon_id", "customer_id", "offer_id", "sent_at")
        return union_all(
            [
                send_events,
                redemptions.select("coupon_id", "redemption_id", "used_at").dropna(),
            ]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        validity_cases = (
            F.when(F.col("offer_id") == offer_id, hours)
            for offer_id, hours in self.validities.items()
        )
        expires_at = add_hours("sent_at", F.coalesce(*validity_cases, F.lit(None)))
        sends = (
            stream.drop("redemption_id", "used_at")
            .withColumn("expires_at", expires_at)
            .dropna(subset="expires_at")
        )
        validity_windows = sends.select(
            "coupon_id", "sent_at", "expires_at"
        ).dropDuplicates(["coupon_id"])
        redemptions = (
            stream.select("coupon_id", "redemption_id", "used_at")
            .dropna()
            .dropDuplicates(["redemption_id"])
        )
        valid_redemptions = (
            redemptions.withColumn(
                "shard", F.pmod(F.hash("redemption_id"), F.lit(self.shards))
            )
            .join(
                validity_windows.withColumn(
                    "shard", explode_literals(range(self.shards))
                ),
                ["coupon_id", "shard"],
            )
            .filter("used_at >= sent_at AND used_at < expires_at")
            .selectExpr("coupon_id", "1L AS uses", "used_at AS first_used_at")
        )
        return union_all([sends, valid_redemptions])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        add_stateful_batch(self.states, self._merge(batch), batch_id)

    def read(self) -> DataFrame:
        return self.states.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        send_aggs = (
            F.max(name).alias(name)
            for name in ("customer_id", "offer_id", "expires_at")
        )
        usage_aggs = named(
            uses=sum_or_zero("uses"), first_used_at=F.min("first_used_at")
        )
        return df.groupBy("coupon_id").agg(*send_aggs, *usage_aggs)
