"""Incrementally maintained order tables: current orders, customer state and per-customer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import DEFAULT_CAMPAIGN, Campaign
from promolift.functions.dates import add_hours
from promolift.functions.labels import tier_for_mean_ticket
from promolift.functions.money import cents
from promolift.operators.merging import latest_per_key
from promolift.operators.shaping import named
from promolift.sources.ingest import EXPORT_FORMATS
from promolift.sources.outputs import Outputs
from promolift.sources.schemas import ORDER_FEED_SCHEMA, ORDERS_SCHEMA
from promolift.sources.storage import cached
from promolift.streaming.accumulating import AccumulatingTable
from promolift.streaming.live_table import LiveTable, add_stateful_batch


class CurrentOrders(LiveTable):
    """The latest version of each order, upserted from a stream of JSON feed lines.

    Keeps the line with the latest ``received_at``, breaking ties by highest ``line_id``. Invalid lines go to
    ``quarantine``. Orders first received more than ``late_hours`` after creation are kept and flagged ``late``.
    """

    name = "current_orders"

    def __init__(self, outputs: Outputs, late_hours: int = 24) -> None:
        super().__init__(outputs)
        self.late_hours = late_hours
        self.orders = AccumulatingTable(outputs.table(self.name), self._merge)
        self.quarantine = AccumulatingTable(
            outputs.table("quarantined_lines"), lambda df: df
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return EXPORT_FORMATS["food_orders"].decode(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded_df:
            self.quarantine.add(
                decoded_df.dropna(subset="reason").select(
                    *ORDER_FEED_SCHEMA.names, "reason"
                ),
                batch_id,
            )
            valid_df = decoded_df.filter("reason IS NULL").selectExpr(
                *ORDERS_SCHEMA.names,
                "received_at",
                "line_id",
                "1L AS line_count",
                "received_at AS first_received_at",
            )
            self.orders.add(self._merge(valid_df), batch_id)

    def read(self) -> DataFrame:
        is_late = F.col("first_received_at") > add_hours(
            "order_created_at", self.late_hours
        )
        return self.orders.read().withColumn("late", is_late.eqNullSafe(True))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        ordering_cols = ["received_at", "line_id"]
        merged_df = df.groupBy("order_id").agg(
            F.max_by(
                F.struct(*ORDERS_SCHEMA.names, *ordering_cols), F.struct(*ordering_cols)
            ).alias("winner"),
            *named(
                line_count=F.sum("line_count"),
                first_received_at=F.min("first_received_at"),
            ),
        )
        return merged_df.select("winner.*", "line_count", "first_received_at")


class CustomerState(LiveTable):
    """Each customer's order count, mean ticket, tier and latest order, for live targeting.

    Spark's state store holds a few aggregates per customer, and each micro-batch writes only the updated
    customers. Ties for the latest order are broken by lowest ``merchant_id``.
    """

    name = "customer_state"
    output_mode = "update"

    def __init__(self, outputs: Outputs, campaign: Campaign = DEFAULT_CAMPAIGN) -> None:
        super().__init__(outputs)
        self.campaign = campaign
        self.changes = AccumulatingTable(
            outputs.table(self.name),
            lambda df: latest_per_key(df, "customer_id", "batch_id"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_order = F.min(
            F.struct(
                -F.unix_micros("order_created_at"),
                F.isnull("merchant_id"),
                "merchant_id",
            )
        )
        return (
            stream_df.dropna(subset=["customer_id", "order_created_at"])
            .groupBy("customer_id")
            .agg(
                *named(
                    order_count=F.count("*"),
                    priced=F.count(AMOUNT_COL),
                    cents=F.sum(cents(F.col(AMOUNT_COL))),
                ),
                *named(
                    last_order_at=F.max("order_created_at"),
                    last_merchant_id=latest_order["merchant_id"],
                ),
            )
            .select(
                "customer_id",
                "order_count",
                F.expr("try_divide(cents, 100 * priced) AS avg_ticket"),
                tier_for_mean_ticket("cents", "priced", self.campaign).alias("tier"),
                "last_order_at",
                "last_merchant_id",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        add_stateful_batch(
            self.changes,
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.changes.read().drop("batch_id")


class CustomerMetrics:
    """Per-customer order metrics, updated incrementally without rereading historical orders."""

    def __init__(self, outputs: Outputs) -> None:
        self.totals = AccumulatingTable(
            outputs.table("customer_metrics"), self._merge, max_parts=1
        )

    def applied(self) -> list[str]:
        """Return the names of the batches applied so far."""
        return self.totals.applied()

    def fold(self, orders_df: DataFrame, batch_name: str) -> bool:
        """Merge a batch of orders into the table. Skip it and return False if it was already applied."""
        return self.totals.add(self.of_orders(orders_df), batch_name)

    def of_orders(self, orders_df: DataFrame) -> DataFrame:
        """Compute per-customer metrics from ``orders_df`` only, ignoring the stored totals."""
        per_order_df = orders_df.dropna(subset="customer_id").selectExpr(
            "customer_id",
            "bigint(order_id IS NOT NULL) AS order_count",
            f"bigint({AMOUNT_COL} IS NOT NULL) AS priced_orders",
            f"{AMOUNT_COL} AS total_spend",
            "order_created_at AS first_order_at",
            "order_created_at AS last_order_at",
        )
        return self._merge(per_order_df)

    def read(self) -> DataFrame:
        """Return one row per customer, aggregated over all applied batches."""
        return self.totals.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "priced_orders", "total_spend")
            ),
            F.try_divide(F.sum("total_spend"), F.sum("priced_orders")).alias(
                "avg_ticket"
            ),
            *named(
                first_order_at=F.min("first_order_at"),
                last_order_at=F.max("last_order_at"),
            ),
        )
