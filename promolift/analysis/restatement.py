"""Publish daily metrics and restate them when late-arriving or corrected orders are received."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.analysis import profiles
from promolift.analysis.profiles import AMOUNT_COL
from promolift.functions.dates import utc_date
from promolift.functions.money import cents
from promolift.operators.joins import lookup
from promolift.operators.shaping import named, sum_or_zero, union_all
from promolift.sources.outputs import Outputs, fingerprint
from promolift.sources.storage import materialize

DAILY_KEY_COLUMNS = ["order_date", "is_target"]
METRIC_COLUMNS = ["orders", "cents"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_created_at", AMOUNT_COL]


def compute_daily_metrics(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``cents`` by UTC date and arm. Undated orders get a null date, non-members a null arm."""
    customer_daily_totals = orders.groupBy(
        utc_date().alias("order_date"), "customer_id"
    ).agg(*named(orders=F.count("*"), cents=F.sum(cents(F.col(AMOUNT_COL)))))
    return (
        customer_daily_totals.join(members, "customer_id", "left")
        .groupBy(*DAILY_KEY_COLUMNS)
        .agg(*(sum_or_zero(name).alias(name) for name in METRIC_COLUMNS))
    )


class DailyResults:
    """Published daily metrics, plus a separate table of restated dates that overrides them on read.

    Restatement is idempotent: it always starts from the published metrics, so no correction is applied twice.
    """

    def __init__(self, outputs: Outputs) -> None:
        self.published = outputs.table("daily_results")
        self.restated = outputs.table("restated_dates")

    def restate(
        self, orders: DataFrame, assignments: DataFrame, corrections: DataFrame
    ) -> DataFrame:
        """Apply corrections as upserts on ``order_id`` and return the old and new metrics where they differ.

        ``corrections`` must have one row per id and include every correction not yet merged into ``orders``. Each
        one replaces all orders with its id. The metrics are published first unless the latest published version
        was built from exactly these orders and assignments.
        """
        orders = orders.select(*ORDER_COLUMNS)
        members = materialize(profiles.members(assignments))
        input_fingerprint = f"{fingerprint(orders)}.{fingerprint(members)}"
        if self.published.labels()[-1:] != [input_fingerprint]:
            self.published.write(
                compute_daily_metrics(orders, members), input_fingerprint
            )

        corrections = materialize(corrections.select(*ORDER_COLUMNS))
        replaced_orders = lookup(
            orders, corrections.select("order_id"), "order_id", how="left_semi"
        )
        signed_metrics = [
            self.published.read().selectExpr("*", "1 AS in_old", "1 AS in_new"),
            compute_daily_metrics(replaced_orders, members).selectExpr(
                "*", "0 AS in_old", "-1 AS in_new"
            ),
            compute_daily_metrics(corrections, members).selectExpr(
                "*", "0 AS in_old", "1 AS in_new"
            ),
        ]
        metric_sums = (
            F.expr(f"sum(in_{version} * {name}) AS {version}_{name}")
            for name in METRIC_COLUMNS
            for version in ("old", "new")
        )
        daily_totals = (
            union_all(signed_metrics)
            .groupBy(*DAILY_KEY_COLUMNS)
            .agg(*metric_sums, F.expr("bool_or(in_old = 0) AS touched"))
        )
        flagged_totals = daily_totals.withColumn(
            "touched", F.bool_or("touched").over(Window.partitionBy("order_date"))
        )
        restated = self.restated.write(
            flagged_totals.filter("touched").drop("touched"), input_fingerprint
        )
        return restated.filter("old_orders <> new_orders OR old_cents <> new_cents")

    def read(self) -> DataFrame:
        """Return the current metrics for all dates, with restatements applied."""
        published = self.published.read()
        if self.restated.labels()[-1:] != self.published.labels()[-1:]:
            return published
        restated = self.restated.read().selectExpr(
            *DAILY_KEY_COLUMNS, *(f"new_{name} AS {name}" for name in METRIC_COLUMNS)
        )
        unchanged = published.join(
            restated, published.order_date.eqNullSafe(restated.order_date), "left_anti"
        )
        return unchanged.unionByName(restated.filter("orders > 0"))
