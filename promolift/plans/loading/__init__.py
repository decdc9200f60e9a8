"""Jobs that ingest, validate, deduplicate and update the input tables."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.analysis import quality
from promolift.analysis.restatement import DailyResults
from promolift.functions.dates import get_month_period, utc_date
from promolift.operators.merging import latest_per_key, upsert
from promolift.sources import catalog, ingest
from promolift.sources.inputs import CATALOG_PREFIX, Inputs
from promolift.sources.outputs import Outputs
from promolift.sources.schemas import CORE_TABLES
from promolift.sources.storage import materialize
from promolift.streaming.orders import CustomerMetrics

CORE_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "merchant_id",
    "order_created_at",
    "order_total_amount",
]
# A monthly batch's ID is the first day of its month.
MONTH_BATCH = re.compile(r"\d{4}-\d\d-01")
UNDATED = "undated"


def ingest_orders_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ingested_orders",
) -> DataFrame:
    """Load the gzipped JSON order files into a catalog table, quarantining invalid records with a reason."""
    return _ingest_feed(
        Inputs(spark, data_dir).order_feed,
        "food_orders",
        table,
        Outputs(spark, output_dir),
    )


def ingest_consumers_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ingested_consumers",
) -> DataFrame:
    """Load the gzipped CSV consumer files into a catalog table, quarantining invalid records with a reason."""
    feed = Inputs(spark, data_dir).csv_feed("consumers")
    return _ingest_feed(feed, "consumers", table, Outputs(spark, output_dir))


def ingest_merchants_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ingested_merchants",
) -> DataFrame:
    """Load the gzipped CSV merchant files into a catalog table, quarantining invalid records with a reason."""
    feed = Inputs(spark, data_dir).csv_feed("merchants")
    return _ingest_feed(feed, "merchants", table, Outputs(spark, output_dir))


def ingest_assignments_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "ingested_assignments",
) -> DataFrame:
    """Load the uncompressed CSV assignment files into a catalog table, quarantining records with unknown arms."""
    feed = Inputs(spark, data_dir).csv_feed("ab_assignments")
    return _ingest_feed(feed, "ab_assignments", table, Outputs(spark, output_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the four core tables and return their row and column counts."""
    data = Inputs(spark, data_dir)
    return quality.compute_table_shapes(
        **{name: data.stored(name) for name in CORE_TABLES}
    )


def publish_table_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "published_",
) -> DataFrame:
    """Publish the four core tables to the catalog, read them back by name and return their shapes.

    Any job that needs only these tables can then run with "catalog:<prefix>" as its ``data_dir``.
    """
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    for name in CORE_TABLES:
        catalog.publish_table(
            data.stored(name), prefix + name, outputs.table(prefix + name)
        )
    return table_shapes(spark, CATALOG_PREFIX + prefix)


def publish_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "campaign_orders",
) -> DataFrame:
    """Publish the orders as a catalog table and read it back by name."""
    orders = Inputs(spark, data_dir).stored("food_orders")
    return catalog.publish_table(orders, table, Outputs(spark, output_dir).table(table))


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations, orphaned foreign keys and invalid values in the four core tables."""
    return quality.audit_keys(*Inputs(spark, data_dir).star)


def deduplicate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders deduplicated by ``order_id``. Rows with a null ID go to a separate table."""
    orders = Inputs(spark, data_dir).orders
    outputs = Outputs(spark, output_dir)
    outputs.write("orders_without_id", orders.filter("order_id IS NULL"))
    return outputs.write("unique_orders", quality.deduplicate_orders(orders)).select(
        *CORE_ORDER_COLUMNS, "copies"
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected orders from the JSON feed into a stored copy of the orders table."""
    data = Inputs(spark, data_dir)
    merged = _upsert_feed(
        data.orders, data.order_feed, "food_orders", Outputs(spark, output_dir)
    )
    return merged.select(*CORE_ORDER_COLUMNS, "outcome")


def upsert_consumers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed accounts from the CSV feed into a stored copy of the consumers table."""
    data = Inputs(spark, data_dir)
    return _upsert_feed(
        data.consumers,
        data.csv_feed("consumers"),
        "consumers",
        Outputs(spark, output_dir),
    )


def incremental_customer_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored per-customer metrics in monthly batches, skipping months already applied.

    Orders with a null timestamp form a separate batch. Only non-empty batches are marked as applied. Late-arriving
    rows for an applied batch must be passed to ``CustomerMetrics.fold`` under a new batch ID.
    """
    orders = (
        Inputs(spark, data_dir).orders.select(*CORE_ORDER_COLUMNS).drop("merchant_id")
    )
    metrics = CustomerMetrics(Outputs(spark, output_dir))
    for batch_id in filter(MONTH_BATCH.fullmatch, metrics.applied()):
        # Filter on a timestamp range so that predicate pushdown skips the files of applied months.
        orders = orders.filter(
            F.isnull("order_created_at")
            | ~get_month_period(date.fromisoformat(batch_id)).holds()
        )
    pending = orders.withColumn(
        "batch", F.coalesce(F.trunc(utc_date(), "month").cast("string"), F.lit(UNDATED))
    )
    # Partition by month so that each batch scans only its own partition.
    batches = materialize(pending, partition_by=["batch"])
    for batch_id in sorted(
        row.batch for row in batches.select("batch").distinct().collect()
    ):
        metrics.fold(batches.filter(F.col("batch") == batch_id), batch_id)
    return metrics.read() if metrics.applied() else metrics.of_orders(batches)


def restate_daily_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the published daily results for days affected by late or corrected orders, and return the changes."""
    data = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    corrections = _load_latest_valid_records(data.order_feed, "food_orders", outputs)
    return outputs.write(
        "daily_changes",
        DailyResults(outputs).restate(data.orders, data.assignments, corrections),
    )


def _load_latest_valid_records(
    feed: DataFrame, name: str, outputs: Outputs
) -> DataFrame:
    """Return the latest valid record for each key, quarantining invalid records."""
    export_format = ingest.EXPORT_FORMATS[name]
    valid_records = ingest.load_lines(
        feed, export_format, outputs.table(f"{name}_feed")
    ).rows(ingest.ACCEPTED)
    return latest_per_key(valid_records, export_format.key, "received_at", "line_id")


def _ingest_feed(feed: DataFrame, name: str, table: str, outputs: Outputs) -> DataFrame:
    export_format = ingest.EXPORT_FORMATS[name]
    landing_files = ingest.write_landing_files(
        feed, export_format, outputs.table(f"{name}_files")
    )
    return ingest.ingest_files(
        outputs.spark,
        landing_files,
        export_format,
        table,
        outputs.table(f"{name}_loads"),
    )


def _upsert_feed(
    base_df: DataFrame, feed: DataFrame, name: str, outputs: Outputs
) -> DataFrame:
    """Upsert the latest valid record for each key into the stored table, which is initialized from ``base_df``.

    Each merge writes a new version, so an interrupted merge leaves the previous one intact and is safe to retry.
    Each row's ``outcome`` is persisted so that it stays relative to ``base_df`` across repeated merges.
    """
    export_format = ingest.EXPORT_FORMATS[name]
    table = outputs.table(name)
    existing = table.read() if table.versions() else table.write(base_df, "original")
    return table.write(
        upsert(
            existing, _load_latest_valid_records(feed, name, outputs), export_format.key
        ),
        "merged",
    )
