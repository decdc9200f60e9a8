"""Build and write the full campaign evaluation report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.analysis import finance, headline, profiles, quality, segments
from promolift.campaign import DEFAULT_CAMPAIGN, TARGET, Campaign
from promolift.functions.dates import Period
from promolift.functions.labels import is_in_arms
from promolift.operators.shaping import named, sum_or_zero
from promolift.sources.outputs import VersionedTable
from promolift.sources.schemas import validate_schema
from promolift.sources.storage import materialize, release_scratch_tables


def write_report(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
    report_table: VersionedTable,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Write the ticket, conversion and segment tests and the viability estimate, and return the headline row.

    The report is a new version of ``report_table``, with a subdirectory per section. It is committed after the
    last section is written, so readers see either the complete report or the previous one. The coupon value
    and margin come from ``campaign``.

    Orders are scanned once and aggregated by customer and location. The sections are computed from that
    aggregate concurrently, because most of them are too small to fully utilize a cluster.
    """
    spark = report_table.spark
    dimension_tables = {
        "ab_assignments": assignments,
        "consumers": consumers,
        "merchants": merchants,
    }
    for name, table in {"food_orders": orders, **dimension_tables}.items():
        validate_schema(table, name)
    location_aggregates = materialize(
        segments.aggregate_by_customer_location(
            orders, merchants, campaign, F.count("order_id").alias("identified")
        )
    )

    with report_table.new_version() as version_dir, ThreadPoolExecutor() as pool:

        def write_section(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{version_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")

        def write_shapes() -> None:
            counts = named(
                row_count=sum_or_zero("location_rows"),
                column_count=F.lit(len(orders.columns)),
            )
            order_shape = location_aggregates.agg(
                F.lit("food_orders").alias("table_name"), *counts
            )
            write_section(
                "input_shapes",
                order_shape.unionByName(
                    quality.compute_table_shapes(**dimension_tables)
                ),
            )

        def write_headline() -> DataFrame:
            assigned_totals = materialize(
                profiles.join_totals_to_assignments(
                    _aggregate_buyer_totals(location_aggregates), assignments
                )
            )
            headline_row = headline.build_headline_row(
                headline.run_ticket_test(
                    write_section(
                        "customer_metrics",
                        headline.customer_metrics_from_totals(assigned_totals),
                    )
                ),
                headline.run_conversion_test(
                    headline.compute_lifetime_conversion(assigned_totals, assignments),
                    {"all": Period()},
                ),
                finance.estimate_viability_from_totals(
                    assigned_totals, campaign
                ).filter("coupon_per = 'order'"),
            )
            return write_section("headline", headline_row)

        def write_kpis(summaries: DataFrame) -> None:
            write_section(
                "segment_kpis_target",
                write_section("segment_kpis", segments.kpis(summaries)).filter(
                    is_in_arms(TARGET)
                ),
            )

        with_spark_session = inheritable_thread_target(spark)
        headline_future = pool.submit(with_spark_session(write_headline))
        shapes_future = pool.submit(with_spark_session(write_shapes))
        crossed_summaries = materialize(
            segments.summarize_crossed_from_aggregates(
                location_aggregates, assignments, consumers
            )
        )
        kpis_future = pool.submit(with_spark_session(write_kpis), crossed_summaries)
        write_section(
            "segment_ranking",
            segments.rank(
                write_section(
                    "segment_tests", segments.run_amount_tests(crossed_summaries)
                )
            ),
        )
        for future in (headline_future, shapes_future, kpis_future):
            future.result()
    release_scratch_tables(location_aggregates, crossed_summaries)
    return headline_future.result()


def _aggregate_buyer_totals(location_aggregates: DataFrame) -> DataFrame:
    """Roll up customer-location aggregates to match the output of ``profiles.aggregate_buyer_totals``."""
    return location_aggregates.groupBy("customer_id").agg(
        *named(
            orders=F.sum("location_rows"),
            identified=F.sum("identified"),
            priced=F.sum("n"),
            sales=F.sum("total"),
        ),
        F.expr(
            "if(min(low) = max(high), min(low), try_divide(sum(total), sum(n))) AS ticket"
        ),
    )
