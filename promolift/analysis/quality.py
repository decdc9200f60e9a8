"""Data quality checks and deduplication for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.analysis.profiles import AMOUNT_COL
from promolift.campaign import ARMS
from promolift.functions.labels import is_in_arms
from promolift.operators.merging import first_per_key
from promolift.operators.shaping import named, stack_cases, sum_or_zero, union_all


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one complete row per non-null ``order_id``, with the id's original row count in ``copies``.

    Keeps the latest row. Ties are broken by highest amount, then by lowest customer and merchant id.
    """
    sort_keys = [
        -F.unix_micros("order_created_at"),
        -F.col(AMOUNT_COL),
        F.col("customer_id"),
        F.col("merchant_id"),
    ]
    return first_per_key(orders.dropna(subset="order_id"), "order_id", *sort_keys)


def compute_table_shapes(**tables: DataFrame) -> DataFrame:
    """Return the row count and top-level column count of each named table."""
    return union_all(
        table.agg(
            *named(
                table_name=F.lit(name),
                row_count=F.count("*"),
                column_count=F.lit(len(table.columns)),
            )
        )
        for name, table in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and exact distinct counts and total text length of each table's top-level columns."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_stats = {
            column: {
                "row_count": F.count("*"),
                "null_count": F.count_if(F.isnull(column)),
                "distinct_count": F.count_distinct(column),
                "text_length": (
                    sum_or_zero(F.length(column))
                    if dtype == "string"
                    else F.lit(None).cast("long")
                ),
            }
            for column, dtype in table.dtypes
        }
        return table.agg(
            F.lit(name).alias("table_name"), stack_cases("column_name", column_stats)
        )

    return union_all(profile_table(name, table) for name, table in tables.items())


def audit_keys(
    orders: DataFrame,
    assignments: DataFrame,
    consumers: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Count the ``bad_rows`` per table and check: null or duplicate keys, orphaned foreign keys and invalid values.

    Each table is pre-aggregated by the key being checked, so the join keys are unique.
    """
    order_id_counts = _count_by_key(
        orders,
        "order_id",
        null_time=F.isnull("order_created_at"),
        bad_amount=F.expr(f"{AMOUNT_COL} IS NULL OR {AMOUNT_COL} <= 0"),
    )
    assignment_counts = _count_by_key(
        assignments, "customer_id", **{arm: is_in_arms(arm) for arm in ARMS}
    )
    consumer_counts = _count_by_key(consumers, "customer_id")
    merchant_counts = _count_by_key(merchants, "id")
    orders_per_customer = _with_key_exists_flags(
        _count_by_key(orders, "customer_id"),
        registered=consumer_counts,
        assigned=assignment_counts,
    )
    orders_per_merchant = _with_key_exists_flags(
        _count_by_key(orders, "merchant_id"), registered=merchant_counts
    )

    key_checks = {
        "null_key": "if(key IS NULL, copies, 0)",
        "repeated_key": "if(key IS NULL, 0, copies - 1)",
    }
    return union_all(
        [
            _summarize_checks(
                "food_orders",
                order_id_counts,
                **key_checks,
                null_time="null_time",
                bad_amount="bad_amount",
            ),
            _summarize_checks(
                "food_orders",
                orders_per_customer,
                null_customer="if(key IS NULL, copies, 0)",
                unknown_customer="if(key IS NULL OR registered, 0, copies)",
                unassigned_customer="if(key IS NULL OR assigned, 0, copies)",
            ),
            _summarize_checks(
                "food_orders",
                orders_per_merchant,
                unknown_merchant="if(registered, 0, copies)",
            ),
            _summarize_checks("consumers", consumer_counts, **key_checks),
            _summarize_checks("merchants", merchant_counts, **key_checks),
            _summarize_checks(
                "ab_assignments",
                assignment_counts,
                **key_checks,
                bad_arm="copies - target - control",
                both_arms="if(key IS NOT NULL AND target > 0 AND control > 0, copies, 0)",
            ),
        ]
    )


def _count_by_key(table: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Return one row per ``key`` with its row count (``copies``) and the number of rows matching each condition."""
    condition_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return table.groupBy(F.col(key).alias("key")).agg(
        F.count("*").alias("copies"), *condition_counts
    )


def _with_key_exists_flags(
    counts: DataFrame, **reference_tables: DataFrame
) -> DataFrame:
    """Add a flag column per reference table: true if the key exists in that table, otherwise null."""
    for flag, reference_table in reference_tables.items():
        counts = counts.join(
            reference_table.select("key", F.lit(True).alias(flag)), "key", "left"
        )
    return counts


def _summarize_checks(table_name: str, counts: DataFrame, **bad_rows: str) -> DataFrame:
    """Return one row per check, summing a SQL expression that gives the number of bad rows for each key."""
    check_sums = (
        sum_or_zero(F.expr(expression)).alias(check)
        for check, expression in bad_rows.items()
    )
    stacked_checks = stack_cases(
        "check_name", {check: {"bad_rows": F.col(check)} for check in bad_rows}
    )
    totals = counts.agg(*check_sums, sum_or_zero("copies").alias("total_rows"))
    return totals.select(
        F.lit(table_name).alias("table_name"), stacked_checks, "total_rows"
    )
