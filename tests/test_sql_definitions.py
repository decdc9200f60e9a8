"""Test that every job matches its SQL definition on sample, dirty and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from promolift.plans.registry import get_jobs, get_sql_definition
from promolift.sources.schemas import TABLE_SCHEMAS
from tests.comparing import assert_tables_equal, run_duckdb_query
from tests.frames import as_if_huge, write_inputs

JOBS = get_jobs()


def _null_injection_sql(key: str, *columns: str) -> str:
    return ", ".join(
        f"if(hash({key}, '{name}') % 7 = 0, NULL, {name}) AS {name}" for name in columns
    )


# Synthetic data quality issues: widespread nulls, duplicates, tied timestamps, customers in both arms,
# and key skew (one customer, one merchant and one coupon each account for a large share of the rows).
DIRTY_DATA_SQL = {
    "food_orders": f"""
        WITH damaged AS (
            SELECT * REPLACE (
                CASE WHEN n % 11 = 0 THEN (SELECT min(customer_id) FROM coupon_sends)
                    WHEN n % 5 > 0 THEN customer_id END AS customer_id,
                CASE WHEN n % 3 = 0 THEN (SELECT min(id) FROM merchants) WHEN n % 7 > 0 THEN merchant_id END
                    AS merchant_id,
                if(n % 13 > 0, date_trunc('day', order_created_at), NULL) AS order_created_at,
                if(n % 4 > 0, cpf[1:3], '') AS cpf,
                {_null_injection_sql("n", "order_id", "order_total_amount", "items", "origin_platform", "delivery_address_state")}
            )
            FROM (SELECT *, row_number() OVER () AS n FROM food_orders)
        )
        SELECT * EXCLUDE (n) FROM (FROM damaged UNION ALL FROM damaged WHERE n % 6 = 1)""",
    "ab_assignments": """
        FROM ab_assignments
        UNION ALL
        SELECT customer_id, ['target', 'control', 'Target', NULL][1 + (hash(customer_id) % 12)::INT]
        FROM ab_assignments
        WHERE hash(customer_id) % 12 < 4 AND customer_id > (SELECT min(customer_id) FROM coupon_sends)
        UNION ALL
        SELECT NULL, 'control' FROM range(30)""",
    "consumers": f"""
        SELECT * REPLACE ({_null_injection_sql("customer_id", "created_at", "active", "customer_phone_area")})
        FROM consumers WHERE hash(customer_id) % 5 > 0""",
    "merchants": f"SELECT * REPLACE ({_null_injection_sql('id', 'merchant_state')}) FROM merchants WHERE hash(id) % 6 > 0",
    "coupon_sends": f"""
        SELECT * REPLACE (
            nullif(coupon_id % 8, 0) AS offer_id,
            if(coupon_id % 9 > 0, date_trunc('week', sent_at), NULL) AS sent_at,
            {_null_injection_sql("coupon_id", "customer_id", "channel")}
        )
        FROM (FROM coupon_sends UNION ALL FROM coupon_sends WHERE coupon_id % 3 = 0)""",
    "coupon_redemptions": f"""
        SELECT * REPLACE (
            {_null_injection_sql("redemption_id", "coupon_id", "customer_id", "order_id", "used_at", "discount_amount")}
        )
        FROM (
            SELECT r.* REPLACE (
                redemption_id * 3 + copy % 3 AS redemption_id,
                if(copy = 2, (SELECT min(coupon_id) FROM coupon_redemptions), coupon_id) AS coupon_id
            )
            FROM coupon_redemptions r, range(4) copies(copy)
        )""",
}


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def outcome(request, spark, data_root, tmp_path_factory):
    """Return a data directory and a future for each selected job run on it. Jobs run concurrently to save time."""
    data_dir = (
        data_root / "sf0.01"
        if request.param == "sample"
        else tmp_path_factory.mktemp(request.param)
    )
    if request.param == "empty":
        write_inputs(data_dir)
    if request.param == "damaged":
        for name in TABLE_SCHEMAS:
            pq.write_table(
                run_duckdb_query(
                    data_root / "sf0.001", DIRTY_DATA_SQL.get(name, f"FROM {name}")
                ),
                data_dir / f"{name}.parquet",
            )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == Path(__file__)
    ]
    selected_jobs = [case["name"] for case in cases if case["outcome"] == request.param]
    with (
        as_if_huge(spark) if request.param == "damaged" else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda job: job(spark, str(data_dir)).toArrow(), JOBS[name]
            )
            for name in selected_jobs
        }
    return data_dir, futures


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_sql_definition(outcome, name):
    data_dir, futures = outcome
    result = futures[name].result()
    if sql := get_sql_definition(JOBS[name]):
        assert_tables_equal(result, run_duckdb_query(data_dir, sql))
