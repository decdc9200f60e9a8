"""Test that results are unchanged when Spark recomputes them after executor loss."""

from __future__ import annotations

import pytest

from promolift.plans import coupons, customers, design, segments
from promolift.plans.registry import get_sql_definition
from tests.comparing import assert_tables_equal, run_duckdb_query
from tests.frames import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        segments.labelled_orders,
        coupons.response_time,
        design.stratified_assignment,
        customers.linked_account_groups,
    ],
)
def test_skew_joins_partitioned_scans_and_iterative_jobs_survive_executor_loss(
    huge, data_root, job
):
    data_dir = data_root / "sf0.001"
    result_df = job(huge, data_dir)
    expected = run_duckdb_query(data_dir, get_sql_definition(job))
    for _ in range(2):
        simulate_executor_loss(huge)
        assert_tables_equal(result_df, expected)
