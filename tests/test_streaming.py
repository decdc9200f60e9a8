"""Test that streaming tables match the batch result after a failure at any point in a micro-batch."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from promolift.plans import live, loading
from promolift.plans.registry import get_sql_definition
from promolift.sources import schemas
from promolift.sources.outputs import Outputs, VersionedTable
from promolift.streaming.accumulating import AccumulatingTable
from promolift.streaming.experiment import CouponUsage
from promolift.streaming.live_table import replay
from promolift.streaming.orders import CurrentOrders, CustomerState
from tests.comparing import assert_tables_equal, run_duckdb_query
from tests.frames import (
    at,
    collect_multiset,
    create_df,
    collect_single_row,
    collect_records,
    table,
)


@pytest.mark.parametrize(
    "job",
    [
        live.stream_order_ingest,
        live.stream_daily_arm_kpis,
        live.stream_customer_state,
        live.stream_coupon_matching,
        live.stream_segment_tests,
        loading.incremental_customer_metrics,
    ],
)
def test_failure_after_write_does_not_lose_or_duplicate_rows(
    spark, data_root, tmp_path, monkeypatch, job
):
    data_dir = data_root / "sf0.001"
    original_write = VersionedTable.write
    write_counter = count(1)

    def write_then_fail(*args):
        written_df = original_write(*args)
        # With two tables per batch, one failure occurs at the end of a batch and the other mid-batch.
        if next(write_counter) in (2, 3):
            raise InterruptedError("stopped")
        return written_df

    monkeypatch.setattr(VersionedTable, "write", write_then_fail)
    for _ in range(2):
        with pytest.raises(
            (StreamingQueryException, InterruptedError), match="stopped"
        ):
            job(spark, data_dir, output_dir=tmp_path)
    assert_tables_equal(
        job(spark, data_dir, output_dir=tmp_path),
        run_duckdb_query(data_dir, get_sql_definition(job)),
    )
    assert_tables_equal(
        job(spark, data_dir, output_dir=tmp_path),
        run_duckdb_query(data_dir, get_sql_definition(job)),
    )


def test_accumulating_table_compacts_parts_and_skips_applied_batches(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    totals = AccumulatingTable(
        versioned_table,
        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        max_parts=2,
    )
    was_added = [
        totals.add(
            create_df(spark, "k string, n long", [("a", 10**batch_id)]), batch_id
        )
        for batch_id in (0, 1, 1, 2, 0, 3, 2)
    ]
    assert was_added == [True, True, False, True, False, True, False]
    assert collect_single_row(totals.read())["n"] == 1111
    assert (totals.applied(), totals.unmerged().count()) == (["0", "1", "2", "3"], 2)


def test_latest_correction_is_kept_when_processed_out_of_order(spark, tmp_path):
    current_orders = CurrentOrders(Outputs(spark, tmp_path))
    line_template = '{"order_id": "a", "order_created_at": "2019-03-01T00:00:00Z", "order_total_amount": %d}'
    # The "oops" line is intentionally malformed.
    batches = [
        [(9, at("2019-03-05"), line_template % 2)],
        [(1, at("2019-03-02"), line_template % 1), (2, at("2019-03-02"), "oops")],
    ]
    late_flags = []
    for batch_id, lines in enumerate(batches):
        current_orders.apply(
            current_orders.prepare(
                table(spark, "order_feed", "line_id received_at line", lines)
            ),
            batch_id,
        )
        late_flags.append(collect_single_row(current_orders.read())["late"])
    assert late_flags == [True, False]
    assert list(
        collect_multiset(current_orders.read(), "order_total_amount", "line_count")
    ) == [(2.0, 2)]
    assert list(
        collect_multiset(current_orders.quarantine.read(), "line", "reason")
    ) == [("oops", "malformed_json")]


def test_out_of_order_and_duplicate_redemption_is_counted_once(spark, tmp_path):
    usage = CouponUsage(
        Outputs(spark, tmp_path),
        table(spark, "coupon_offers", "offer_id validity_hours", [(1, 24)]),
    )
    send = (7, 1, at("2019-01-01"))
    redemption = (1, 7, at("2019-01-01T05:00"))
    expired_redemption = (2, 7, at("2019-01-02"))
    uses_per_batch = []
    for sends, redemptions in [
        ([], [redemption]),
        ([send], []),
        ([send], [redemption, expired_redemption]),
    ]:
        sends_df = table(spark, "coupon_sends", "coupon_id offer_id sent_at", sends)
        redemptions_df = table(
            spark, "coupon_redemptions", "redemption_id coupon_id used_at", redemptions
        )
        events_df = usage.merged(sends_df, redemptions_df)
        events_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        states_df = usage.catch_up(
            spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/inbox")
        )
        uses_per_batch.append([row["uses"] for row in collect_records(states_df)])
    assert uses_per_batch == [[], [1], [1]]


@pytest.mark.parametrize(
    "job", [live.stream_coupon_matching, live.stream_daily_arm_kpis]
)
def test_out_of_order_batches_do_not_rescan_stored_history(
    spark, data_root, tmp_path, monkeypatch, job
):
    data_dir = data_root / "sf0.001"
    original_read = AccumulatingTable._read
    tables_read = []
    monkeypatch.setattr(
        live,
        "replay",
        lambda df, target: replay(df.orderBy(F.hash(*df.columns)), target, batches=11),
    )
    monkeypatch.setattr(
        AccumulatingTable,
        "_read",
        lambda self, parts: tables_read.append(self.table)
        or original_read(self, parts),
    )
    assert_tables_equal(
        job(spark, data_dir, output_dir=tmp_path),
        run_duckdb_query(data_dir, get_sql_definition(job)),
    )
    # Only the result table is read back: once at the end, or once per batch for the small daily KPI table.
    (result_table,) = set(tables_read)
    assert len(result_table.versions()) >= 10
    assert len(tables_read) == (
        1 if job is live.stream_coupon_matching else len(result_table.versions())
    )


def test_replay_resumes_on_unchanged_input_and_rejects_changed_input(spark, tmp_path):
    replay_table = VersionedTable(spark, tmp_path)
    for unchanged_df in (spark.range(9), spark.range(9).repartition(2)):
        replay(unchanged_df, replay_table)
    for changed_df in (
        spark.range(10),
        spark.range(1, 10),
        spark.range(9).union(spark.range(9)),
    ):
        with pytest.raises(ValueError, match="has changed"):
            replay(changed_df, replay_table)


def test_running_stream_writes_only_changed_customers(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    state = CustomerState(Outputs(spark, tmp_path))
    source_dir.mkdir()
    batches = [
        [("a", "new", at("2019-01-02"), 70.1), ("b", "m", at("2019-01-01"), None)],
        [("a", "old", at("2018-10-01"), 9.9)],
    ]
    query = state.start(
        spark.readStream.schema(schemas.ORDERS_SCHEMA).parquet(str(source_dir)),
        every="100 milliseconds",
    )
    try:
        for rows in batches:
            orders_df = table(
                spark,
                "food_orders",
                "customer_id merchant_id order_created_at order_total_amount",
                rows,
            )
            orders_df.coalesce(1).write.mode("append").parquet(str(source_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert list(collect_multiset(state.changes.table.read(), "customer_id")) == [("a",)]
    assert set(collect_multiset(state.read())) == {
        ("a", 2, 40.0, "Prata", at("2019-01-02"), "new"),
        ("b", 1, None, None, at("2019-01-01"), "m"),
    }
