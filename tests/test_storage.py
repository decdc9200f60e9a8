"""Test that outputs survive interruptions and reruns without losing existing data."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from promolift.analysis.restatement import DailyResults
from promolift.plans import loading
from promolift.sources import catalog, schemas, storage
from promolift.sources.inputs import Inputs
from promolift.sources.outputs import Outputs, VersionedTable
from tests.frames import at, collect_multiset, collect_single_row, table, write_inputs


def test_read_returns_latest_committed_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "with space")
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    first_df = versioned_table.write(spark.range(3), "first_load")
    with pytest.raises(InterruptedError), versioned_table.new_version() as version_dir:
        spark.range(99).write.parquet(version_dir)
        raise InterruptedError
    assert versioned_table.read().count() == 3

    versioned_table.write(versioned_table.read().union(spark.range(2)), "second")
    assert (
        versioned_table.labels(),
        versioned_table.read().count(),
        first_df.count(),
    ) == (["first_load", "second"], 5, 3)


def test_scratch_cleanup_removes_intermediates_but_keeps_result_and_input(spark):
    @storage.frees_scratch
    def duplicate_rows(df, fail=False):
        intermediate_df = storage.materialize(df)
        if fail:
            raise InterruptedError
        return storage.materialize(intermediate_df.union(df))

    def list_scratch_dirs():
        return set(Path(storage.get_shared_folder(spark)).glob("*/scratch-*"))

    input_df = storage.materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    with pytest.raises(InterruptedError):
        duplicate_rows(input_df, fail=True)
    assert list_scratch_dirs() == dirs_before
    result_df = storage.frees_scratch(
        lambda: duplicate_rows(duplicate_rows(input_df))
    )()
    assert (
        len(list_scratch_dirs() - dirs_before),
        result_df.count(),
        input_df.count(),
    ) == (1, 12, 3)


def test_republishing_replaces_rows_even_if_schema_changes(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "it's here")
    for df in (
        spark.range(3),
        spark.range(5),
        spark.range(2).withColumn("twice", F.col("id") * 2),
    ):
        catalog.publish_table(df, "republished", versioned_table)
        assert collect_multiset(spark.table("republished")) == collect_multiset(df)
    assert all(
        any(Path(version.folder).glob("*.parquet"))
        for version in versioned_table.versions()
    )


def test_publishing_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError):
        catalog.publish_table(
            spark.range(1), "someone_elses", VersionedTable(spark, tmp_path)
        )
    assert spark.table("someone_elses").count() == 3


def test_schema_validation_reports_every_mismatch(spark):
    invalid_df = (
        table(spark, "consumers").drop("language").withColumn("active", F.lit("yes"))
    )
    with pytest.raises(
        ValueError,
        match="language is missing, not string; active is string, not boolean",
    ):
        schemas.validate_schema(invalid_df, "consumers")


def test_catalog_ntz_timestamps_are_read_as_utc(huge):
    ntz_timestamp = F.expr("TIMESTAMP_NTZ '2018-11-04 00:30:00'")
    consumers_df = table(huge, "consumers", "customer_id", [("a",)])
    consumers_df.withColumn("created_at", ntz_timestamp).createTempView(
        "naive_consumers"
    )
    assert collect_single_row(Inputs(huge, "catalog:naive_").consumers)[
        "created_at"
    ] == at("2018-11-04T00:30")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "spark://host"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_order_upsert_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    # The last line is intentionally truncated.
    feed_lines = [
        (2, at("2019-03-02"), '{"order_id": "a", "order_total_amount": 3}'),
        (1, at("2019-03-02"), '{"order_id": "a", "order_total_amount": 2}'),
        (3, at("2019-03-01"), '{"order_id": "a", "order_total_amount": 4}'),
        (4, at("2019-03-01"), '{"order_id": "new"}'),
        (5, at("2019-03-03"), '{"order_id": "b", "order_tot'),
    ]
    existing_orders = [("a", 1.0), ("a", 1.0), ("b", 5.0), (None, 6.0)]
    data_dir = write_inputs(
        tmp_path / "data",
        food_orders=("order_id order_total_amount", existing_orders),
        order_feed=("line_id received_at line", feed_lines),
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        error_expr = F.raise_error("stopped").cast("int")
        patch.setattr(
            loading, "upsert", lambda df, *_: df.withColumn("outcome", error_expr)
        )
        loading.upsert_orders(spark, data_dir, tmp_path)
    assert Outputs(spark, tmp_path).table("food_orders").read().count() == len(
        existing_orders
    )

    expected = {
        ("a", 3.0): "updated",
        ("b", 5.0): "kept",
        (None, 6.0): "kept",
        ("new", None): "inserted",
    }
    first_df, rerun_df = (
        loading.upsert_orders(spark, data_dir, tmp_path) for _ in range(2)
    )
    assert collect_multiset(first_df, "order_id", "order_total_amount", "outcome") == {
        (*row, outcome): 1 for row, outcome in expected.items()
    }
    assert collect_multiset(rerun_df) == collect_multiset(first_df)


def test_consumer_upsert_preserves_outcomes_on_rerun(spark, data_root, tmp_path):
    first_run, rerun = (
        collect_multiset(
            loading.upsert_consumers(spark, data_root / "sf0.001", tmp_path)
        )
        for _ in range(2)
    )
    assert rerun == first_run and {row[-1] for row in first_run} == {
        "kept",
        "updated",
        "inserted",
    }


def test_incremental_metrics_count_late_arriving_orders_with_null_timestamp(
    spark, tmp_path
):
    orders = [("a", "1", at("2019-01-01")), ("a", "2", None)]
    for count in (0, 1, 2, 2):
        data_dir = write_inputs(
            tmp_path / "data",
            food_orders=("customer_id order_id order_created_at", orders[:count]),
        )
        metrics_df = loading.incremental_customer_metrics(spark, data_dir, tmp_path)
        assert list(collect_multiset(metrics_df, "order_count")) == [(count,)][:count]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = storage.materialize(spark.range(5))
    published_df = VersionedTable(spark, tmp_path).write(spark.range(5))
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    storage.release_scratch_tables(scratch_df.select("id"), published_df)
    assert scratch_dir.exists() and published_df.count() == 5
    storage.release_scratch_tables(scratch_df)
    assert (
        not scratch_dir.exists()
        and spark.conf.get(storage.SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_restatement_rewrites_only_affected_dates_and_is_idempotent(spark, tmp_path):
    orders = [
        ("a", at("2019-01-01"), 1.0),
        ("a", at("2019-01-01"), 1.0),
        ("b", at("2019-01-05"), 7.0),
    ]
    line = '{"order_id": "a", "order_total_amount": 3.5}'
    data_dir = write_inputs(
        tmp_path / "data",
        food_orders=("order_id order_created_at order_total_amount", orders),
        order_feed=("line_id received_at line", [(1, at("2019-03-01"), line)]),
    )
    for _ in range(2):
        changes_df = loading.restate_daily_results(spark, data_dir, tmp_path)
        assert set(collect_multiset(changes_df)) == {
            (date(2019, 1, 1), None, 2, 0, 200, 0),
            (None, None, 0, 1, 0, 350),
        }
    daily_results = DailyResults(Outputs(spark, tmp_path))
    assert (
        len(daily_results.published.versions()),
        daily_results.restated.read().count(),
    ) == (1, 2)
    assert set(collect_multiset(daily_results.read())) == {
        (date(2019, 1, 5), None, 1, 700),
        (None, None, 1, 350),
    }
