"""Jobs must take their dates and prices from the campaign they are given, never from the default one."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from promolift import Campaign
from promolift.plans import effects, monitoring
from promolift.plans.registry import get_jobs, get_sql_definition
from promolift.sources.schemas import TABLE_SCHEMAS, TIMESTAMP
from tests.comparing import assert_tables_equal, run_duckdb_query

# The calendar repeats after 28 years, weekdays included.
SHIFT_YEARS = 28
# Their results name the year of sign-up, or depend on daylight saving, which has been abolished since.
YEAR_DEPENDENT_JOBS = {"sample_ratio_check", "local_hour_lift"}


def drop_temporal_columns(rows: pa.Table) -> pa.Table:
    return rows.drop_columns(
        [field.name for field in rows.schema if pa.types.is_temporal(field.type)]
    )


def test_moving_the_data_and_the_campaign_in_time_changes_no_figure(
    spark, data_root, tmp_path
):
    original = data_root / "sf0.001"
    for name, schema in TABLE_SCHEMAS.items():
        times = {field.name for field in schema if field.dataType == TIMESTAMP}
        columns = (
            f"{col} + INTERVAL {SHIFT_YEARS} YEAR AS {col}" if col in times else col
            for col in schema.names
        )
        pq.write_table(
            run_duckdb_query(original, f"SELECT {', '.join(columns)} FROM {name}"),
            tmp_path / f"{name}.parquet",
        )
    days = {
        name: day for name, day in vars(Campaign()).items() if isinstance(day, date)
    }
    later = replace(
        Campaign(),
        **{
            name: day.replace(year=day.year + SHIFT_YEARS) for name, day in days.items()
        },
    )

    def check(job):
        moved = job(spark, tmp_path, later).toArrow()
        assert_tables_equal(
            drop_temporal_columns(moved),
            drop_temporal_columns(run_duckdb_query(original, get_sql_definition(job))),
        )

    dated = [
        job
        for job in get_jobs().values()
        if "campaign" in inspect.signature(job).parameters and get_sql_definition(job)
    ]
    with ThreadPoolExecutor(6) as pool:
        checks = {
            job.__name__: pool.submit(check, job)
            for job in dated
            if job.__name__ not in YEAR_DEPENDENT_JOBS
        }
    assert {
        name: done.exception() for name, done in checks.items() if done.exception()
    } == {}


@pytest.mark.parametrize(
    "job", [monitoring.retention_by_arm, effects.difference_in_differences]
)
def test_monthly_jobs_say_when_the_history_is_too_short(spark, data_root, job):
    fortnight = Campaign(
        date(2018, 11, 20), date(2018, 12, 1), date(2018, 12, 15), date(2019, 1, 5)
    )
    with pytest.raises(ValueError, match="whole month"):
        job(spark, data_root / "sf0.001", fortnight)


@pytest.mark.parametrize(
    "fault", [{"end": date(2018, 1, 1)}, {"silver_from": 80}, {"target_share": 1}]
)
def test_inconsistent_assumptions_are_refused(fault):
    with pytest.raises(ValueError):
        Campaign(**fault)
