"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance, as summation order can vary."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual.to_pylist(), float_cols),
        _sort_rows(expected.to_pylist(), float_cols),
    ):
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_close(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {dtype.value_type}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sort_rows(rows: Iterable[dict], float_cols: set[str]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            str(value) if isinstance(value, list) else value
            for name, value in row.items()
            if name not in float_cols
        ]
        rounded_values = [
            value and float(f"{value:.7g}")
            for name, value in row.items()
            if name in float_cols
        ]
        return tuple((value is None, value) for value in exact_values + rounded_values)

    return sorted(rows, key=sort_key)


def _values_close(col_name: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if col_name.endswith(("p_value", "q_value")):
        # Probabilities can be tiny, so they must match within a relative tolerance.
        return math.isclose(actual, expected, rel_tol=1e-6, abs_tol=1e-300)
    return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
