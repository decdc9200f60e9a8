"""Reshaping helpers shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_literals(values: Iterable) -> Column:
    """Return a generator expression that emits one row per literal in a short list of ``values``."""
    return F.explode(F.lit(list(values)))


def stack_cases(label_col: str, cases: Mapping[object, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per case: its label in ``label_col``, then its named values."""
    structs = (
        F.struct(F.lit(label).alias(label_col), *named(**values))
        for label, values in cases.items()
    )
    return F.inline(F.array(*structs))


def pad_groups(rows: DataFrame, **key_values: Iterable) -> DataFrame:
    """Append a null-filled row for each combination of key values, so that empty groups are reported."""
    padding_df = rows.sparkSession.range(1, numPartitions=1)
    for key, values in key_values.items():
        padding_df = padding_df.withColumn(key, explode_literals(values))
    return rows.unionByName(padding_df.select(*key_values), allowMissingColumns=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return an aggregate expression that sums the non-null values, or gives 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
