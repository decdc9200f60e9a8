"""Exact distributed order statistics. Spark's built-in ``percentile`` collects all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.running import with_running_aggregates, total


def compute_cumulative_counts(
    df: DataFrame, *value_cols: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values with their cumulative counts in ascending value order.

    ``copies`` is the number of rows with the value, ``reached`` is the cumulative count including those rows, and
    ``reached_overall`` is the group size.
    """
    counts_df = df.groupBy(*by, *value_cols).agg(F.count("*").alias("copies"))
    return with_running_aggregates(
        counts_df, value_cols, {"reached": total("copies")}, by, overall=True
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Return an aggregate over ``compute_cumulative_counts`` output that selects the value at a 1-based position."""
    return F.min(F.when(F.col("reached") >= position, F.col(value_col)))


def percentile(
    value_col: str, percent: Column | int, count: str = "reached_overall"
) -> Column:
    """Return an aggregate over ``compute_cumulative_counts`` output for a percentile of the ``count`` smallest values.

    The result is linearly interpolated between the two adjacent values, or null if there are no values.
    """
    position = F.when(F.col(count) > 0, (F.col(count) - 1) * percent / 100 + 1)
    lower = value_at_position(value_col, F.floor(position))
    upper = value_at_position(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
