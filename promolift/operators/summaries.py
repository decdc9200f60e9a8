"""Mergeable summary statistics for a numeric column.

A summary has five columns: the count ``n``, the sum ``total``, the sum of squared deviations from the mean
``m2``, the minimum ``low`` and the maximum ``high``. This allows orders to be pre-aggregated before a join
and weighted after it, avoiding join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from promolift.campaign import ARMS
from promolift.functions.labels import when_arm
from promolift.operators.shaping import named, sum_or_zero

SUMMARY_COLUMNS = ["n", "total", "m2", "low", "high"]


def summarize(value_col: str) -> list[Column]:
    """Return the aggregate expressions that summarize a column's non-null values."""
    return named(
        n=F.count(value_col),
        total=F.sum(value_col),
        m2=F.var_pop(value_col) * F.count(value_col),
        low=F.min(value_col),
        high=F.max(value_col),
    )


def constant_summary(value: Column, count: Column) -> dict[str, Column]:
    """Return the summary columns for ``value`` repeated ``count`` times."""
    return {
        "n": count,
        "total": value * count,
        "m2": F.lit(0.0),
        "low": value,
        "high": value,
    }


def replicate_summaries(summaries_df: DataFrame, weight: Column) -> DataFrame:
    """Apply a frequency weight to each summary, as if every value occurred ``weight`` times."""
    return summaries_df.withColumns(
        {name: weight * F.col(name) for name in ("n", "total", "m2")}
    )


def pool_over_window(summaries_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each summary with the pooled summary of its window partition, which must be small."""
    return _recentre_on_pooled_mean(summaries_df, window).withColumns(
        {
            name: aggregate.over(window)
            for name, aggregate in _merge_aggregates().items()
        }
    )


def pool_summaries(summaries_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the summaries of each group into one. ``by`` must not be empty.

    Spark has no weighted variance, and the naive sum-of-squares formula suffers catastrophic cancellation
    when one heavily weighted summary dominates. Summaries with equal counts need no weights, so they are
    merged first, map-side, with Spark's numerically stable variance. That leaves one row per distinct count,
    at most sqrt(2 N) for a group of N values, and these rows are then merged around their pooled mean.
    """
    return _pool_across_sizes(_pool_by_size(summaries_df, by), by)


def pivot_arms(pooled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot one summary per group and arm into one row per group, with the same columns as ``arm_moments``."""
    mean = F.expr("try_divide(total, n)")
    variance = F.expr(
        "CASE WHEN n < 2 THEN NULL WHEN low = high THEN 0D ELSE m2 / (n - 1) END"
    )
    moments = []
    for arm in ARMS:
        moments += [
            sum_or_zero(when_arm(arm, "n")).alias(f"{arm}_n"),
            F.max(when_arm(arm, mean)).alias(f"{arm}_mean"),
            F.max(when_arm(arm, variance)).alias(f"{arm}_var"),
        ]
    return pooled_df.groupBy(*by).agg(*moments)


def pooled_arm_moments(summaries_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``arm_moments`` of each group from any number of summaries per group and arm."""
    keys = [*by, "is_target"]
    per_size_df = _pool_by_size(summaries_df, keys)
    # Co-locate both arms of each group in one partition so that the remaining steps share a single shuffle.
    return pivot_arms(
        _pool_across_sizes(per_size_df.repartition(*by or keys), keys), by
    )


def _pool_by_size(summaries_df: DataFrame, by: Sequence[str]) -> DataFrame:
    between_m2 = F.expr("var_pop(try_divide(total, n)) * sum(n)")
    aggregates = _merge_aggregates() | {"m2": F.sum("m2") + between_m2}
    return summaries_df.groupBy(*by, F.col("n").alias("_size")).agg(
        *named(**aggregates)
    )


def _pool_across_sizes(per_size_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        _recentre_on_pooled_mean(per_size_df, Window.partitionBy(*by))
        .groupBy(*by)
        .agg(*named(**_merge_aggregates()))
    )


def _merge_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge summaries whose ``m2`` is centred on the same mean."""
    return {name: F.sum(name) for name in ("n", "total", "m2")} | {
        "low": F.min("low"),
        "high": F.max("high"),
    }


def _recentre_on_pooled_mean(summaries_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Recentre each summary's ``m2`` on the pooled mean of its window partition."""
    pooled_mean = F.try_divide(F.sum("total").over(window), F.sum("n").over(window))
    mean_diff = F.expr("try_divide(total, n)") - pooled_mean
    return summaries_df.withColumn("m2", F.col("m2") + F.col("n") * F.pow(mean_diff, 2))
