"""Skew-tolerant running aggregates, row numbers and as-of joins.

A window function processes each group in a single task, so it does not scale to a global ranking of customers
or to a hot key that holds a third of the table. These operators range-partition the rows into slices of similar
size, regardless of group boundaries. Each slice is aggregated locally, then merged with offsets from the other
slices for the groups that span its two boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.operators.joins import HotKeys, get_shuffle_partitions
from promolift.sources.storage import materialize


class Fold(NamedTuple):
    """A single-column aggregate and the function that merges two of its partial results."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def total(column: str) -> Fold:
    """Return a fold that sums a column's non-null values."""
    return Fold(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def least(column: str) -> Fold:
    """Return a fold that takes the minimum of a column's non-null values."""
    return Fold(column, F.min, F.least)


def greatest(column: str) -> Fold:
    """Return a fold that takes the maximum of a column's non-null values."""
    return Fold(column, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[Column | str],
    folds: Mapping[str, Fold],
    by: Sequence[str] = (),
    overall: bool = False,
    keep: Column | None = None,
    repetitive: bool = False,
) -> DataFrame:
    """Add a running aggregate for each fold, from the start of the group through the current row.

    Ties in ``order`` are broken arbitrarily. The slices are materialized eagerly because the range
    partition boundaries would change if they were recomputed.

    Args:
        folds: The aggregates to add, keyed by output column name.
        by: The grouping columns; null is a valid key value. If empty, the whole table is one group.
        overall: Also add ``<name>_overall``, the aggregate over the whole group.
        keep: Filter for the output rows. Excluded rows are still aggregated, but need not be materialized.
        repetitive: Whether the input may contain many duplicate rows. These compress so well that AQE
            would coalesce their slices by byte size; this fixes the partition count to prevent that.
    """
    group_cols = list(by) or ["_everyone"]
    # Use the input partition ID as a tiebreaker so that even a run of identical rows can be split.
    tagged_df = rows.withColumns(
        {"_origin": F.spark_partition_id(), "_everyone": F.lit(True)}
    )
    num_partitions_arg = [get_shuffle_partitions(rows)] if repetitive else []
    sliced_df = (
        tagged_df.repartitionByRange(*num_partitions_arg, *by, *order, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
        # The window would otherwise hash-partition the slices, putting several from a large group in one task.
        .repartitionById(get_shuffle_partitions(rows), "_slice")
    )

    window = Window.partitionBy("_slice", *by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_cols = {"_closes": F.lead("_slice").over(window).isNull()}
    merged_cols = {}
    for name, fold in folds.items():
        before = F.col(f"_before_{name}")
        after = F.col(f"_after_{name}")
        local_cols[name] = fold.aggregate(fold.column).over(running_window)
        merged_cols[name] = fold.merge(before, F.col(name))
        if overall:
            local_cols[f"{name}_overall"] = fold.aggregate(fold.column).over(
                full_window
            )
            merged_cols[f"{name}_overall"] = fold.merge(
                fold.merge(before, after), F.col(f"{name}_overall")
            )

    output_filter = F.lit(True) if keep is None else keep
    partials_df = materialize(
        sliced_df.withColumns(local_cols).filter(output_filter | F.col("_closes"))
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
    offsets_df = F.broadcast(_compute_boundary_offsets(partials_df, group_cols, folds))
    join_condition = reduce(
        and_,
        (
            F.col(key).eqNullSafe(F.col(f"_edge_{key}"))
            for key in ["_slice", *group_cols]
        ),
    )
    return (
        partials_df.filter(output_filter)
        .join(offsets_df, join_condition, "left")
        .select(
            *rows.columns, *(value.alias(name) for name, value in merged_cols.items())
        )
    )


def _compute_boundary_offsets(
    partials_df: DataFrame, group_cols: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    """For the first and last group of each slice, aggregate the folds over the preceding and the following slices."""
    group_partial = F.struct(*group_cols, *folds)
    boundaries_df = (
        partials_df.filter("_closes")
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_partial), F.max(group_partial))).alias(
                "edges"
            )
        )
        .select("_slice", F.inline("edges"))
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    frames = {
        "before": group_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": group_window.orderBy(F.desc("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        ),
    }
    return boundaries_df.select(
        *(F.col(key).alias(f"_edge_{key}") for key in ["_slice", *group_cols]),
        *(
            fold.aggregate(name).over(frame).alias(f"_{side}_{name}")
            for name, fold in folds.items()
            for side, frame in frames.items()
        ),
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as the column ``name``."""
    return with_running_aggregates(
        rows.withColumn("_one", F.lit(1)), order, {name: total("_one")}, by
    ).drop("_one")


def as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    by: str,
    time_cols: tuple[str, str],
    folds: Mapping[str, Fold],
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """As-of join: for each probe row, aggregate the events with the same key at or before its timestamp.

    Probes and events are unioned into one timeline instead of joined pairwise, so the cost stays linear even
    for a key with many of both. Regular keys need one shuffle and a window; only hot keys are range-partitioned.
    An aggregate is null if no event matches. Null keys and timestamps never match.

    Args:
        by: The join key, present in both tables.
        time_cols: The timestamp columns of ``probes_df`` and ``events_df``, in that order.
        folds: The aggregates to add, each over a column of ``events_df``.
        forward: Match events at or after the probe timestamp instead.
        strict: Exclude events with exactly the same timestamp as the probe.
    """
    probe_time_col, event_time_col = time_cols
    probe_rows_df = probes_df.select(
        by,
        F.col(probe_time_col).alias("_at"),
        F.struct(*probes_df.drop(by).columns).alias("_probe"),
    )
    event_rows_df = events_df.dropna(subset=[by, event_time_col]).select(
        by,
        F.col(event_time_col).alias("_at"),
        *(F.col(fold.column).alias(f"_event_{name}") for name, fold in folds.items()),
    )
    is_probe = F.col("_probe").isNotNull()
    order = [
        F.desc_nulls_first("_at") if forward else F.asc_nulls_first("_at"),
        is_probe.desc() if strict else is_probe.asc(),
    ]
    timeline_df = probe_rows_df.unionByName(event_rows_df, allowMissingColumns=True)
    event_folds = {
        name: fold._replace(column=f"_event_{name}") for name, fold in folds.items()
    }
    running_window = (
        Window.partitionBy(by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: fold.aggregate(fold.column).over(running_window)
        for name, fold in event_folds.items()
    }

    hot_keys = HotKeys(timeline_df, by)
    result_df = (
        timeline_df.filter(~hot_keys.is_hot())
        .withColumns(running_cols)
        .filter(is_probe)
    )
    if hot_keys.parts:
        hot_df = timeline_df.filter(hot_keys.is_hot())
        result_df = result_df.unionByName(
            with_running_aggregates(
                hot_df, order, event_folds, [by], keep=is_probe, repetitive=True
            )
        )
    return result_df.select(by, "_probe.*", *folds).select(*probes_df.columns, *folds)
