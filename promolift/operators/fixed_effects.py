"""Distributed least squares with multiple high-dimensional fixed effects.

The first factor, the unit, is absorbed exactly by demeaning. The effects of the remaining factors are the solution
of a sparse linear system, solved by conjugate gradients. The matrix and all vectors are DataFrames, and a
matrix-vector product is a join and an aggregation. The matrix keeps its partitioning and each vector is shuffled to
match, so the data collected on one machine per iteration does not grow with the number of levels.

A diagonal preconditioner alone propagates information one edge per iteration, so a chain of levels needs as many
iterations as its length. The levels are therefore also coarsened into a bounded number of groups, whose system is
solved directly in each iteration (a two-level additive Schwarz method). This affects only the convergence rate, not
the resulting slope.

The iteration follows Chronopoulos and Gear (1989), so each iteration's dot products are computed in one pass. It
solves for the regressor and the outcome together, which makes the slope's error the product of their two errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.operators.coarsening import coarse_groups
from promolift.operators.joins import (
    TRIVIAL_BYTES,
    HotKeys,
    estimate_size_bytes,
    lookup,
    get_shuffle_partitions,
)
from promolift.operators.shaping import named, union_all
from promolift.sources.storage import (
    cached,
    frees_scratch,
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# The two right-hand sides: the regressor and the outcome.
SIDES = ("x", "y")
# The slope is not identified if the fixed effects leave less than this fraction of the regressor's variation.
COLLINEARITY_TOLERANCE = 1e-10
# Variation below this fraction of a column's sum of squares is floating-point noise and must not be fitted.
NOISE_FLOOR = 1e-24


@frees_scratch
def absorbed_slope(
    rows: DataFrame,
    outcome: str,
    regressor: str,
    weight: str,
    factors: Sequence[str],
    tolerance: float = 1e-11,
    max_groups: int = 2_048,
) -> float | None:
    """Return the weighted least-squares slope of ``outcome`` on ``regressor``, with a fixed effect per factor level.

    Returns None if the regressor is collinear with the fixed effects. There is no iteration limit. Raises
    RuntimeError if rounding error leaves no descent direction before the solver has converged.

    Args:
        rows: The observations, without nulls. They are scanned twice.
        factors: Two or more columns, with the highest-cardinality one first.
        tolerance: Convergence threshold for the squared residuals, relative to the variation to be explained.
        max_groups: The maximum number of groups solved directly. By default their matrix takes up to 32 MB.
    """
    demeaned_df, moments = materialize_with_metrics(
        _demean_by_unit(rows, outcome, regressor, weight, factors),
        **{a + b: F.expr(f"sum(weight * {a} * {b})") for a, b in ("xx", "xy", "yy")},
        **{
            f"noise_{side}": NOISE_FLOOR
            * F.expr(f"sum(weight * pow({side} + mean_{side}, 2))")
            for side in SIDES
        },
    )
    if moments["xx"] is None or moments["xx"] <= moments["noise_x"]:
        return None
    system = _NormalEquations(demeaned_df)
    release_scratch_tables(demeaned_df)
    preconditioner = _Preconditioner(system, len(factors) - 1, max_groups)
    state = materialize(preconditioner.with_groups(system.starting_state()))
    solvers = [
        _ConjugateGradientState(side, moments[f"noise_{side}"]) for side in SIDES
    ]
    with ExitStack() as cache_stack:
        for layout in system.layouts:
            cache_stack.enter_context(cached(layout))
        current_df = state
        while True:
            # Materialize because the matrix-vector product reads this vector several times.
            preconditioned_df = materialize(preconditioner.with_scaled(state))
            previous_df, (current_df, dots) = current_df, _stored_with_dot_products(
                system.with_product(preconditioned_df)
            )
            release_scratch_tables(previous_df, preconditioned_df)
            unexplained = moments["xx"] - dots["explained_x"]
            if unexplained <= COLLINEARITY_TOLERANCE * moments["xx"]:
                return None
            variation = {"x": unexplained, "y": moments["yy"]}
            if all(
                dots[f"error_{side}"]
                <= tolerance * variation[side] + moments[f"noise_{side}"]
                for side in SIDES
            ):
                return (moments["xy"] - dots["explained_y"]) / unexplained
            updates = [update for solver in solvers for update in solver.advance(dots)]
            if not any(solver.length for solver in solvers):
                raise RuntimeError(
                    "the fixed effects stopped improving before they converged"
                )
            state = current_df.selectExpr(
                "level", "number", "alone", "diagonal", "goal", *updates
            )


def _demean_by_unit(
    rows: DataFrame, outcome: str, regressor: str, weight: str, factors: Sequence[str]
) -> DataFrame:
    """Subtract the weighted ``unit`` means from each row and list its other factors' levels in ``levels``."""
    unit, *other_factors = factors
    level_exprs = ", ".join(
        f"'{index}:' || string({factor})" for index, factor in enumerate(other_factors)
    )
    values_df = rows.selectExpr(
        f"{unit} AS unit",
        f"array({level_exprs}) AS levels",
        f"double({weight}) AS weight",
        f"{regressor} AS x",
        f"{outcome} AS y",
    )
    unit_means_df = values_df.groupBy("unit").agg(
        F.sum("weight").alias("unit_weight"),
        *(
            F.expr(f"sum(weight * {side}) / sum(weight) AS mean_{side}")
            for side in SIDES
        ),
    )
    return lookup(values_df, unit_means_df, "unit").withColumns(
        {side: F.expr(f"{side} - mean_{side}") for side in SIDES}
    )


def _stored_with_dot_products(state: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Materialize the state and compute each right-hand side's error, curvature and explained covariation with x."""
    products = {}
    for side in SIDES:
        products[f"error_{side}"] = f"residual_{side} * scaled_{side}"
        products[f"curvature_{side}"] = f"product_{side} * scaled_{side}"
        products[f"explained_{side}"] = (
            f"goal * solution_{side} + solution_x * residual_{side}"
        )
    sums = {
        name: F.expr(f"coalesce(sum({product}), 0D)")
        for name, product in products.items()
    }
    return materialize_with_metrics(state, **sums)


class _SparseMatrix:
    """A sparse matrix of (``source``, ``target``, ``value``) entries, partitioned once for repeated products.

    Entries are partitioned by source and joined to the shuffled vector. Entries with a hot source are partitioned by
    target instead, and those vector rows are broadcast. Hot sources are capped, so neither layout overloads a task.
    """

    def __init__(self, table: DataFrame, source: str, target: str, value: str) -> None:
        entries_df = table.selectExpr(
            f"{source} AS source", f"{target} AS target", f"{value} AS value"
        )
        self.hot = HotKeys(entries_df, "source")
        # Spark does not coalesce the partitions of a cached table, so use fewer for a small one.
        num_partitions = min(
            get_shuffle_partitions(table),
            1 + estimate_size_bytes(table) // TRIVIAL_BYTES,
        )
        non_hot_df = entries_df.filter(~self.hot.is_hot())
        self.layouts = [
            non_hot_df.repartition(num_partitions, "source").sortWithinPartitions(
                "source"
            )
        ]
        if self.hot.parts:
            self.layouts.append(
                entries_df.filter(self.hot.is_hot()).repartition(
                    num_partitions, "target"
                )
            )

    def terms(self, vector_df: DataFrame) -> DataFrame:
        """Return each entry's ``target`` and its value times the vector's ``source`` element, per right-hand side."""
        non_hot_df, *hot_dfs = self.layouts
        joined_dfs = [non_hot_df.join(vector_df.hint("merge"), "source")]
        joined_dfs += [
            hot_df.join(F.broadcast(vector_df.filter(self.hot.is_hot())), "source")
            for hot_df in hot_dfs
        ]
        return union_all(joined_dfs).selectExpr(
            "target", *(f"value * {side} AS {side}" for side in SIDES)
        )


class _NormalEquations:
    """Normal equations for the level effects: each level pair's co-occurrence weight minus the part units absorb.

    ``overlaps`` holds the first term. The second would need every pair of levels within a unit, so it is applied
    implicitly: a vector is multiplied through ``links`` from levels to units, and back.
    """

    def __init__(self, demeaned_df: DataFrame) -> None:
        exploded_df = demeaned_df.withColumn("level", F.explode("levels"))
        self.links = materialize(
            exploded_df.groupBy("unit", "level").agg(
                F.sum("weight").alias("weight"),
                F.expr("sum(weight) / max(unit_weight) AS share"),
                *(F.expr(f"sum(weight * {side}) AS {side}") for side in SIDES),
            )
        )
        level_pairs_df = exploded_df.withColumn("partner", F.explode("levels"))
        self.overlaps = materialize(
            level_pairs_df.groupBy("level", "partner").agg(
                F.sum("weight").alias("weight")
            )
        )
        self.hot_units, self.hot_levels = HotKeys(self.links, "unit"), HotKeys(
            self.links, "level"
        )
        self.hot_overlaps = HotKeys(self.overlaps, "level")
        self.shared = _SparseMatrix(self.overlaps, "level", "partner", "weight")
        self.to_units = _SparseMatrix(self.links, "level", "unit", "share")
        self.from_units = _SparseMatrix(self.links, "unit", "level", "-weight")
        self.layouts = [
            *self.shared.layouts,
            *self.to_units.layouts,
            *self.from_units.layouts,
        ]

    def starting_state(self) -> DataFrame:
        """Return the initial state with all effects at zero, omitting levels that the units fully absorb."""
        level_sums_df = self.links.groupBy("level").agg(
            F.expr("sum(weight * (1 - share)) AS diagonal"),
            F.sum("x").alias("goal"),
            *(F.sum(side).alias(f"residual_{side}") for side in SIDES),
        )
        zero_exprs = (
            f"0D AS {vector}_{side}"
            for side in SIDES
            for vector in ("direction", "image", "solution")
        )
        return level_sums_df.filter("diagonal > 0").selectExpr("*", *zero_exprs)

    def with_product(self, state: DataFrame) -> DataFrame:
        """Add ``product_*``, the matrix times the ``scaled_*`` residuals."""
        vector_df = state.selectExpr(
            "level AS source", *(f"scaled_{side} AS {side}" for side in SIDES)
        )
        by_unit = self.to_units.terms(vector_df).groupBy(
            F.col("target").alias("source")
        )
        unit_means_df = by_unit.agg(*(F.sum(side).alias(side) for side in SIDES))
        terms_df = union_all(
            [self.shared.terms(vector_df), self.from_units.terms(unit_means_df)]
        )
        sums = (F.sum(side).alias(f"product_{side}") for side in SIDES)
        products_df = terms_df.groupBy(F.col("target").alias("level")).agg(*sums)
        return state.join(products_df.hint("merge"), "level")


class _Preconditioner:
    """An approximate inverse of the normal equations: exact between groups of levels, diagonal within a group."""

    def __init__(
        self, system: _NormalEquations, factor_count: int, max_groups: int
    ) -> None:
        self.groups, size = _assign_level_groups(system, factor_count, max_groups)
        overlaps = self._grouped(system.overlaps, system.hot_overlaps)
        overlaps = self._grouped(
            overlaps.selectExpr("partner AS level", "number AS row", "weight")
        )
        overlaps = _to_dense_matrix(
            overlaps.selectExpr(f"row * {size} + number AS cell", "weight AS value"),
            size,
        )
        absorbed = _to_dense_matrix(
            _compute_absorbed_entries(
                self._grouped(system.links, system.hot_levels), size
            ),
            size,
        )
        scale = 1 / np.sqrt(overlaps.diagonal())
        eigvals, eigvecs = np.linalg.eigh(
            (overlaps - absorbed) * np.outer(scale, scale)
        )
        # The system is singular because a constant can be shifted between factors. Drop the null-space directions.
        self.root = (
            scale[:, None]
            * eigvecs[:, eigvals > COLLINEARITY_TOLERANCE]
            / np.sqrt(eigvals[eigvals > COLLINEARITY_TOLERANCE])
        )

    def with_groups(self, state: DataFrame) -> DataFrame:
        """Add each level's group ``number`` and singleton flag ``alone``, both required by ``with_scaled``."""
        return state.join(self.groups.hint("merge"), "level", "left")

    def with_scaled(self, state: DataFrame) -> DataFrame:
        """Add ``scaled_*``, the preconditioned residuals. Levels in singleton groups need no diagonal term."""
        residual_sums = (F.sum(f"residual_{side}").alias(side) for side in SIDES)
        group_sums = (
            state.filter("number IS NOT NULL")
            .groupBy("number")
            .agg(*residual_sums)
            .toArrow()
        )
        root = self.root[group_sums["number"].to_numpy()]
        corrections = {
            f"shift_{side}": root @ (group_sums[side].to_numpy() @ root)
            for side in SIDES
        }
        # Safe to broadcast: there is only one row per group.
        corrections = F.broadcast(
            state.sparkSession.createDataFrame(
                pa.table({"number": group_sums["number"], **corrections})
            )
        )
        scaled_template = "coalesce(shift_{0}, 0) + if(alone, 0, residual_{0} / diagonal) AS scaled_{0}"
        return state.join(corrections, "number", "left").selectExpr(
            *state.columns, *map(scaled_template.format, SIDES)
        )

    def _grouped(self, rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        return lookup(
            rows, self.groups, "level", how="inner", hot=hot, prefer_shuffle=True
        )


def _assign_level_groups(
    system: _NormalEquations, factor_count: int, max_groups: int
) -> tuple[DataFrame, int]:
    """Return each grouped ``level`` with its group ``number`` and singleton flag ``alone``, plus the group count.

    A group never spans factors. Low-cardinality factors, such as months, are allocated first and so stay unmerged.
    """
    factor_dfs, group_count = [], 0
    for factor in reversed(range(factor_count)):
        in_factor = F.col("level").startswith(f"{factor}:")
        group_budget = (max_groups - group_count) // (factor + 1)
        groups_df = (
            system.overlaps.filter(in_factor)
            .filter("level = partner")
            .selectExpr("level AS node", "level AS group")
        )
        if groups_df.count() > group_budget:
            groups_df = coarse_groups(
                _build_level_edges(system.links.filter(in_factor), system.hot_units),
                group_budget,
            )
        # The unpartitioned window is safe: it has at most group_budget rows.
        group_id = (
            F.row_number().over(Window.orderBy("group")).cast("long") + group_count - 1
        )
        group_flags_df = groups_df.groupBy("group").agg(
            (F.count("*") == 1).alias("alone")
        )
        group_ids_df, metrics = materialize_with_metrics(
            group_flags_df.withColumn("number", group_id), groups=F.count("*")
        )
        factor_dfs.append(
            lookup(groups_df, group_ids_df, "group").selectExpr(
                "node AS level", "number", "alone"
            )
        )
        group_count += metrics["groups"]
    return materialize(union_all(factor_dfs)), group_count


def _build_level_edges(links: DataFrame, hot_units: HotKeys) -> DataFrame:
    """Connect each unit's levels to its highest-weight level, forming a star graph rather than all pairs."""
    hubs_df = links.groupBy("unit").agg(
        F.max(F.struct("weight", "level"))["level"].alias("other")
    )
    return lookup(links, hubs_df, "unit", hot=hot_units).selectExpr(
        "level AS node", "other", "weight"
    )


def _compute_absorbed_entries(links: DataFrame, size: int) -> DataFrame:
    """Compute the weight units absorb per group pair. Each task sums into one matrix to avoid exploding the pairs."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(size * size)
        for batch in batches:
            lengths = batch["groups"].value_lengths().to_numpy()
            group_id, weight, share = (
                field.to_numpy() for field in batch["groups"].flatten().flatten()
            )
            for length in np.unique(lengths):
                indices = np.flatnonzero(np.repeat(lengths == length, lengths)).reshape(
                    -1, length
                )
                for index in indices.T[:, :, None]:
                    np.add.at(
                        matrix,
                        group_id[index] * size + group_id[indices],
                        weight[index] * share[indices],
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(matrix), "value": matrix[matrix != 0]}
        )

    unit_groups_df = links.groupBy("unit", "number").agg(
        *named(weight=F.sum("weight"), share=F.sum("share"))
    )
    # The collected list is bounded even for a hot unit: it has at most one entry per group.
    units_df = unit_groups_df.groupBy("unit").agg(
        F.collect_list(F.struct("number", "weight", "share")).alias("groups")
    )
    return units_df.select("groups").mapInArrow(
        sum_outer_products, "cell long, value double"
    )


def _to_dense_matrix(entries_df: DataFrame, size: int) -> np.ndarray:
    sums = entries_df.groupBy("cell").agg(F.sum("value")).toArrow()
    matrix = np.zeros((size, size))
    matrix.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return matrix


class _ConjugateGradientState:
    """Tracks the conjugate gradient step size and error for one right-hand side."""

    def __init__(self, side: str, noise: float) -> None:
        self.side = side
        self.noise = noise
        self.error = self.length = 0.0

    def advance(self, dots: dict[str, float]) -> list[str]:
        """Return the SQL expressions for the next state. The step size is zero once solved to machine precision."""
        side = self.side
        error = dots[f"error_{self.side}"]
        momentum = error / self.error if self.length else 0.0
        curvature = dots[f"curvature_{side}"] - (
            momentum * error / self.length if self.length else 0.0
        )
        can_improve = curvature > 0 and error > self.noise
        self.error, self.length = error, error / curvature if can_improve else 0.0
        direction_expr = f"(scaled_{side} + {momentum!r}D * direction_{side})"
        image_expr = f"(product_{side} + {momentum!r}D * image_{side})"
        return [
            f"{direction_expr} AS direction_{side}",
            f"{image_expr} AS image_{side}",
            f"solution_{side} + {self.length!r}D * {direction_expr} AS solution_{side}",
            f"residual_{side} - {self.length!r}D * {image_expr} AS residual_{side}",
        ]
