"""Raking, or iterative proportional fitting: weighting a sample to match a population's totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import lookup
from promolift.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# A contingency table with up to this many cells is fitted inside tasks; a larger one takes a job per step.
MAX_CELLS_IN_TASK = 200_000


def rake(
    sample: DataFrame,
    population: DataFrame,
    traits: Sequence[str],
    group: str,
    sweeps: int,
) -> DataFrame:
    """Add a ``weight`` to ``sample``, raking each of its groups separately from a weight of 1.

    A sweep takes the traits in turn, and scales the weights of the rows with each value so that they add
    up to the population's rows with it. Null is a value. The population must contain the sample's values.
    Rows with equal traits always have equal weights, so the sweeps run on the counts of the combinations.
    """
    # Wrapped in a struct, a null trait joins like any other value.
    keys = {f"_trait{index}": F.struct(trait) for index, trait in enumerate(traits)}
    rows = materialize(sample.withColumns(keys))
    census = population.withColumns(keys).groupBy(*keys).count()
    cells = rows.groupBy(group, *keys).agg(
        F.count("*").alias("_rows"), F.lit(1.0).alias("weight")
    )
    for key in keys:
        cells = lookup(
            cells, census.groupBy(key).agg(F.sum("count").alias(f"{key}_wanted")), key
        )
    cells, measured = materialize_with_metrics(cells, size=F.count("*"))
    fit = _fit_with_pandas if measured["size"] <= MAX_CELLS_IN_TASK else _fit_with_joins
    weights = fit(cells, list(keys), group, sweeps).select(group, *keys, "weight")
    return lookup(rows, weights, group, *keys).drop(*keys)


def _fit_with_pandas(
    cells: DataFrame, keys: list[str], group: str, sweeps: int
) -> DataFrame:
    def fit(table):
        for key in keys * sweeps:
            present = (
                (table["weight"] * table["_rows"])
                .groupby(table[f"{key}_text"])
                .transform("sum")
            )
            table["weight"] = table["weight"] * table[f"{key}_wanted"] / present
        return table

    labelled = cells.withColumns({f"{key}_text": F.to_json(key) for key in keys})
    return labelled.groupBy(group).applyInPandas(fit, labelled.schema)


def _fit_with_joins(
    cells: DataFrame, keys: list[str], group: str, sweeps: int
) -> DataFrame:
    for key in keys * sweeps:
        present = cells.groupBy(group, key).agg(
            F.expr("sum(weight * _rows) AS _present")
        )
        scaled = lookup(cells, present, group, key).withColumn(
            "weight", F.expr(f"weight * {key}_wanted / _present")
        )
        superseded = cells
        cells = materialize(scaled.drop("_present"))
        release_scratch_tables(superseded)
    return cells
