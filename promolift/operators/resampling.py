"""Exact bootstrap and permutation resampling for groups too large for a single task.

Each group's rows are numbered and split into blocks. Each draw first allocates its sample size across the blocks
by recursively bisecting the block range with a binomial (with replacement) or hypergeometric (without) split.
Splits are seeded by their position in that tree, so blocks compute consistent sample counts independently. Each
block then samples its rows in NumPy and returns one sum per draw. The draws have exactly the same distribution as
resampling the whole group, input rows are never replicated, and task retries are deterministic.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from promolift.operators.joins import get_shuffle_partitions
from promolift.operators.running import Fold, with_running_aggregates, total

BLOCK_ROWS = 8_192
# Draw index reserved for the observed data, without resampling.
OBSERVED_DRAW = 0

SplitSampler = Callable[[np.random.Generator, np.ndarray, int, int], np.ndarray]

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_means(
    rows: DataFrame,
    value_cols: Sequence[str],
    key: str,
    by: str,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Return the bootstrap means of ``value_cols`` per group and ``draw``.

    Each draw samples as many rows as the group has, with replacement. Draws are numbered from 1, and
    ``OBSERVED_DRAW`` holds the observed means. ``key`` must uniquely identify a row.
    """

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values("_row")[list(value_cols)].to_numpy(float)
        group_size = block["_row_overall"].iat[0]
        rng, sample_counts = _sample_block_counts(
            block, np.full(num_draws, group_size), seed, _split_with_replacement
        )
        sums = [values.sum(axis=0)]
        for count in sample_counts:
            row_weights = np.bincount(
                rng.integers(len(values), size=count), minlength=len(values)
            )
            sums.append(np.einsum("i,ij->j", row_weights.astype(float), values))
        partial_means = pd.DataFrame(np.array(sums) / group_size, columns=value_cols)
        return partial_means.assign(**{by: block[by].iat[0]}, draw=range(num_draws + 1))

    schema = f"{by} {dict(rows.dtypes)[by]}, draw int, {', '.join(f'{value} double' for value in value_cols)}"
    per_block_df = _group_into_blocks(
        rows.select(by, key, *value_cols), key, by
    ).applyInPandas(resample_block, schema)
    return per_block_df.groupBy(by, "draw").agg(
        *(F.sum(value).alias(value) for value in value_cols)
    )


def permutation_means(
    rows: DataFrame,
    value: str,
    is_chosen: Column,
    key: str,
    by: str,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Return the mean of ``value`` in a random subset and in its complement, per group and ``draw``.

    ``OBSERVED_DRAW`` uses the rows matching ``is_chosen``, and every random subset has the same size. The output
    columns are ``chosen_n``, ``chosen_mean``, ``other_n`` and ``other_mean``. ``key`` must uniquely identify a row.
    """

    def permute_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_row")
        values = block[value].to_numpy(float)
        subset_size = block["_picks_overall"].iat[0]
        observed = values[block["_chosen"] == 1]
        rng, sample_counts = _sample_block_counts(
            block, np.full(num_draws, subset_size), seed, _split_without_replacement
        )
        sums = [
            rng.choice(values, count, replace=False, shuffle=False).sum()
            for count in sample_counts
        ]
        subset_stats = pd.DataFrame(
            {
                "picked": [len(observed), *sample_counts],
                "picked_sum": [observed.sum(), *sums],
            }
        )
        return subset_stats.assign(
            **{by: block[by].iat[0]},
            draw=range(num_draws + 1),
            size=len(values),
            sum=values.sum(),
        )

    schema = f"{by} {dict(rows.dtypes)[by]}, draw int, picked long, picked_sum double, size long, sum double"
    flagged_df = rows.select(by, key, value, is_chosen.cast("int").alias("_chosen"))
    return (
        _group_into_blocks(flagged_df, key, by, _picks=total("_chosen"))
        .applyInPandas(permute_block, schema)
        .groupBy(by, "draw")
        .agg(
            F.expr("sum(picked) AS chosen_n"),
            F.expr("try_divide(sum(picked_sum), sum(picked)) AS chosen_mean"),
            F.expr("sum(size - picked) AS other_n"),
            F.expr(
                "try_divide(sum(sum - picked_sum), sum(size - picked)) AS other_mean"
            ),
        )
    )


def _group_into_blocks(
    rows: DataFrame, key: str, by: str, **group_totals: Fold
) -> GroupedData:
    """Number each group's rows in ``key`` order, attach the group totals, and group the rows into blocks."""
    folds = {"_row": total("_one"), **group_totals}
    numbered_df = with_running_aggregates(
        rows.withColumn("_one", F.lit(1)), [key], folds, [by], overall=True
    )
    block_cols = {
        "_block": F.expr(f"(_row - 1) div {BLOCK_ROWS}"),
        "_stream": F.shiftrightunsigned(F.xxhash64(by), 1),
    }
    # Blocks are small but CPU-intensive, so fix the partition count to stop AQE from coalescing them by byte size.
    blocks_df = (
        numbered_df.withColumns(block_cols)
        .drop(key)
        .repartition(get_shuffle_partitions(rows), by, "_block")
    )
    return blocks_df.groupBy(by, "_block")


def _sample_block_counts(
    block: pd.DataFrame, picks: np.ndarray, seed: int, split_sampler: SplitSampler
) -> tuple[np.random.Generator, np.ndarray]:
    """Return the block's RNG and its sample count per draw, given the group-level sample sizes in ``picks``."""
    block_index, stream_id, group_size = (
        int(block[name].iat[0]) for name in ("_block", "_stream", "_row_overall")
    )
    start, end = 0, -(-group_size // BLOCK_ROWS)
    while True:
        rng = np.random.default_rng([seed, stream_id, start, end])
        if end - start == 1:
            return rng, picks
        mid = (start + end) // 2
        left_size = (mid - start) * BLOCK_ROWS
        right_size = min(end * BLOCK_ROWS, group_size) - mid * BLOCK_ROWS
        left_picks = split_sampler(rng, picks, left_size, right_size)
        start, end, picks = (
            (start, mid, left_picks)
            if block_index < mid
            else (mid, end, picks - left_picks)
        )


def _split_with_replacement(
    random: np.random.Generator, picks: np.ndarray, left: int, right: int
) -> np.ndarray:
    return random.binomial(picks, left / (left + right))


def _split_without_replacement(
    random: np.random.Generator, picks: np.ndarray, left: int, right: int
) -> np.ndarray:
    """Draw exact hypergeometric samples for any population size; NumPy's sampler is limited to a billion rows.

    Bernoulli sampling gives a uniform subset of approximately the requested size. The same method is then used to
    remove the surplus from the sampled rows, or fill the shortfall from the unsampled rows. Each iteration reduces
    the remaining count to about its square root.
    """
    left_sizes = np.full_like(picks, left)
    right_sizes = np.full_like(picks, right)
    left_total = np.zeros_like(picks)
    sign = np.ones_like(picks)
    while picks.any():
        probability = picks / np.maximum(left_sizes + right_sizes, 1)
        left_picks = random.binomial(left_sizes, probability)
        right_picks = random.binomial(right_sizes, probability)
        left_total += sign * left_picks
        surplus = left_picks + right_picks - picks
        has_surplus = surplus > 0
        left_sizes = np.where(has_surplus, left_picks, left_sizes - left_picks)
        right_sizes = np.where(has_surplus, right_picks, right_sizes - right_picks)
        picks = np.abs(surplus)
        sign = np.where(has_surplus, -sign, sign)
    return left_total
