"""Skew-aware fact-to-dimension joins that salt hot keys to spread them across tasks."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is salted, using one bucket per this many rows.
ROWS_PER_PART = 20_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to estimate key frequencies. The estimate affects only partitioning;
# every row is still joined.
PROBE_FRACTION = 0.01
# Key columns up to this size cannot overload a task, so skew detection is skipped.
TRIVIAL_BYTES = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. It tends to be too high after filters, aggregates and joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(rows) <= threshold


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


class HotKeys:
    """Key values that are too frequent for a single task. Detection is lazy and the result is cached."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self.keys = keys
        self._rows = rows
        self._digest = f"xxhash64({', '.join(keys)})"

    @cached_property
    def parts(self) -> dict[int, int]:
        """A mapping from the hash of each hot key, including null, to its number of salt buckets."""
        keys_df = self._rows.select(*self.keys)
        if estimate_size_bytes(keys_df) <= TRIVIAL_BYTES:
            return {}
        samples_per_bucket = ROWS_PER_PART * PROBE_FRACTION
        counts_df = (
            keys_df.sample(PROBE_FRACTION, seed=0).groupBy(F.expr(self._digest)).count()
        )
        hot_key_counts = (
            counts_df.filter(F.col("count") > samples_per_bucket)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        max_buckets = 4 * get_shuffle_partitions(keys_df)
        return {
            key_hash: min(math.ceil(count / samples_per_bucket), max_buckets)
            for key_hash, count in hot_key_counts
        }

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return F.expr(
            f"{self._digest} IN ({', '.join(f'{key_hash}L' for key_hash in self.parts)})"
            if self.parts
            else "false"
        )

    def part_count(self) -> Column:
        """Return the number of salt buckets for the row's key, which is 1 unless the key is hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.parts.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({map_entries})[{self._digest}]")
        ).otherwise(1)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    hot: HotKeys | None = None,
    prefer_shuffle: bool = False,
) -> DataFrame:
    """Return the rows of ``facts.join(dimension, keys, how)``, choosing a join strategy from input size and skew.

    A dimension within the broadcast threshold is broadcast. Otherwise both sides are shuffled: fact rows with
    a hot key are salted, and the matching dimension rows are replicated to every salt bucket. Adaptive query
    execution is not sufficient here, as it does not split a skewed join whose other side is an aggregate.
    The dimension should have few rows per key; if it may have many, use ``fan_out``.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
        hot: The hot keys, if they are already known or cheaper to detect upstream of ``facts``.
        prefer_shuffle: Broadcast only a dimension of trivial size, and never the facts. A broadcast is collected
            on the driver first, which is too costly if Spark underestimates a side or the join runs repeatedly.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"lookup cannot do a {how!r} join")
    if fits_broadcast(dimension) and (
        not prefer_shuffle or estimate_size_bytes(dimension) <= TRIVIAL_BYTES
    ):
        return facts.join(F.broadcast(dimension), list(keys), how)
    if prefer_shuffle:
        dimension = dimension.hint("merge")
    hot = hot or HotKeys(facts, *keys)
    if not hot.parts:
        return facts.join(dimension, list(keys), how)
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    # Salt by input partition ID, which spreads out identical rows and is stable across task retries.
    salted_df = facts.withColumn("_part", F.spark_partition_id() % hot.part_count())
    replicated_df = dimension.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), hot.part_count() - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")


def prefilter_by_keys(facts: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``facts`` to the keys of ``filter_df`` if they can be broadcast; otherwise return it unchanged.

    Use this before an aggregation whose unmatched keys a later join would discard anyway.
    """
    keys_df = filter_df.select(key)
    return (
        facts.join(F.broadcast(keys_df.distinct()), key, "left_semi")
        if fits_broadcast(keys_df)
        else facts
    )


def fan_out(
    facts: DataFrame, partners: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Perform a left ``lookup`` that handles skew on either side.

    For keys that are hot in ``partners``, the join sides are swapped. These keys are guaranteed to have a match,
    so an inner join drops none of their fact rows.
    """
    partners = partners.dropna(subset=key)
    right_hot_keys = HotKeys(partners, key)
    is_right_hot = right_hot_keys.is_hot()
    joined_df = lookup(
        facts.filter(~is_right_hot), partners.filter(~is_right_hot), key, hot=hot
    )
    if not right_hot_keys.parts:
        return joined_df
    swapped_df = lookup(
        partners.filter(is_right_hot),
        facts.filter(is_right_hot),
        key,
        how="inner",
        hot=right_hot_keys,
    )
    return joined_df.unionByName(swapped_df)
