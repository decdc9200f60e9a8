"""Level-wise frequent itemset mining up to a maximum size (Apriori; Agrawal and Srikant, 1994).

MLlib's FP-growth has no size limit, so a single large basket that occurs often makes it enumerate all 2^n
subsets. Here a candidate is counted only if it is frequent both without its first and without its last item.

Infrequent items are pruned up front and the rest are encoded as integers. Each level's candidates are repartitioned
by prefix and materialized, so earlier levels are not recomputed and a large basket is expanded across many tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import lookup, get_shuffle_partitions
from promolift.operators.shaping import sum_or_zero, union_all
from promolift.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


def frequent_itemsets(
    df: DataFrame, items: str, max_size: int, min_baskets: int, min_support: float
) -> DataFrame:
    """Return each sorted ``itemset`` of two to ``max_size`` items that meets both thresholds, with exact counts.

    A basket is the set of non-null elements in the array column ``items``; empty baskets are ignored. ``support``
    is the fraction of baskets containing the itemset, and ``lift`` is that over the product of its items' supports.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    basket = F.sort_array(F.array_distinct(F.array_compact(items)))
    basket_counts_df = df.groupBy(basket.alias("items")).agg(
        F.count_if(F.exists(items, F.isnotnull)).alias("copies")
    )
    indexed_df = basket_counts_df.withColumn("basket", F.monotonically_increasing_id())
    baskets_df, metrics = materialize_with_metrics(
        indexed_df, size=sum_or_zero("copies")
    )
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * metrics["size"])
    )

    def find_frequent(candidates_df: DataFrame, key: str) -> DataFrame:
        counts_df = candidates_df.groupBy(key).agg(F.sum("copies").alias("baskets"))
        return counts_df.filter(F.col("baskets") >= min_count).withColumn(
            "support", F.col("baskets") / metrics["size"]
        )

    basket_items_df = baskets_df.select(
        "basket", "copies", F.explode("items").alias("item")
    )
    frequent_items_df = materialize(
        find_frequent(basket_items_df, "item").withColumn(
            "code", F.monotonically_increasing_id()
        )
    )
    encoded_df = (
        lookup(
            basket_items_df,
            frequent_items_df.select("item", "code"),
            "item",
            how="inner",
        )
        .groupBy("basket", "copies")
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
    )
    levels: list[DataFrame] = []
    current_df = baskets_df
    prefixes_df = _extend_candidates(
        encoded_df.withColumn("itemset", F.slice("rest", 1, 0))
    )
    for _ in range(max_size - 1):
        repartitioned_df = prefixes_df.filter("size(rest) > 0").repartition(
            get_shuffle_partitions(df), "itemset", "rest"
        )
        previous_df = current_df
        current_df = materialize(repartitioned_df)
        release_scratch_tables(previous_df)
        candidates_df = _extend_candidates(current_df)
        if levels:
            suffixes_df = candidates_df.withColumn(
                "tail", F.expr("slice(itemset, 2, size(itemset))")
            )
            candidates_df = lookup(
                suffixes_df,
                levels[-1].selectExpr("itemset AS tail"),
                "tail",
                how="left_semi",
            ).drop("tail")
        levels.append(materialize(find_frequent(candidates_df, "itemset")))
        if len(levels) < max_size - 1:
            prefixes_df = lookup(
                candidates_df, levels[-1].select("itemset"), "itemset", how="left_semi"
            )

    exploded_df = union_all(levels).withColumn("code", F.explode("itemset"))
    return (
        lookup(
            exploded_df,
            frequent_items_df.selectExpr("code", "item", "support AS own_support"),
            "code",
        )
        .groupBy("itemset", "baskets", "support")
        .agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.product("own_support").alias("expected"),
        )
        .selectExpr(
            "items AS itemset", "baskets", "support", "support / expected AS lift"
        )
    )


def _extend_candidates(candidates_df: DataFrame) -> DataFrame:
    """Extend each candidate itemset with each of its basket's remaining items, listed in ``rest``."""
    return candidates_df.select(
        "*", F.posexplode("rest").alias("position", "code")
    ).selectExpr(
        "array_append(itemset, code) AS itemset",
        "slice(rest, position + 2, size(rest)) AS rest",
        "copies",
    )
