"""Deduplication by key and upserts into an existing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import HotKeys, lookup


def latest_per_key(df: DataFrame, key: str, *version_cols: str) -> DataFrame:
    """Return the row with the highest version per key. Partial aggregation reduces hot keys before the shuffle."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*version_cols))
    return df.groupBy(key).agg(latest_row.alias("_row")).select("_row.*")


def first_per_key(df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls last), with the key's row count in ``copies``.

    Remaining ties are broken by a row hash, so the result does not depend on input order.
    """
    sort_keys = [
        sort_key for column in order_by for sort_key in (column.isNull(), column)
    ]
    first_row = F.min_by(
        F.struct(*df.columns), F.struct(*sort_keys, F.xxhash64(*df.columns))
    )
    return (
        df.groupBy(key)
        .agg(first_row.alias("_row"), F.count("*").alias("copies"))
        .select("_row.*", "copies")
    )


def upsert(existing_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes_df``, which must have one row per key, and add each resulting row's ``outcome``.

    A change either replaces all existing rows with its key ("updated") or is appended ("inserted"). All other
    rows are "kept", including duplicate and null keys, and are not shuffled if the change set is small.
    If ``existing_df`` is itself an upsert result, the outcomes remain relative to the original table.
    """
    if "outcome" not in existing_df.columns:
        existing_df = existing_df.withColumn("outcome", F.lit("kept"))
    changed_keys_df = changes_df.select(key)
    hot_keys = HotKeys(existing_df, key)
    unchanged_df = lookup(
        existing_df, changed_keys_df, key, how="left_anti", hot=hot_keys
    )
    original_keys_df = existing_df.filter("outcome <> 'inserted'").select(key)
    updated_keys_df = lookup(
        original_keys_df, changed_keys_df, key, how="left_semi", hot=hot_keys
    ).distinct()
    upserted_df = changes_df.join(
        updated_keys_df.withColumn("outcome", F.lit("updated")), key, "left"
    )
    return unchanged_df.select(*existing_df.columns).union(
        upserted_df.fillna({"outcome": "inserted"}).select(*existing_df.columns)
    )
