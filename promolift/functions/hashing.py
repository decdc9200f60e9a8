"""Deterministic hash-based sampling. Results depend on the customer id and a salt, never on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_digest(salt: str, column: str = "customer_id") -> Column:
    """Return the MD5 hex digest of "<salt>:<id>". Sorting by it gives a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{salt}:"), column))


def hash_bucket(salt: str, num_buckets: int, column: str = "customer_id") -> Column:
    """Return a bucket from 0 to ``num_buckets`` - 1, based on the first 32 bits of the salted digest."""
    hash_prefix = F.conv(F.substring(salted_digest(salt, column), 1, 8), 16, 10).cast(
        "long"
    )
    return (hash_prefix % num_buckets).cast("int")


def is_held_out(column: str = "customer_id") -> Column:
    """Check whether a customer is in the fixed 25% holdout set, which is excluded from all model training."""
    return F.md5(column) < "4"
