"""Versioned job outputs whose writes can be retried after a failure without losing or duplicating rows.

Every write goes to a new Parquet folder, which becomes visible only once its commit marker exists. Readers see the
previous version until then, a table can be rebuilt from its own data, and nothing is overwritten or deleted.
Each table supports one writer at a time. Retention of old versions is left to the storage owner.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.sources.storage import (
    list_file_names,
    make_unique_path,
    resolve_hadoop_path,
)

# Holds an empty commit marker for each version, so a single directory listing finds them all.
COMMITS_DIR = "_commits"


class Version(NamedTuple):
    """A committed version of a table."""

    number: int
    label: str
    folder: str


def fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint, "<row count>-<sum of row hashes>", independent of row order and file layout."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


class VersionedTable:
    """A table stored as a folder of numbered versions. Each version's label identifies its input, such as a batch."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        versions = []
        for name in list_file_names(self.spark, f"{self.folder}/{COMMITS_DIR}/v*"):
            number, _, label = name.removeprefix("v").split("_", 2)
            versions.append(Version(int(number), label, f"{self.folder}/{name}"))
        return sorted(versions)

    def labels(self) -> list[str]:
        """List the labels of the committed versions, oldest first."""
        return [version.label for version in self.versions()]

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.folder} holds no committed version")
        return versions[-1]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest committed version."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.latest().folder)

    @contextmanager
    def new_version(self, label: str = "full") -> Iterator[str]:
        """Yield the output folder for a new version, and commit it if the block exits without an exception."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a version label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = 1 + max((version.number for version in self.versions()), default=0)
        name = f"v{number:08d}_{uuid4().hex[:12]}_{label}"
        yield f"{self.folder}/{name}"
        fs, marker_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{COMMITS_DIR}/{name}"
        )
        fs.create(marker_path, False).close()

    def write(
        self, df: DataFrame, label: str = "full", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit ``df`` as the next version and return it read back from storage."""
        with self.new_version(label) as folder:
            df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)


class Outputs:
    """A job's named output tables. ``folder`` defaults to a unique path under the shared folder."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = (
            os.fspath(folder).rstrip("/")
            if folder
            else make_unique_path(spark, "output")
        )

    def table(self, name: str) -> VersionedTable:
        """Return the output table ``name``, which need not exist yet."""
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table ``name`` with ``df`` and return it read back from storage."""
        return self.table(name).write(df, partition_by=partition_by)
