"""A merge-on-read table that applies each batch exactly once, keyed by batch ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from promolift.sources.outputs import Version, VersionedTable

PART, WHOLE = "part-", "whole-"


class AccumulatingTable:
    """A table whose rows are the result of applying ``merge`` to all batches added so far.

    Each batch is appended as a separate part, so the write cost is independent of table size. Parts are merged
    on read and compacted into a snapshot every ``max_parts`` batches. The batch ID is stored in the version
    label, so writing a batch and marking it as applied are a single atomic commit.

    Args:
        merge: Aggregates rows from several batches, preserving their schema. Must be associative and commutative.
        max_parts: Compaction threshold. With 1, every batch rewrites the table, which suits small tables and
            large batches.
    """

    def __init__(
        self,
        table: VersionedTable,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ) -> None:
        self.table = table
        self.merge = merge
        self.max_parts = max_parts
        self._schema: StructType | None = None

    def applied(self) -> list[str]:
        """List the IDs of the batches applied so far, oldest first."""
        return [_get_batch_name(version) for version in self.table.versions()]

    def add(self, df: DataFrame, batch_id: str | int) -> bool:
        """Add a batch that is already in merged form. Return False without writing if it was already applied."""
        versions, self._schema = self.table.versions(), df.schema
        if str(batch_id) in map(_get_batch_name, versions):
            return False
        parts = _get_active_versions(versions)
        if len(parts) < self.max_parts:
            self.table.write(df, f"{PART}{batch_id}")
        else:
            self.table.write(
                self.merge(self._read(parts).unionByName(df)), f"{WHOLE}{batch_id}"
            )
        return True

    def read(self) -> DataFrame:
        """Return the table's current rows, merged across all active parts."""
        parts = _get_active_versions(self.table.versions())
        return self._read(parts) if len(parts) == 1 else self.merge(self._read(parts))

    def unmerged(self) -> DataFrame:
        """Return the unmerged rows of all active parts, so callers can filter before merging."""
        return self._read(_get_active_versions(self.table.versions()))

    def _read(self, parts: list[Version]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"{self.table.folder} has taken in no batch yet")
        reader = self.table.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *(part.folder for part in parts)
        )


def _get_batch_name(version: Version) -> str:
    return version.label.partition("-")[2]


def _get_active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest full snapshot, if any, and the parts appended since."""
    snapshot_indices = [
        index
        for index, version in enumerate(versions)
        if version.label.startswith(WHOLE)
    ]
    return versions[max(snapshot_indices, default=0) :]
