"""Ingest exported JSON and CSV files into typed tables, quarantining invalid lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.campaign import ARMS
from promolift.sources import catalog, schemas
from promolift.sources.lines import decode_csv, decode_json
from promolift.sources.outputs import VersionedTable
from promolift.sources.storage import resolve_hadoop_path

ACCEPTED, QUARANTINED = "accepted", "quarantined"


@dataclass(frozen=True)
class ExportFormat:
    """The schema, key column, decoder and compression codec of a table's export files."""

    schema: StructType
    key: str
    decoder: Callable[[DataFrame, StructType, str], DataFrame]
    compression: str

    def decode(self, lines: DataFrame) -> DataFrame:
        """Parse each line into the table's columns and add a rejection ``reason``, null for accepted lines."""
        return self.decoder(lines, self.schema, self.key)


EXPORT_FORMATS = {
    "food_orders": ExportFormat(schemas.ORDERS_SCHEMA, "order_id", decode_json, "gzip"),
    "consumers": ExportFormat(
        schemas.CONSUMERS_SCHEMA, "customer_id", decode_csv, "gzip"
    ),
    "merchants": ExportFormat(schemas.MERCHANTS_SCHEMA, "id", decode_csv, "gzip"),
    "ab_assignments": ExportFormat(
        schemas.ASSIGNMENTS_SCHEMA,
        "customer_id",
        partial(decode_csv, allowed={"is_target": ARMS}),
        "none",
    ),
}


@dataclass(frozen=True)
class LoadResult:
    """The output of a load, partitioned by status into accepted rows and quarantined lines."""

    spark: SparkSession
    folder: str
    schema: StructType

    def subfolder(self, status: str) -> str:
        """Return the path of the accepted or quarantined partition."""
        return f"{self.folder}/status={status}"

    def rows(self, status: str) -> DataFrame:
        """Read the partition for ``status``. ``line`` and ``reason`` are populated only for quarantined rows."""
        return self.spark.read.schema(self.schema).parquet(self.subfolder(status))


def write_landing_files(
    feed_df: DataFrame, export_format: ExportFormat, landing_table: VersionedTable
) -> str:
    """Write a feed's lines as text files partitioned by ``file_name``, and return the output folder."""
    with landing_table.new_version() as folder:
        lines = feed_df.select("file_name", "line").dropna()
        lines.write.partitionBy("file_name").text(
            folder, compression=export_format.compression
        )
    return folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files into ``file_name`` and ``line``. Supports LF and CRLF line endings."""
    lines = spark.read.text(path, lineSep="\n")
    file_name = F.col(
        "file_name" if "file_name" in lines.columns else "_metadata.file_name"
    )
    return lines.select(
        file_name.cast("string").alias("file_name"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    )


def load_lines(
    lines: DataFrame,
    export_format: ExportFormat,
    load_table: VersionedTable,
    label: str = "full",
) -> LoadResult:
    """Decode each line once, and commit the accepted and quarantined rows atomically."""
    return commit_load(export_format.decode(lines), load_table, label)


def commit_load(
    decoded_df: DataFrame, load_table: VersionedTable, label: str = "full"
) -> LoadResult:
    """Commit decoded rows partitioned by status. The input needs the raw ``line`` and a nullable rejection ``reason``."""
    is_rejected = F.col("reason").isNotNull()
    decoded_df = decoded_df.withColumn("line", F.when(is_rejected, F.col("line")))
    with load_table.new_version(label) as folder:
        result = LoadResult(decoded_df.sparkSession, folder, decoded_df.schema)
        output_df = decoded_df.withColumn(
            "status", F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
        )
        output_df.write.partitionBy("status").parquet(folder)
        for status in (ACCEPTED, QUARANTINED):
            fs, path = resolve_hadoop_path(result.spark, result.subfolder(status))
            fs.mkdirs(path)
    return result


def ingest_files(
    spark: SparkSession,
    path: str,
    export_format: ExportFormat,
    table_name: str,
    load_table: VersionedTable,
) -> DataFrame:
    """Load the files at ``path`` and register their accepted rows as the catalog table ``table_name``.

    A rerun replaces the table. Gzip is not splittable, so each file is read by a single task and large
    exports should be split into many files.
    """
    result = load_lines(read_lines(spark, path), export_format, load_table)
    return catalog.register(
        spark, table_name, result.subfolder(ACCEPTED), export_format.schema
    )
