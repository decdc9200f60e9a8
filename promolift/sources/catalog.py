"""Helpers for registering stored tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promolift.sources.outputs import VersionedTable
from promolift.sources.storage import resolve_hadoop_path


def register(
    spark: SparkSession, name: str, directory: str, schema: StructType
) -> DataFrame:
    """Register a Parquet directory as the external table ``name`` and return it, read from the catalog.

    If the schema is unchanged, the table location is swapped atomically. The previous data files are
    not deleted. Raises ``ValueError`` if ``name`` refers to a managed table or a view.
    """
    fs, path = resolve_hadoop_path(spark, directory)
    location = fs.makeQualified(path).toString()
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is not replaced"
            )
        if spark.table(name).schema.simpleString() == schema.simpleString():
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_location}'",
                args={"name": name},
            )
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, table: VersionedTable) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and register that version in the catalog as ``name``."""
    stored_df = table.write(df)
    return register(df.sparkSession, name, table.latest().folder, stored_df.schema)
