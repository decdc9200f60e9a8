"""Ingest user-provided exports with custom CSV dialects, item schemas and table names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from promolift.sources import catalog
from promolift.sources.ingest import ACCEPTED, LoadResult, read_lines, commit_load
from promolift.sources.inputs import CATALOG_PREFIX
from promolift.sources.lines import decode_json, decode_json_column
from promolift.sources.outputs import Outputs, VersionedTable
from promolift.sources.schemas import DOUBLE, ORDERS_SCHEMA, STRING, TABLE_SCHEMAS


@dataclass(frozen=True)
class ItemLayout:
    """An export's item schema as DDL, with the dotted source path that maps to each standard item field."""

    schema: str
    name: str = "name"
    quantity: str = "quantity"
    unit_price: str = "unit_price"
    note: str | None = None

    def standardised(self, item: Column) -> Column:
        """Convert an item in this layout to the item schema of the orders table."""

        def extract_field(target_field: StructField) -> Column:
            path = getattr(self, target_field.name)
            value = (
                reduce(lambda struct, key: struct[key], path.split("."), item)
                if path
                else F.lit(None)
            )
            return value.try_cast(target_field.dataType).alias(target_field.name)

        return F.when(
            item.isNotNull(),
            F.struct(*map(extract_field, ORDERS_SCHEMA["items"].dataType.elementType)),
        )


@dataclass(frozen=True)
class OwnInput:
    """An input's catalog table name and, unless the table already exists, the source files to load into it.

    Attributes:
        format: "csv" or "json".
        options: Spark reader options for the format, such as ``sep``, ``quote``, ``header`` and ``nullValue``.
        items: The item layout for JSON Lines orders whose items, as a JSON string or an array, have a custom schema.
            These files are decoded strictly and ``options`` is ignored.
    """

    table: str
    path: str | None = None
    format: str = "csv"
    options: Mapping[str, str] = field(default_factory=dict)
    items: ItemLayout | None = None


def publish_inputs(
    spark: SparkSession, inputs: Mapping[str, OwnInput], outputs: Outputs
) -> dict[str, str]:
    """Load and register the inputs that have files, and return all input locations, usable as any job's ``data_dir``.

    A rerun replaces the tables. Each load's malformed lines are quarantined alongside its accepted rows.
    """
    if unknown_names := set(inputs) - set(TABLE_SCHEMAS):
        raise ValueError(
            f"{sorted(unknown_names)} are not among the input tables {sorted(TABLE_SCHEMAS)}"
        )
    for name, source in inputs.items():
        if source.path is None:
            continue
        load_table = outputs.table(f"{name}_loads")
        if source.items:
            result = load_orders_with_items(
                spark, source.path, source.items, load_table
            )
        else:
            result = commit_load(
                _read_source_files(spark, source, TABLE_SCHEMAS[name]), load_table
            )
        catalog.register(
            spark, source.table, result.subfolder(ACCEPTED), TABLE_SCHEMAS[name]
        )
    return {name: CATALOG_PREFIX + source.table for name, source in inputs.items()}


def load_orders_with_items(
    spark: SparkSession, path: str, layout: ItemLayout, load_table: VersionedTable
) -> LoadResult:
    """Load JSON Lines orders, quarantining those whose items do not match ``layout``. ``order_id`` is optional."""
    raw_fields = [
        StructField("items", VariantType()) if column.name == "items" else column
        for column in ORDERS_SCHEMA
    ]
    orders = decode_json(read_lines(spark, path), StructType(raw_fields), key=None)
    orders = decode_json_column(
        orders, "items", ArrayType(StructType.fromDDL(layout.schema))
    )
    return commit_load(
        orders.withColumn("items", F.transform("items", layout.standardised)),
        load_table,
    )


def _read_source_files(
    spark: SparkSession, source: OwnInput, schema: StructType
) -> DataFrame:
    """Read the source files in PERMISSIVE mode, keeping corrupt records in ``line``. NaN becomes null."""
    options = {
        **source.options,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "line",
    }
    read_schema = StructType([*schema, StructField("line", STRING)])
    df = spark.read.load(source.path, source.format, read_schema, **options)
    nan_to_null = {
        column.name: F.nanvl(column.name, F.lit(None))
        for column in schema
        if column.dataType == DOUBLE
    }
    reason = F.when(F.isnotnull("line"), f"malformed_{source.format}")
    return df.withColumns(
        {"file_name": F.col("_metadata.file_name"), "reason": reason, **nan_to_null}
    )
