"""Read a campaign's input tables from a folder or from the catalog."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.sources.schemas import TABLE_SCHEMAS, validate_schema

CATALOG_PREFIX = "catalog:"


class Inputs:
    """Reader for the input tables.

    ``location`` is a folder that holds each table as ``<name>.parquet``, or "catalog:" followed by a table
    name prefix: with "catalog:sales.", orders are read from ``sales.food_orders``.
    It may also map each required input to its own location: a Parquet path, or "catalog:" followed by a table name.
    Timestamps stored without a time zone are interpreted as UTC.
    """

    def __init__(
        self, spark: SparkSession, location: str | os.PathLike | Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.location = (
            location if isinstance(location, Mapping) else os.fspath(location)
        )

    def stored(self, name: str) -> DataFrame:
        """Read a table exactly as stored and validate it against its declared schema."""
        location = self._place(name)
        if location.startswith(CATALOG_PREFIX):
            return validate_schema(
                self.spark.table(location.removeprefix(CATALOG_PREFIX)), name
            )
        return validate_schema(self.spark.read.parquet(location), name)

    def table(self, name: str) -> DataFrame:
        """Read a table's declared columns. The explicit schema avoids a Spark job for schema inference."""
        if not (location := self._place(name)).startswith(CATALOG_PREFIX):
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)
        df = self.stored(name).select(*TABLE_SCHEMAS[name].names)
        ntz_columns = [
            column for column, dtype in df.dtypes if dtype == "timestamp_ntz"
        ]
        return df.withColumns(
            {column: F.expr(f"timestamp({column} || 'Z')") for column in ntz_columns}
        )

    def _place(self, name: str) -> str:
        if isinstance(self.location, Mapping):
            if name not in self.location:
                raise ValueError(
                    f"this job needs the input {name}, but no place is given for it"
                )
            return self.location[name]
        if self.location.startswith(CATALOG_PREFIX):
            return self.location + name
        return f"{self.location.rstrip('/')}/{name}.parquet"

    @property
    def orders(self) -> DataFrame:
        """Raw exported orders. Any column may be null and rows may be duplicated."""
        return self.table("food_orders")

    @property
    def consumers(self) -> DataFrame:
        """The customer dimension table, with one row per ``customer_id``."""
        return self.table("consumers")

    @property
    def merchants(self) -> DataFrame:
        """The merchant (restaurant) dimension table, with one row per ``id``."""
        return self.table("merchants")

    @property
    def assignments(self) -> DataFrame:
        """Experiment arm assignments. A customer may appear several times, even in both arms."""
        return self.table("ab_assignments")

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The star schema: the orders fact table, followed by assignments, consumers and merchants."""
        return self.orders, self.assignments, self.consumers, self.merchants

    @property
    def offers(self) -> DataFrame:
        """A small, manually maintained lookup table of coupon variants, with one row per ``offer_id``."""
        return self.table("coupon_offers")

    @property
    def sends(self) -> DataFrame:
        """The coupon send log. Rows with the same ``coupon_id`` are duplicates."""
        return self.table("coupon_sends")

    @property
    def redemptions(self) -> DataFrame:
        """The coupon redemption log. Rows with the same ``redemption_id`` are duplicates."""
        return self.table("coupon_redemptions")

    @property
    def order_feed(self) -> DataFrame:
        """Raw lines of JSON order files awaiting ingestion."""
        return self.table("order_feed")

    def csv_feed(self, dataset: str) -> DataFrame:
        """Return the raw CSV lines awaiting ingestion into the table named ``dataset``."""
        return (
            self.table("csv_feed").filter(F.col("dataset") == dataset).drop("dataset")
        )
