"""Building small tables and reading small results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promolift.operators import joins
from promolift.sources.schemas import TABLE_SCHEMAS


def at(text: str) -> datetime:
    """A UTC instant from ISO text without a zone."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A DataFrame with the columns described by ``ddl``."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_to_arrow_table(schema, schema.names, rows), schema)


def table(
    spark: SparkSession, name: str, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    """One of the input tables, with values for the space-separated ``columns`` and nulls elsewhere."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], columns.split(), rows), TABLE_SCHEMAS[name]
    )


def write_inputs(folder: Path, **tables: tuple[str, Iterable[tuple]]) -> str:
    """Store all input tables, each from its columns and rows as for ``table``; the others are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        columns, rows = tables.get(name, ("", []))
        pq.write_table(
            _to_arrow_table(schema, columns.split(), rows), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(result: DataFrame) -> list[dict]:
    """All rows as dictionaries, with timestamps that carry their zone."""
    return result.toArrow().to_pylist()


def collect_single_row(result: DataFrame) -> dict:
    """The single row of a result."""
    (row,) = collect_records(result)
    return row


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    """The rows as tuples, in no order."""
    return Counter(
        tuple(row.values()) for row in collect_records(result.select(*columns or ["*"]))
    )


def collect_by_key(result: DataFrame, *keys: str) -> dict:
    """The rows by their key, which must not repeat."""
    rows = collect_records(result)
    found = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(found) == len(rows)
    return found


def get_physical_plan(result: DataFrame) -> str:
    """The formatted physical plan."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def get_broadcast_columns(result: DataFrame) -> set[str]:
    """The names of the columns that the physical plan broadcasts."""
    inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", get_physical_plan(result)
    )
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@contextmanager
def noting_broadcasts() -> Iterator[set[str]]:
    """Gather the ``broadcast_columns`` of everything that is written, while no table counts as trivially small."""
    columns, write = set(), DataFrameWriter.parquet

    def note_and_write(writer: DataFrameWriter, folder: str) -> None:
        columns.update(get_broadcast_columns(writer._df))
        write(writer, folder)

    with mock.patch.object(
        DataFrameWriter, "parquet", note_and_write
    ), mock.patch.object(joins, "TRIVIAL_BYTES", 0):
        yield columns


def simulate_executor_loss(spark: SparkSession) -> None:
    """Forget all shuffle output and cached partitions, as the loss of every executor would."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for held in spark.sparkContext._jsc.getPersistentRDDs().values():
        held.unpersist(True)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Broadcast nothing, merge no partitions and count twenty rows as a hot key, in a zone other than UTC."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with mock.patch.multiple(
            joins, ROWS_PER_PART=20, PROBE_FRACTION=1.0, TRIVIAL_BYTES=0
        ):
            yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def _to_arrow_table(
    schema: StructType, columns: list[str], rows: Iterable[tuple]
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], to_arrow_schema(schema)
    )
