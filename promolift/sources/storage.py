"""Manage scratch storage in a folder shared by all cluster nodes."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Maps each table created by ``materialize`` to its folder. Only these folders are deleted on release.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Scratch tables created so far by the innermost active call decorated with ``frees_scratch``.
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a single-machine session gets a temporary folder. A cluster must name one,
    because no other folder is known to be visible to every executor and to outlive each of them.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="promolift-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/promolift/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate files that is deleted when the application exits."""
    folder = make_unique_path(spark, "scratch")
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage accessible to Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or []]


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Downstream reads can prune columns, and the
    optimizer sees the actual size, whereas a checkpoint would propagate an estimate inflated by every join.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _scratch_tables[table] = folder
    _working_tables.get([]).append(table)
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of scratch tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            fs, path = resolve_hadoop_path(table.sparkSession, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def frees_scratch(function: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a function to release its scratch tables when it returns or raises, except the one it returns.

    The function must therefore return plain values or a materialized table, not a lazy plan that depends on them.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_tables, result = [], None
        token = _working_tables.set(created_tables)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _working_tables.reset(token)
            _working_tables.get([]).extend(
                table for table in created_tables if table is result
            )
            release_scratch_tables(
                *(table for table in created_tables if table is not result)
            )

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion instead of waiting for garbage collection."""
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _active_writes[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            if owns_setting:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize_with_metrics(
    rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect table-level aggregate metrics during the write, avoiding a second pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, partition_by), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
