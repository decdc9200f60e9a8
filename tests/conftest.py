"""Shared fixtures for Spark sessions and sample data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from promolift.session import build_session
from tests.frames import as_if_huge

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a small local SparkSession that rejects implicit cross joins."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # Compilation dominates the runtime of thousands of tiny queries, so use the cheapest JIT tier.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def huge(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session configured to use large-scale execution plans on small inputs."""
    with as_if_huge(spark):
        yield spark


@pytest.fixture(params=["spark", "huge"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and large-scale session configurations."""
    return request.getfixturevalue(request.param)
