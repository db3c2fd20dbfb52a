"""Shared fixtures: a local SparkSession, broadcast and shuffle plan variants, and test datasets."""

from collections.abc import Iterator

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from cellweave.session import settings
from tests.datasets import (
    Dataset,
    get_test_data_dir,
    write_edge_case_tables,
    write_empty_tables,
)
from tests.support import NO_BROADCAST

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = SparkConf().setAll(
        [
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.default.parallelism", "8"),
            ("spark.sql.session.timeZone", "UTC"),
            ("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse"))),
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
            ("spark.driver.memory", "4g"),
            ("spark.driver.maxResultSize", "20m"),
            # Tiny tables gain nothing from large memory pages or from the optimising JIT compiler.
            ("spark.buffer.pageSize", "1m"),
            ("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS),
            # The suite runs many short jobs, so planning and code generation dominate the runtime.
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
            ("spark.sql.artifact.isolation.enabled", "false"),
            ("spark.sql.codegen.cache.maxEntries", "5000"),
            ("spark.sql.codegen.useIdInClassName", "false"),
            ("spark.sql.ui.explainMode", "simple"),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable broadcast joins, as if every table exceeded the broadcast threshold."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def no_coalescing(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that tests can measure partition skew."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_plan(request) -> None:
    """Run a test once with broadcast joins enabled and once with them disabled."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def supplied() -> Dataset:
    """Return the supplied dataset with the smallest scale factor."""
    return Dataset(get_test_data_dir())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "awkward"])
def data(request) -> Dataset:
    """Provide the supplied dataset with default settings, then edge cases with broadcasts off."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
