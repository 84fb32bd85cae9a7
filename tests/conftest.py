"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import HOT_KEY_ROWS_CONF, build_session
from playmart.sources.scratch import CHECKPOINT_DIR_CONF
from playmart.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        CHECKPOINT_DIR_CONF: str(base_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Most tests run many plans on a few rows, so codegen, full JIT and checksum files aren't worth the overhead.
        "spark.sql.codegen.wholeStage": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiled(spark) -> SparkSession:
    """A session with whole-stage code generation enabled, which is Spark's default."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-data code paths on small inputs, in a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "12k")
    session.conf.set(HOT_KEY_ROWS_CONF, "20")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return made_up.write_edge_case_data_set(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_set(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[
        ("compiled", "sample_dir"),
        ("strained", "rough_dir"),
        ("spark", "empty_dir"),
    ],
    ids=itemgetter(1),
)
def any_data(request) -> tuple[SparkSession, str]:
    """A (session, dataset path) pair for each of: sample data, edge-case data on ``strained``, and empty data."""
    return tuple(map(request.getfixturevalue, request.param))
