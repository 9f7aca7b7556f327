"""Shared pytest fixtures for Spark sessions, lakes and data extracts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom import Lake
from starloom.operators.skew import HOT_KEY_SETTING
from starloom.session import build_session
from tests.support.messy import generate_messy_rows, write_extract

# Thousands of tiny jobs gain nothing from the JVM's optimizing compiler or concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "FATAL",
        # Results must not depend on the time zone; the test data has times in this zone's DST gap.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("starloom-tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_SETTING, "4")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The folder that holds the extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the extracts sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def messy_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def other_messy_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("messy"), generate_messy_rows(seed=2))


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})
