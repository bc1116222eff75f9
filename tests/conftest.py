"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from lapsewatch.session import build_session
from lapsewatch.sources.datasets import OutputFolder
from tests.builders import write_data_folder

# Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        # Keep multiple partitions on small inputs, so that groups span partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a time zone with daylight saving to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def set_setting(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
