"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from barcast.sources.paths import SharedPath
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    """Yield a local session. As on a cluster, workers cannot import the package from the cwd."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_rename(monkeypatch):
    """Simulate a crash by failing only the first rename whose target contains a given substring."""
    original_rename = SharedPath.rename

    def inject_failure(substring):
        def failing_rename(self, target):
            if substring not in str(target):
                return original_rename(self, target)
            monkeypatch.setattr(SharedPath, "rename", original_rename)
            raise OSError("stopped on purpose")

        monkeypatch.setattr(SharedPath, "rename", failing_rename)

    return inject_failure


@pytest.fixture
def as_if_large(configure):
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)
