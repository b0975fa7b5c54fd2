"""Spark session settings used by the library, and helpers for applying scoped defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.barcast.blockRows"
BROADCAST_BYTES = "spark.barcast.broadcastBytes"
FIT_ROWS = "spark.barcast.fitRows"


def block_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(BLOCK_ROWS, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_max_fit_rows(spark: SparkSession) -> int:
    """Return the maximum number of examples per task when fitting a forest."""
    return int(spark.conf.get(FIT_ROWS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a session with a snapshot of the current config, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in (dict(defaults) | spark.conf.getAll).items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, unless it is already set on the session.

    A streaming query copies the config when it starts, so it keeps the value after the block exits.
    """
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
