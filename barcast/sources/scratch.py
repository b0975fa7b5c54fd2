"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read more than once is written there as Parquet. Unlike a cached one it survives
the loss of executors, supports column pruning, and has a size that the optimizer knows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barcast import settings
from barcast.sources.paths import SharedPath

_scope: ContextVar[list[SharedPath] | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    folder = SharedPath(
        spark, f"{checkpoint_root(spark)}/barcast-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    folders: list[SharedPath] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back."""
    folder = new_folder(df.sparkSession, "rows")
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_in_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``df`` into partitions of at most ``max_rows`` rows without a shuffle.

    The returned DataFrame uses a cloned session configured to read one file per partition.
    """
    folder = new_folder(df.sparkSession, "parts")
    df.write.mode("append").option("maxRecordsPerFile", max_rows).parquet(folder)
    scan_session = settings.clone_session(df.sparkSession, {})
    for key in ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"):
        scan_session.conf.set(key, "1g")
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return scan_session.read.schema(df.schema).parquet(folder)
