"""Atomic output commits.

Spark's overwrite mode deletes the old output before the new one exists. This module writes to a
``_staging`` directory next to the destination and renames the output into place once complete.
Old output is never deleted: it moves to ``_replaced``, to be restored or left to a retention policy.

A subset of a directory's files can be swapped in the same way. This takes several renames, so the
swap starts only after the new files and a manifest listing the old ones are staged. If it is
interrupted, the next reader or writer completes it.

Requires atomic directory renames, as in HDFS, and a single writer per path at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from barcast.sources.paths import SharedPath

logger = logging.getLogger(__name__)

_SWAP_MANIFEST = "_exchange.json"


@contextmanager
def publishing(
    spark: SparkSession, path: object, overwrite: bool = True
) -> Iterator[SharedPath]:
    """Yield a staging directory path and commit it to ``path`` if the block succeeds."""
    target = complete_pending_commit(spark, path)
    if not overwrite and target.exists():
        raise FileExistsError(
            f"{target} exists; ask for it to be overwritten or choose a new path"
        )
    with _staging(target) as staging_dir:
        yield staging_dir
    staging_dir.rename(_ready_path(target) if target.exists() else target)
    complete_pending_commit(spark, path)
    logger.info("published %s", target)


@contextmanager
def exchanging(target: SharedPath, retired: Sequence[str]) -> Iterator[SharedPath]:
    """Yield a staging directory path, then replace ``retired`` in ``target`` with the staged files.

    ``retired`` holds paths relative to ``target``. If a rename fails, the swap is retried
    before the error propagates, so that other readers do not see a partial swap.
    """
    with _staging(target) as staging_dir:
        yield staging_dir
        manifest = {"added": _list_data_files(staging_dir), "retired": list(retired)}
        (staging_dir / _SWAP_MANIFEST).write_json(manifest)
    staging_dir.rename(_exchange(target))
    try:
        _finish_file_swap(target)
    finally:
        _finish_file_swap(target)
    logger.info(
        "exchanged %d files of %s for %d", len(retired), target, len(manifest["added"])
    )


def published(spark: SparkSession, path: object) -> SharedPath:
    """Resolve the location to read ``path`` from, even if a commit was interrupted."""
    target = SharedPath(spark, path)
    if not target.exists() and _ready_path(target).exists():
        return _ready_path(target)
    _finish_file_swap(target)
    return target


def complete_pending_commit(spark: SparkSession, path: object) -> SharedPath:
    """Commit any fully staged output pending for ``path`` and return the target path."""
    target = SharedPath(spark, path)
    _finish_file_swap(target)
    ready_dir = _ready_path(target)
    if ready_dir.exists():
        if target.exists():
            target.rename(_replaced(target))
        ready_dir.rename(target)
    return target


@contextmanager
def _staging(target: SharedPath) -> Iterator[SharedPath]:
    staging_dir = target.parent / f"_staging/{uuid.uuid4().hex}"
    try:
        yield staging_dir
    except BaseException:
        staging_dir.remove()
        raise


def _finish_file_swap(target: SharedPath) -> None:
    """Apply any pending swap manifest to ``target``, then archive the swap directory."""
    swap_dir = _exchange(target)
    if not swap_dir.exists():
        return
    with _ignore_if_missing(swap_dir):
        manifest = (swap_dir / _SWAP_MANIFEST).read_json()
        moves = [(swap_dir / name, target / name) for name in manifest["added"]]
        moves += [(target / name, swap_dir / name) for name in manifest["retired"]]
        for source, destination in [*moves, (swap_dir, _replaced(target))]:
            with _ignore_if_missing(source):
                if source.exists():
                    source.rename(destination)


@contextmanager
def _ignore_if_missing(path: SharedPath) -> Iterator[None]:
    """Suppress I/O errors if ``path`` is missing, as a concurrent reader or writer has moved it."""
    try:
        yield
    except (OSError, Py4JJavaError):
        if path.exists():
            raise


def _list_data_files(directory: SharedPath) -> list[str]:
    """List the relative paths of Spark part files in a directory and its partitions."""
    partitions = directory.child_names("*=*")
    partition_files = [
        f"{name}/{file}"
        for name in partitions
        for file in _list_data_files(directory / name)
    ]
    return partition_files or directory.child_names("part-*")


def _ready_path(target: SharedPath) -> SharedPath:
    return target.parent / f"_staging/{target.name}.ready"


def _exchange(target: SharedPath) -> SharedPath:
    return target.parent / f"_staging/{target.name}.exchange"


def _replaced(target: SharedPath) -> SharedPath:
    return (
        target.parent
        / f"_replaced/{target.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
