"""Distributed file copies that run on executors to avoid routing all data through the driver."""

from __future__ import annotations

import logging
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from barcast.sources.local import create_local_dataframe
from barcast.sources.paths import SharedPath

_BUFFER_BYTES = 1 << 20
_PARALLEL_COPIES = 16

logger = logging.getLogger(__name__)


def copy_missing(
    spark: SparkSession, path_pairs: Sequence[tuple[SharedPath, SharedPath]]
) -> None:
    """Copy each source whose target does not exist. Targets are visible only once fully written.

    Executors use Arrow file system clients, which ignore the mounts and credentials in the
    session's Hadoop configuration. Failed copies fall back to the driver JVM, with a warning.
    """
    missing = [(source, target) for source, target in path_pairs if not target.exists()]
    if not missing:
        return
    uris = [
        {"source": _to_arrow_uri(source), "target": _to_arrow_uri(target)}
        for source, target in missing
    ]
    uris_df = create_local_dataframe(spark, uris, "source string, target string")
    errors = [
        row.error for row in uris_df.mapInArrow(_copy_batches, "error string").collect()
    ]

    if remaining := [
        (source, target) for source, target in missing if not target.exists()
    ]:
        reason = errors[0] if errors else "the copies are not visible"
        logger.warning(
            "tasks could not copy %d files (%s); using Hadoop", len(remaining), reason
        )
        with ThreadPoolExecutor(_PARALLEL_COPIES) as pool:
            list(pool.map(_copy_with_hadoop, *zip(*remaining)))


def _to_arrow_uri(path: SharedPath) -> str:
    return quote(str(path).replace("s3a://", "s3://", 1), safe="/:@")


def _copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            try:
                _copy_with_arrow(**pair)
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch({"error": [str(error)]})


def _copy_with_arrow(source: str, target: str) -> None:
    source_fs, source_path = FileSystem.from_uri(source)
    target_fs, target_path = FileSystem.from_uri(target)
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
    with (
        source_fs.open_input_stream(source_path, compression=None) as input_stream,
        target_fs.open_output_stream(temp_path, compression=None) as output_stream,
    ):
        shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
    target_fs.move(temp_path, target_path)


def _copy_with_hadoop(source: SharedPath, target: SharedPath) -> None:
    temp_path = target.parent / f".{uuid.uuid4().hex}"
    source.copy(temp_path)
    temp_path.rename(target)
