"""Restore the original folders of CSV files from a table of archived lines."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, raise_error, when

from barcast.operators.blocks import BLOCK, Blocks
from barcast.schemas import ASSET_CLASSES
from barcast.sources.paths import SharedPath
from barcast.sources.raw_files import archive_folders, part_path


def restore_files(lines: DataFrame, root: str) -> dict[str, str]:
    """Write each file to its asset class folder under ``root`` and return those folders.

    Very large files are written by multiple tasks as numbered part files, which the readers
    reassemble. A file written under its original name is always complete.
    """
    spark = lines.sparkSession
    folders = archive_folders(root)
    for folder in folders.values():
        SharedPath(spark, folder).make_folder()

    blocks = Blocks(lines, ["file_name", "folder"], ["line_id"])
    file_name = col("file_name")
    invalid_name_error = raise_error(concat(lit("not a file name: "), file_name))
    is_single_part = isnull("is_split")
    path = when(file_name.contains("/"), invalid_name_error).when(
        is_single_part, file_name
    )
    path = path.otherwise(part_path(file_name, col(BLOCK)))
    (
        blocks.with_split_mark("is_split")
        .filter(col("folder").isin(*ASSET_CLASSES))
        .repartition(*blocks.partition)
        .sortWithinPartitions(*blocks.partition, "line_id")
        .select(concat_ws("/", "folder", path).alias("path"), "line_text")
        .mapInArrow(_make_file_writer(SharedPath(spark, root)), "path string")
        .write.format("noop")
        .mode("append")
        .save()
    )
    return folders


def _make_file_writer(
    root: SharedPath,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Return a ``mapInArrow`` function that streams a partition's sorted lines to files.

    Spark's writers cannot set file names, so tasks write through Arrow's filesystem clients. Each
    file is written to a temporary path and renamed when complete, which is safe for task retries
    and for streaming jobs watching the folder.
    """
    uri = str(root).removeprefix("file:").replace("s3a://", "s3://", 1)

    def iter_file_chunks(batches):
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            lines = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line_text"]
            )
            yield from zip(runs.values.to_pylist(), pc.binary_join(lines, "\n"))

    def write_files(batches):
        fs, base_path = FileSystem.from_uri(uri)
        for path, chunks in itertools.groupby(
            iter_file_chunks(batches), key=itemgetter(0)
        ):
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as out:
                for _, chunk in chunks:
                    out.writelines([chunk.as_buffer(), b"\n"])
            fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
            fs.move(temp_path, f"{base_path}/{path}")
        yield from ()

    return write_files
