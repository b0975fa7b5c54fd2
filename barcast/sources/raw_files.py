"""Read folders of raw price files (one CSV file per instrument) into a DataFrame of lines.

Spark's CSV reader maps the columns of all files by position and does not preserve line order.
Raw files differ in layout and their line order matters, so they are read as text, which Spark still
splits across tasks, and parsed by ``barcast.operators.ingest``.

A file that is too large for one writer may arrive as ``parts/<number>-<URL-encoded name>`` within
its folder, numbered from 00000 without gaps. Part 0 may instead use the original file name. When
streaming, part 0 must land last.

Spark does not list a file whose name starts with ``_`` or ``.``, and cannot open one with a colon.
Such a file is read from a *mirror*: a copy named as its part 0, in a folder owned by the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import reduce
from itertools import count, takewhile
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    format_string,
    instr,
    lit,
    monotonically_increasing_id,
    replace,
    shiftleft,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from barcast import settings
from barcast.functions.csv_text import SUFFIX
from barcast.schemas import ASSET_CLASSES, FILE_KEY
from barcast.sources.copying import copy_missing
from barcast.sources.paths import SharedPath
from barcast.sources.scratch import materialize, new_folder

TEXT_SCHEMA = "line_text string"
PARTS_DIR = "parts"

_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{SUFFIX}",
    "recursiveFileLookup": True,
}
_UNLISTED_FILES_GLOB = "{_*,.*,*:*}"
_TASK_POSITION_MASK = (1 << 33) - 1


def archive_folders(root: str) -> dict[str, str]:
    """Map each asset class to its folder in an archive with the standard layout."""
    return {
        asset_class: f"{root}/{folder}" for folder, asset_class in ASSET_CLASSES.items()
    }


def read_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read every line of the CSV files in ``folders``, which maps an asset class to its folder.

    Returns ``line_id``, ``security_name``, ``folder``, ``file_name`` and ``line_text``. The IDs
    depend on the file splits, which Spark derives from the number of cores. The DataFrame uses a
    cloned session with a fixed minimum partition count, so every scan produces the same IDs.
    """
    n_cores = str(spark.sparkContext.defaultParallelism)
    with small_file_packing(spark):
        scan_session = settings.clone_session(
            spark, {"spark.sql.files.minPartitionNum": n_cores}
        )
    lines = _scan(scan_session, scan_session.read, folders)
    if any(
        _find_unlisted_files(SharedPath(spark, folder)) for folder in folders.values()
    ):
        mirror_root = new_folder(spark, "stand-ins")
        copy_unlisted(spark, folders, mirror_root)
        lines = lines.unionByName(
            _scan(scan_session, scan_session.read, folders, mirror_root)
        )
    return _assign_line_ids(lines)


def stream_lines(
    spark: SparkSession,
    folders: Mapping[str, str],
    mirror_root: str,
    options: Mapping[str, object],
) -> DataFrame:
    """Stream the lines of incoming CSV files; pass each micro-batch to ``read_complete_files``.

    While the stream runs, call ``copy_unlisted`` periodically to keep ``mirror_root`` up to date.
    """
    copy_unlisted(spark, folders, mirror_root)
    reader = spark.readStream.options(**options)
    lines = _scan(spark, reader, folders).unionByName(
        _scan(spark, reader, folders, mirror_root)
    )
    return lines.filter(col("part_no") == 0)


def copy_unlisted(
    spark: SparkSession, folders: Mapping[str, str], mirror_root: str
) -> None:
    """Copy files that Spark cannot list or open to ``mirror_root``, skipping existing copies."""
    copy_pairs = []
    for asset_class, folder in folders.items():
        parts_dir = SharedPath(
            spark, f"{_mirror_folder(mirror_root, asset_class)}/{PARTS_DIR}"
        )
        parts_dir.make_folder()
        files = _find_unlisted_files(SharedPath(spark, folder))
        copy_pairs += [
            (file, parts_dir / f"00000-{quote_plus(file.name)}") for file in files
        ]
    copy_missing(spark, copy_pairs)


def read_complete_files(batch_df: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Return the lines of all parts of a micro-batch's files, in the ``read_lines`` schema."""
    spark = batch_df.sparkSession
    lines = _assign_line_ids(batch_df)
    for asset_class, folder in folders.items():
        asset_class_lines = batch_df.filter(col("security_name") == asset_class)
        if parts := _find_remaining_parts(asset_class_lines, SharedPath(spark, folder)):
            text_df = _text_reader(spark.read).text(
                [part.replace("*", "[*]") for part in parts]
            )
            part_lines = _add_source_columns(
                _add_file_names(text_df, SharedPath(spark, folder)), asset_class, folder
            )
            lines = lines.unionByName(materialize(_assign_line_ids(part_lines)))
    return lines


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans pack files into partitions by their actual size.

    Spark adds a 4 MB open cost per file, far more than the size of a daily price history. That
    would create many tiny tasks and pack the few large files into a single one.
    """
    return settings.unless_set(spark, "spark.sql.files.openCostInBytes", "32k")


def part_path(file_name: Column, part_no: Column) -> Column:
    """Build the path of a file part, relative to the file's folder."""
    return format_string(f"{PARTS_DIR}/%05d-%s", part_no, url_encode(file_name))


def _find_remaining_parts(lines: DataFrame, folder: SharedPath) -> list[str]:
    """Find parts 1 and up of the files in ``lines``, probing by name instead of listing."""
    parts_dir = folder / PARTS_DIR
    if not parts_dir.exists():
        return []
    parts = []
    for (name,) in (
        lines.select("file_name").distinct().select(url_encode("file_name")).collect()
    ):
        parts += takewhile(
            SharedPath.exists, (parts_dir / f"{n:05d}-{name}" for n in count(1))
        )
    return [str(part) for part in parts]


def _find_unlisted_files(folder: SharedPath) -> list[SharedPath]:
    return [
        file
        for file in folder.files(_UNLISTED_FILES_GLOB)
        if file.name.endswith(SUFFIX)
    ]


def _mirror_folder(mirror_root: str, asset_class: str) -> str:
    return f"{mirror_root}/class-{quote_plus(asset_class)}"


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign freshly scanned lines a ``line_id`` that increases within each file.

    The ID combines the part number, the split's byte offset and the line's position in its task,
    so it needs no shuffle and is stable across task retries.
    """
    position = monotonically_increasing_id().bitwiseAND(_TASK_POSITION_MASK)
    line_id = shiftleft("part_no", 46) + shiftleft("split_start", 6) + position
    return lines.select(
        line_id.alias("line_id"), "security_name", *FILE_KEY, "line_text"
    )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folders: Mapping[str, str],
    mirror_root: str | None = None,
) -> DataFrame:
    """Union one scan per folder or its mirror, ignoring subfolders other than ``parts``."""
    scans = []
    for asset_class, folder in folders.items():
        source = (
            _mirror_folder(mirror_root, asset_class) if mirror_root else str(folder)
        )
        lines = _add_file_names(
            _text_reader(reader).text(source), SharedPath(spark, source)
        )
        scans.append(_add_source_columns(lines, asset_class, folder))
    return reduce(DataFrame.unionByName, scans)


def _text_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return reader.schema(TEXT_SCHEMA).options(**_TEXT_OPTIONS)


def _add_source_columns(lines: DataFrame, asset_class: str, folder: str) -> DataFrame:
    return lines.withColumns(
        {"security_name": lit(asset_class), "folder": lit(str(folder))}
    )


def _add_file_names(text_df: DataFrame, folder: SharedPath) -> DataFrame:
    """Add file metadata. This runs per line, so paths are parsed or decoded only when needed."""
    # The URI is ``file:/path`` or ``scheme://host/path``, percent-encoded except for plus signs.
    uri = col("_metadata.file_path")
    name = col("_metadata.file_name")
    n_slashes = folder.depth + when(uri.contains("://"), 3).otherwise(1)
    child = call_function("substring_index", uri, lit("/"), n_slashes + 1)
    is_file = when(uri == concat(lit(f"{folder}/"), name), True).otherwise(child == uri)
    is_in_parts = child.endswith(f"/{PARTS_DIR}") & (concat_ws("/", child, name) == uri)
    part_no = substring_index(name, "-", 1).try_cast("bigint")

    unescaped = url_decode(replace(name, lit("+"), lit("%2B")))
    decoded = when(name.contains("%"), unescaped).otherwise(name)
    original_name = url_decode(substr(decoded, instr(name, "-") + 1))
    return text_df.filter(
        (is_file & ~name.contains(":")) | (is_in_parts & part_no.isNotNull())
    ).select(
        when(is_file, decoded).otherwise(original_name).alias("file_name"),
        when(is_file, 0).otherwise(part_no).alias("part_no"),
        col("_metadata.file_block_start").alias("split_start"),
        "line_text",
    )
