"""Plain Parquet tables that support full overwrites and upserts by key.

Upserts are copy-on-write: only files containing a changed key are rewritten, so any Parquet reader
sees the current rows as soon as the call returns. Bar tables are partitioned by year and sorted by
instrument within each file, so an upsert can prune partitions and row groups by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import StructType

from barcast.operators.joins import can_broadcast, make_lookup_joiner
from barcast.schemas import PARTITION_COLUMNS, SESSION_KEY, require_columns
from barcast.sources.local import create_local_dataframe
from barcast.sources.paths import SharedPath
from barcast.sources.publishing import (
    exchanging,
    published,
    publishing,
    complete_pending_commit,
)
from barcast.sources.scratch import materialize, scratch_scope

SMALL_FILE_BYTES = 32 << 20
# An upsert merges files below this size with its new rows and rewrites larger ones unshuffled.
MERGED_FILE_BYTES = 1 << 20

_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")


def table_exists(spark: SparkSession, path: str) -> bool:
    return published(spark, path).exists()


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, even if its writer was interrupted mid-commit."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(str(published(spark, path)))


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    return create_local_dataframe(spark, [], schema)


def read_for_update(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as its writer; the underlying file paths stay valid until the next write."""
    return spark.read.parquet(str(complete_pending_commit(spark, path)))


def write_table(df: DataFrame, path: str, is_grouped: bool = False) -> DataFrame:
    """Overwrite the table with ``df`` and return a DataFrame that reads it back.

    The table is partitioned by any ``PARTITION_COLUMNS`` in ``df``. Set ``is_grouped`` to skip the
    shuffle for rows read directly from the files of a table with the same partitioning.
    """
    spark = df.sparkSession
    with publishing(spark, path) as staging:
        if partition_cols := [name for name in PARTITION_COLUMNS if name in df.columns]:
            _write_sorted(
                df if is_grouped else _repartition_for_write(df, partition_cols),
                staging,
                partition_cols,
            )
            _ensure_schema_file(df, staging, partition_cols)
        else:
            df.write.parquet(str(staging))
    return spark.read.schema(df.schema).parquet(path)


@scratch_scope()
def upsert_table(
    rows: DataFrame, path: str, keys: Sequence[str], removed: DataFrame | None = None
) -> None:
    """Delete existing rows by key and insert ``rows``, creating the table if it does not exist.

    The keys to delete come from ``removed``, which defaults to ``rows``. If given, ``removed`` is
    read several times, so it should be materialized. An upsert that is empty or is missing a
    column leaves the table unchanged.
    """
    spark = rows.sparkSession
    table = complete_pending_commit(spark, path)
    if not table.exists():
        write_table(rows, path)
        return
    target_df = spark.read.parquet(path)
    require_columns(rows, target_df.schema, f"rows for {path}")
    if removed is None:
        rows = removed = materialize(rows)

    removed = removed.select(*keys)
    candidates = target_df.filter(build_pruning_filter(removed, keys)).select(
        *keys, *_FILE_METADATA_COLUMNS
    )
    use_broadcast = can_broadcast(removed)
    join_removed = make_lookup_joiner(removed, keys, use_broadcast)
    file_sizes = _get_file_sizes(join_removed(candidates, "left_semi"))

    def read_retained_rows(files: list[str]) -> DataFrame:
        return join_removed(
            _read_files(table, target_df.schema, files), "left_anti"
        ).to(target_df.schema)

    # Only a broadcast join avoids a shuffle and keeps each file's rows together.
    large_files = {
        file
        for file, size in file_sizes.items()
        if use_broadcast and size >= MERGED_FILE_BYTES
    }
    if files_to_merge := [file for file in file_sizes if file not in large_files]:
        rows = read_retained_rows(files_to_merge).unionByName(
            rows.select(*target_df.columns)
        )
    if file_sizes or not rows.isEmpty():
        unshuffled_df = read_retained_rows(sorted(large_files)) if large_files else None
        _replace_files(
            table, list(file_sizes), rows.to(target_df.schema), unshuffled_df
        )


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows without checking for duplicates, creating the table if it does not exist."""
    table = complete_pending_commit(rows.sparkSession, path)
    if table.exists():
        schema = rows.sparkSession.read.parquet(path).schema
        require_columns(rows, schema, f"rows for {path}")
        _replace_files(table, [], rows.to(schema))
    else:
        write_table(rows, path)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch as a partition of an append-only table, unless it already exists."""
    spark = rows.sparkSession
    partition_path = f"{path}/batch_no={batch_id}"
    if not table_exists(spark, partition_path):
        write_table(rows, partition_path)


def compact_table(
    spark: SparkSession, path: str, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the small files in each partition of a table without changing its rows."""
    target_df = read_for_update(spark, path)
    small_files_df = target_df.select(*_FILE_METADATA_COLUMNS).filter(
        col("file_size") < small_bytes
    )
    by_folder: dict[str, list[str]] = {}
    for file in _get_file_sizes(small_files_df):
        by_folder.setdefault(file.rpartition("/")[0], []).append(file)
    if files_to_compact := [
        file for files in by_folder.values() if len(files) > 1 for file in files
    ]:
        table = SharedPath(spark, path)
        _replace_files(
            table,
            files_to_compact,
            _read_files(table, target_df.schema, files_to_compact),
        )
    return read_table(spark, path, target_df.schema)


def build_pruning_filter(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a pruning predicate that matches all ``rows`` with non-null values in ``columns``.

    Partition columns are filtered by their distinct values, other columns by their min/max range.
    Range bounds are collected as strings to avoid time zone conversion.
    """

    def build_stats_expr(name: str) -> Column:
        bounds = array(F.min(name), F.max(name)).cast("array<string>")
        return collect_set(name) if name in PARTITION_COLUMNS else bounds

    def build_predicate(name: str, values: list) -> Column:
        if name in PARTITION_COLUMNS:
            return col(name).isin(values)
        return col(name).between(
            *(lit(bound).cast(rows.schema[name].dataType) for bound in values)
        )

    return reduce(
        and_,
        map(
            build_predicate, columns, rows.agg(*map(build_stats_expr, columns)).first()
        ),
    )


def _get_file_sizes(rows: DataFrame) -> dict[str, int]:
    """Collect file sizes by path; the result is bounded by Spark's file listing for the scan."""
    files = rows.select("file_path", "file_size").distinct()
    return {unquote(uri): size for uri, size in files.collect()}


def _read_files(table: SharedPath, schema: StructType, files: list[str]) -> DataFrame:
    return (
        table.spark.read.schema(schema).option("basePath", str(table)).parquet(*files)
    )


def _replace_files(
    table: SharedPath,
    files: list[str],
    rows: DataFrame,
    unshuffled_df: DataFrame | None = None,
) -> None:
    """Replace ``files`` with ``rows``, following the table's existing partition layout.

    ``unshuffled_df`` holds extra rows read directly from the table's files, which need no shuffle.
    """
    partition_cols, folder = [], table
    while names := folder.child_names("*=*"):
        partition_cols.append(names[0].partition("=")[0])
        folder /= names[0]
    files_to_delete = [
        "/".join(file.split("/")[-1 - len(partition_cols) :]) for file in files
    ]
    rebalanced_df = _repartition_for_write(rows, partition_cols)
    with exchanging(table, files_to_delete) as staging:
        _write_sorted(
            (
                rebalanced_df
                if unshuffled_df is None
                else rebalanced_df.union(unshuffled_df)
            ),
            staging,
            partition_cols,
        )
        if files_to_delete:
            _ensure_schema_file(rows, staging, partition_cols)


def _repartition_for_write(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rebalance rows to reduce the output file count, splitting large partitions across tasks."""
    return rows.hint("rebalance", *partition_cols)


def _write_sorted(
    rows: DataFrame, folder: SharedPath, partition_cols: list[str]
) -> None:
    """Write one sorted file per task and partition."""
    sort_cols = [
        *partition_cols,
        *(name for name in (*SESSION_KEY, "hour_start") if name in rows.columns),
    ]
    sorted_df = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
    sorted_df.write.partitionBy(*partition_cols).parquet(str(folder))


def _ensure_schema_file(
    rows: DataFrame, folder: SharedPath, partition_cols: list[str]
) -> None:
    """Write an empty file if no partition was written, so readers can still infer the schema."""
    if partition_cols and not folder.child_names("*=*"):
        empty_df = create_local_dataframe(
            rows.sparkSession, [], rows.drop(*partition_cols).schema
        )
        empty_df.write.parquet(
            "/".join([str(folder), *(f"{name}=0" for name in partition_cols)])
        )
