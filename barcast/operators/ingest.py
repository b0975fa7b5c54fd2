"""Parse raw price file lines into typed bars, recording a reason for each rejected line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    row_number,
    size,
    when,
)

from barcast.functions import csv_text
from barcast.operators.blocks import Blocks
from barcast.operators.joins import join_lookup
from barcast.operators.rows import with_columns_once
from barcast.schemas import (
    ASSET_CLASSES,
    BAR_VALUES_SCHEMA,
    FILE_KEY,
    INSTRUMENT_KEY,
    LINES_SCHEMA,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
)
from barcast.sources.scratch import materialize


def tag_asset_class(lines: DataFrame) -> DataFrame:
    """Add ``security_name`` to archived lines based on their folder; null for unknown folders."""
    asset_class_map = create_map(
        *(lit(text) for pair in ASSET_CLASSES.items() for text in pair)
    )
    return lines.withColumn("security_name", asset_class_map[col("folder")])


def tag_instrument(files: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``series``, derived from ``file_name``."""
    file_name = col("file_name")
    return files.withColumns(
        {
            "symbol": csv_text.symbol_from_file_name(file_name),
            "series": csv_text.series_from_file_name(file_name),
        }
    )


def is_price_file() -> Column:
    """Return a predicate matching rows from CSV files in an asset class folder."""
    return col("security_name").isNotNull() & col("file_name").endswith(csv_text.SUFFIX)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return materialized file metadata, with one row per file.

    ``header_id`` is the id of the first non-blank line. ``header`` holds that line's fields, or null
    if it does not contain ``Volume``. ``positions`` holds the index of each required column, and
    ``has_header`` is true if all are present. ``n_lines`` counts all lines, and ``n_data_lines``
    counts the non-blank lines after the header.
    """
    text = col("line_text")
    file_columns = ("file_name", "folder", "security_name")
    non_blank_id = when(~csv_text.is_blank(text), col("line_id"))
    # Aggregating a string column would force a sort of all lines. Putting the few header candidates
    # in the grouping key allows a hash aggregate instead.
    line_groups = lines.groupBy(
        *file_columns, when(text.contains("Volume"), text).alias("header")
    ).agg(
        count("*").alias("n"),
        count(non_blank_id).alias("n_filled"),
        F.min(non_blank_id).alias("id"),
    )
    files = line_groups.groupBy(*file_columns).agg(
        F.sum("n").alias("n_lines"),
        greatest(F.sum("n_filled") - 1, lit(0)).alias("n_data_lines"),
        F.min("id").alias("header_id"),
        min_by("header", "id").alias("header"),
    )
    files = files.withColumn(
        "header", csv_text.split_fields(csv_text.clean_line(col("header")))
    )
    positions = [
        (array_position("header", name) - 1).cast("int") for name in RAW_COLUMNS
    ]
    files = files.withColumn("positions", array(*positions))
    has_header = coalesce(array_min("positions") >= 0, lit(False))
    return materialize(files.withColumn("has_header", has_header))


def with_first_line_as_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``header`` with the fields of each file's first non-blank line, valid or not."""
    header_ids = files.select(*FILE_KEY, col("header_id").alias("line_id"))
    headers = join_lookup(lines, header_ids, header_ids.columns, "left_semi").select(
        *FILE_KEY,
        csv_text.split_fields(csv_text.clean_line(col("line_text"))).alias("header"),
    )
    return files.drop("header").join(headers, list(FILE_KEY), "left")


def filter_loadable_files(files: DataFrame) -> DataFrame:
    """Filter file metadata to price files with a complete header and add the instrument columns."""
    return tag_instrument(files.filter(is_price_file() & col("has_header")))


def split_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Split the non-blank lines after the header of each price file in ``files`` into ``fields``."""
    layouts = files.filter(is_price_file()).select(
        *FILE_KEY,
        "header_id",
        "positions",
        "has_header",
        size("header").alias("n_fields"),
    )
    text = col("line_text")
    non_blank_lines = join_lookup(
        lines.filter(~csv_text.is_blank(text)), layouts, FILE_KEY
    )
    data_lines = non_blank_lines.filter(col("line_id") > col("header_id"))
    fields = csv_text.split_fields(csv_text.clean_line(text))
    return with_columns_once(data_lines, {"fields": fields})


def map_fields_by_header(split_lines: DataFrame) -> DataFrame:
    """Add the date and six numeric fields to ``split_data_lines`` output as strings, by header position."""
    return split_lines.withColumns(
        {
            column: get("fields", col("positions")[index])
            for index, column in enumerate(RAW_COLUMNS.values())
        }
    )


def classify_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Parse and validate each data line, recording any rejection in ``reason`` and ``bad_column``.

    A line is rejected if its header is incomplete, it has more fields than its header, or a numeric
    field cannot be parsed. Invalid dates, absent fields and missing-value markers become null.
    ``line_text`` is kept only for rejected lines. ``is_plain`` flags lines that pass a fast validity
    check, so queries for rejected lines can skip parsing them.
    """
    split_lines = split_data_lines(
        lines, describe_files(lines) if files is None else files
    )
    has_standard_header = col("positions").eqNullSafe(
        lit(list(range(len(RAW_COLUMNS))))
    )
    is_plain = has_standard_header & csv_text.is_plain_bar(col("line_text"))
    mapped = map_fields_by_header(split_lines.withColumn("is_plain", is_plain))
    typed = with_columns_once(
        mapped.withColumns({f"{name}_text": col(name) for name in NUMERIC_COLUMNS}),
        {"trade_date": csv_text.parse_date(col("trade_date"))}
        | {
            name: csv_text.parse_number(col(name), col("is_plain"))
            for name in NUMERIC_COLUMNS
        },
    )
    first_invalid_column = coalesce(
        *(
            when(
                isnull(name) & ~csv_text.is_missing_field(col(f"{name}_text")),
                header_name,
            )
            for header_name, name in RAW_COLUMNS.items()
            if name in NUMERIC_COLUMNS
        )
    )
    reason = (
        when(~col("has_header"), "bad_header")
        .when(size("fields") > col("n_fields"), "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    classified = typed.withColumn("bad_column", first_invalid_column).withColumn(
        "reason", reason
    )
    return tag_instrument(classified).select(
        "line_id",
        *FILE_KEY,
        *BAR_VALUES_SCHEMA.names,
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        "reason",
        when(col("reason") == "bad_number", col("bad_column")).alias("bad_column"),
        "is_plain",
    )


def get_accepted_bars(classified: DataFrame) -> DataFrame:
    """Return the accepted lines as bars, keeping ``line_id`` for ordering within each file."""
    return classified.filter(col("reason").isNull()).select(
        *BAR_VALUES_SCHEMA.names, "line_id"
    )


def with_row_number(bars: DataFrame) -> DataFrame:
    """Replace ``line_id`` with a 1-based ``row_no`` within each file.

    ``bars`` should be the materialized output of ``get_accepted_bars``.
    """
    blocks = Blocks(bars, INSTRUMENT_KEY, ["line_id"])
    row_no = coalesce("row_no", lit(0)) + row_number().over(blocks.window)
    numbered = blocks.with_earlier("row_no", count("*")).withColumn("row_no", row_no)
    return blocks.finish(numbered).drop("line_id")


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their ``reason`` and ``bad_column``."""
    rejected = classified.filter(~col("is_plain") & col("reason").isNotNull())
    # Rejected lines are sparse, so rebalance to avoid writing one tiny file per task.
    return rejected.select(*LINES_SCHEMA.names, "reason", "bad_column").hint(
        "rebalance"
    )
