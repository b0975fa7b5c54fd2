"""Ingestion queries over the raw archive and the resent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barcast.operators import file_reports, inference, ingest
from barcast.operators.rows import top_n_per_key
from barcast.plans import etl
from barcast.queries import inputs
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    METADATA_COLUMNS,
    FEATURE_COLUMNS,
    FILE_KEY,
    NUMERIC_COLUMNS,
)
from barcast.sources.raw_files import read_lines
from barcast.sources.tables import read_table, write_table

PREVIEW_LINES = 10

_DELIVERIES = ("price_lines", "resent_lines")


def run_archive_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL pipeline on the raw folders and return the features table."""
    folders = inputs.restore_raw_folders(spark, data_dir)
    features = etl.run_archive_etl(spark, folders, inputs.new_path(spark, "archive"))
    return _select_file_columns(features).drop("delivery")


def build_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed prices table from the raw folders."""
    folders = inputs.restore_raw_folders(spark, data_dir)
    prices = etl.build_prices(spark, folders, inputs.new_path(spark, "prices"))
    return prices.select(*BAR_VALUES_SCHEMA.names)


def reload_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the instruments covered by the resent files and return the features table."""
    output_path = inputs.new_path(spark, "archive")
    etl.publish_archive(inputs.lines(spark, data_dir), output_path)
    resent_folders = inputs.restore_raw_folders(spark, data_dir, "resent_lines")
    return _select_file_columns(
        etl.reload_resent_files(
            spark, resent_folders, output_path, etl.FIRST_DELIVERY + 1
        )
    )


def run_archive_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the initial load, updates and resent files, then read the features as plain Parquet."""
    output_path = inputs.new_path(spark, "archive")
    initial_folders, resent_folders = (
        inputs.restore_raw_folders(spark, data_dir, table) for table in _DELIVERIES
    )
    etl.run_archive_upkeep(
        initial_folders,
        inputs.load_updates(spark, data_dir),
        resent_folders,
        output_path,
    )
    return spark.read.parquet(f"{output_path}/features").drop(*METADATA_COLUMNS)


def quarantine_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their rejection reasons."""
    return etl.quarantine_lines(
        inputs.lines(spark, data_dir), inputs.new_path(spark, "quarantine")
    )


def audit_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load statistics and date ordering for each raw file."""
    return file_reports.audit_files(inputs.lines(spark, data_dir))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema from all of its lines."""
    return inference.infer_file_schemas(inputs.lines(spark, data_dir))


def diff_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions added, removed or changed by the resent files."""
    resent_lines = inputs.lines(spark, data_dir, "resent_lines")
    return file_reports.diff_deliveries(inputs.lines(spark, data_dir), resent_lines)


def scan_price_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven fields of each raw data line as strings, mapped by header name."""
    lines = read_lines(spark, inputs.restore_raw_folders(spark, data_dir))
    mapped_fields = ingest.map_fields_by_header(
        ingest.split_data_lines(lines, ingest.describe_files(lines))
    )
    output_path = inputs.new_path(spark, "fields")
    write_table(
        mapped_fields.select(
            "security_name", "file_name", "trade_date", *NUMERIC_COLUMNS
        ),
        output_path,
    )
    return read_table(spark, output_path)


def cast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each data line's date and numeric fields and include its rejection reason, if any."""
    classified = ingest.classify_lines(inputs.lines(spark, data_dir))
    return classified.select("line_id", "trade_date", *NUMERIC_COLUMNS, "reason")


def symbol_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol and series from each price file's name."""
    files = (
        inputs.lines(spark, data_dir)
        .filter(ingest.is_price_file())
        .select(*FILE_KEY)
        .distinct()
    )
    return ingest.tag_instrument(files)


def tag_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each archived line with the asset class derived from its folder."""
    return inputs.lines(spark, data_dir).drop("line_text")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted bars from both folders and both deliveries without deduplicating."""
    initial_bars, resent_bars = (
        ingest.get_accepted_bars(
            ingest.classify_lines(inputs.lines(spark, data_dir, table))
        ).select(lit(delivery).alias("delivery"), *BAR_VALUES_SCHEMA.names)
        for delivery, table in enumerate(_DELIVERIES, etl.FIRST_DELIVERY)
    )
    return initial_bars.unionByName(resent_bars)


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten lines of each raw file."""
    lines = inputs.lines(spark, data_dir)
    previews = top_n_per_key(lines, FILE_KEY, ["line_id"], PREVIEW_LINES, "line_no")
    return previews.select(*FILE_KEY, "line_no", "line_text")


def _select_file_columns(features: DataFrame) -> DataFrame:
    row_no = col("row_id").alias("row_no")
    return features.select(
        *BAR_VALUES_SCHEMA.names, row_no, *FEATURE_COLUMNS, "delivery"
    )
