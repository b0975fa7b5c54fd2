"""ETL jobs that build the prices and features tables from folders of raw price files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.operators import ingest
from barcast.operators.features import (
    get_window_metadata,
    with_features,
    with_file_order_features,
)
from barcast.operators.rows import preview
from barcast.operators.updates import to_stored_schema
from barcast.plans import maintenance
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    METADATA_COLUMNS,
    FEATURE_COLUMNS,
    FILE_KEY,
    INSTRUMENT_KEY,
    UPDATES_SCHEMA,
    WINDOW_SIZE,
    require_columns,
)
from barcast.sources import csv_files
from barcast.sources.publishing import published
from barcast.sources.raw_files import read_lines
from barcast.sources.scratch import materialize, scratch_scope
from barcast.sources.tables import read_table, table_exists, upsert_table, write_table

FIRST_DELIVERY = 1


class RejectedLinesError(ValueError):
    """Raised when a load in strict mode encounters invalid lines."""


@scratch_scope()
def build_prices(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV files in ``folders``, one folder per asset class, into the ``output`` table.

    Rejected lines go to the ``quarantine`` table, which defaults to ``<output>_quarantine``. With
    ``strict``, any rejected line fails the job before anything is published. Each line is written
    only once.
    """
    classified = ingest.classify_lines(read_lines(spark, folders))
    rejected = ingest.get_rejected_lines(classified)
    if strict and (first_rejected := rejected.first()) is not None:
        raise RejectedLinesError(
            f"{rejected.count()} lines were rejected, among them one of "
            f"{first_rejected.folder}/{first_rejected.file_name} for {first_rejected.reason}"
        )
    write_table(rejected, quarantine or f"{output.rstrip('/')}_quarantine")
    prices = write_table(
        to_stored_schema(ingest.get_accepted_bars(classified), "archive"), output
    )
    return read_table(spark, output, prices.schema)


@scratch_scope()
def quarantine_lines(lines: DataFrame, output: str) -> DataFrame:
    """Publish only the lines that a load would reject, so they can be fixed before loading."""
    return write_table(ingest.get_rejected_lines(ingest.classify_lines(lines)), output)


def build_features(
    prices: DataFrame, output: str, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add both rolling features over ``window`` bars to ``prices`` and publish to ``output``."""
    require_columns(prices, BAR_VALUES_SCHEMA, "the prices table")
    return write_table(with_features(prices, window), output)


@scratch_scope()
def run_archive_etl(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    window: int = WINDOW_SIZE,
    series_csv: bool = False,
    single_file: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Run a full refresh of the ``output`` folder from the raw files and return the features.

    Writes the ``publish_archive`` tables plus the merged exports ``prices_csv`` and
    ``features_csv``. Also writes ``prices_by_series`` and ``features_by_series`` if ``series_csv``
    is set or they exist from a previous run. Each output is fully overwritten, so an interrupted
    job is safe to rerun.
    """
    prices, features = publish_archive(
        read_lines(spark, folders), output, window, by_date
    )
    for name, df in {"prices": prices, "features": features}.items():
        series_path = f"{output}/{name}_by_series"
        if series_csv or published(spark, series_path).exists():
            csv_files.write_series_csv(
                df.drop(*METADATA_COLUMNS), series_path, ["row_id"]
            )
        csv_files.write_csv(
            csv_files.to_merged_layout(df), f"{output}/{name}_csv", single_file
        )
    preview(prices, [*INSTRUMENT_KEY, "row_id"]).show(truncate=False)
    return read_table(spark, f"{output}/features", features.schema)


@scratch_scope()
def publish_archive(
    lines: DataFrame, output: str, window: int = WINDOW_SIZE, by_date: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Publish the ``quarantine``, ``features`` and ``prices`` tables to ``output``, in that order.

    Windows use file order, or date order if ``by_date`` is set. Incremental feature updates
    require date order. Returns the stored prices and features.
    """
    classified = materialize(ingest.classify_lines(lines))
    write_table(ingest.get_rejected_lines(classified), f"{output}/quarantine")
    delivery_features = _build_delivery_features(
        classified, FIRST_DELIVERY, window, by_date
    )
    features = write_table(delivery_features, f"{output}/features")
    return (
        write_table(
            features.drop(*FEATURE_COLUMNS), f"{output}/prices", is_grouped=True
        ),
        features,
    )


@scratch_scope()
def reload_resent_files(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    delivery: int,
    window: int | None = None,
) -> DataFrame:
    """Overwrite instruments in the ``publish_archive`` tables with files from a later delivery.

    A file with a complete header replaces all rows for its instrument, including updates, even if
    it has no valid bars. Other files are skipped and reported, along with the rejected lines, under
    ``deliveries/<delivery>``. The table's window size and ordering are preserved. Both tables are
    validated before either is modified, and the job is idempotent.
    """
    prices_table = f"{output}/prices"
    features_table = f"{output}/features"
    maintenance.open_prices(spark, prices_table)
    stored = maintenance.open_features(spark, features_table)
    window, by_date = get_window_metadata(stored, window, features_table)

    lines = read_lines(spark, folders)
    files = ingest.describe_files(lines)
    classified = materialize(ingest.classify_lines(lines, files))
    malformed_files = ingest.with_first_line_as_header(
        files.filter(~col("has_header")), lines
    )
    report_path = f"{output}/deliveries/{delivery}"
    write_table(
        malformed_files.select(*FILE_KEY, "header", "n_lines"),
        f"{report_path}/broken_files",
    )
    write_table(ingest.get_rejected_lines(classified), f"{report_path}/quarantine")

    resent_files = ingest.filter_loadable_files(files)
    features = materialize(
        _build_delivery_features(classified, delivery, window, by_date)
    )
    upsert_table(
        features.drop(*FEATURE_COLUMNS),
        prices_table,
        INSTRUMENT_KEY,
        removed=resent_files,
    )
    upsert_table(features, features_table, INSTRUMENT_KEY, removed=resent_files)
    return read_table(spark, features_table, stored.schema)


@scratch_scope()
def run_archive_upkeep(
    folders: Mapping[str, str],
    updates: DataFrame,
    resent_folders: Mapping[str, str],
    output: str,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Load an archive into prices and features tables, then apply updates and resent files to both.

    Windows are ordered by date. Use a separate ``output`` folder for each archive. Rerunning an
    interrupted job skips a completed initial load and repeats the later stages, producing the
    same tables.
    """
    spark = updates.sparkSession
    require_columns(updates, UPDATES_SCHEMA, "the updates")
    if not table_exists(spark, f"{output}/prices"):
        publish_archive(read_lines(spark, folders), output, window, by_date=True)
    maintenance.open_prices(spark, f"{output}/prices")
    maintenance.refresh_features(
        updates, f"{output}/features", f"{output}/undated", window
    )
    maintenance.upsert_prices(updates.dropna(subset="trade_date"), f"{output}/prices")
    return reload_resent_files(spark, resent_folders, output, FIRST_DELIVERY + 1)


def _build_delivery_features(
    classified: DataFrame, delivery: int, window: int, by_date: bool
) -> DataFrame:
    bars = ingest.get_accepted_bars(classified)
    if by_date:
        features = with_features(materialize(ingest.with_row_number(bars)), window)
    else:
        features = with_file_order_features(bars, window)
    return to_stored_schema(
        features, "archive" if delivery == FIRST_DELIVERY else "resent", delivery
    )
