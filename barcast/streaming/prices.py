"""Streaming jobs that maintain a prices table from incoming CSV files, the bar feed, or both."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from barcast.operators import ingest, updates
from barcast.plans.maintenance import upsert_prices
from barcast.schemas import (
    INSTRUMENT_KEY,
    STORED_BARS_SCHEMA,
    UPDATES_SCHEMA,
    YEAR_COLUMN,
)
from barcast.sources import raw_files, tables
from barcast.sources.scratch import materialize
from barcast.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    iter_possible_replay_flags,
    for_each_batch,
    read_feed,
)

# How often a running stream polls for files that Spark itself would not list.
POLL_INTERVAL_SECONDS = 2

logger = logging.getLogger(__name__)


def ingest_files(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest each incoming CSV file exactly once into ``prices`` and ``quarantine`` in ``output``.

    Lines are skipped if an update has already replaced their trading session in the table.
    """
    lines = raw_files.stream_lines(
        spark, folders, f"{output}/stand_ins", pace.source_options()
    )
    return _watch_folders(
        lines, _make_file_loader(folders, output), folders, output, pace
    )


def upsert_feed(
    spark: SparkSession,
    feed: str,
    table: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the update feed into the prices ``table``; undated updates go to ``quarantine``.

    The table stores when each update was received, so upserts are idempotent and order-independent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_prices(batch_df, table, f"{output}/quarantine")

    return for_each_batch(
        read_feed(spark, feed, UPDATES_SCHEMA, pace), upsert_batch, output, pace
    )


def merge_files_and_feed(
    spark: SparkSession,
    folders: Mapping[str, str],
    feed: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``prices`` in ``output`` from both incoming files and the update feed.

    The sources are unioned into one stream, so the table has a single writer. An update replaces
    the lines of its trading session regardless of arrival order. Undated updates go to
    ``prices_undated``.
    """
    load_files = _make_file_loader(folders, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_files(batch_df.filter(isnotnull("file_name")), batch_id)
        upsert_prices(
            batch_df.filter(isnull("file_name")).select(*UPDATES_SCHEMA.names),
            f"{output}/prices",
        )

    lines = raw_files.stream_lines(
        spark, folders, f"{output}/stand_ins", pace.source_options()
    )
    combined_df = lines.unionByName(
        read_feed(spark, feed, UPDATES_SCHEMA, pace), allowMissingColumns=True
    )
    return _watch_folders(combined_df, merge_batch, folders, output, pace)


def _make_file_loader(
    folders: Mapping[str, str], output: str
) -> Callable[[DataFrame, int], None]:
    prices_path = f"{output}/prices"
    replay_flags = iter_possible_replay_flags()

    def load_files(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = materialize(
            ingest.classify_lines(raw_files.read_complete_files(batch_df, folders))
        )
        if classified_df.isEmpty() and tables.table_exists(
            batch_df.sparkSession, prices_path
        ):
            return
        tables.append_batch(
            ingest.get_rejected_lines(classified_df), f"{output}/quarantine", batch_id
        )
        bars = updates.with_year(ingest.get_accepted_bars(classified_df))
        target_df = tables.read_table_or_empty(
            batch_df.sparkSession, prices_path, STORED_BARS_SCHEMA
        )
        pruned_df = target_df.filter(
            tables.build_pruning_filter(bars, [YEAR_COLUMN, *INSTRUMENT_KEY])
        )
        rows = updates.exclude_updated_sessions(
            updates.to_stored_schema(ingest.with_row_number(bars), "archive"), pruned_df
        )
        if next(replay_flags):
            tables.upsert_table(rows, prices_path, [YEAR_COLUMN, *updates.ROW_KEY])
        else:
            tables.append_rows(rows, prices_path)

    return load_files


def _watch_folders(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folders: Mapping[str, str],
    output: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start the query and, with an interval trigger, keep mirroring files Spark cannot read."""
    spark = stream_df.sparkSession
    with raw_files.small_file_packing(spark):
        query = for_each_batch(stream_df, handler, output, pace)

    def poll_unlisted_files() -> None:
        while query.isActive:
            try:
                raw_files.copy_unlisted(spark, folders, f"{output}/stand_ins")
            except (OSError, Py4JJavaError, PySparkException):
                logger.exception("could not copy a landed file; trying again")
            time.sleep(POLL_INTERVAL_SECONDS)

    if pace.interval is not None:
        Thread(
            target=poll_unlisted_files, name="barcast-stand-ins", daemon=True
        ).start()
    return query
