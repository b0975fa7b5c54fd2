"""Operators for merging the feed of new and corrected bars into a stored table.

The table stores each update's ``received_at``, so a late-arriving update cannot overwrite a newer
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, year

from barcast.operators.features import filter_dated_bars
from barcast.operators.joins import join_lookup
from barcast.operators.rows import top_n_per_key
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    YEAR_COLUMN,
    get_sequence_column,
)
from barcast.sources.tables import build_pruning_filter

ROW_KEY = (*INSTRUMENT_KEY, "origin", "row_id")


def with_year(bars: DataFrame) -> DataFrame:
    """Add the year partition column, using 0 for undated bars."""
    return bars.withColumn(YEAR_COLUMN, coalesce(year("trade_date"), lit(0)))


def to_stored_schema(
    bars: DataFrame, origin: str = "bar", delivery: int | None = None
) -> DataFrame:
    """Conform loaded bars to ``STORED_BARS_SCHEMA``, keeping any feature columns."""
    return with_year(
        bars.select(
            lit(origin).alias("origin"),
            col(get_sequence_column(bars)).alias("row_id"),
            *BAR_VALUES_SCHEMA.names,
            *(name for name in FEATURE_COLUMNS if name in bars.columns),
            lit(None).cast("timestamp_ntz").alias("received_at"),
            lit(delivery).cast("int").alias("delivery"),
        )
    )


def get_undated_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated updates with a null ``trade_date``, adding a quarantine ``reason``."""
    undated = updates.filter(col("trade_date").isNull()).dropDuplicates(["update_id"])
    return undated.withColumn("reason", lit("undated"))


def get_effective_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest update for each trading session, in the stored schema.

    An update is skipped if ``stored`` already contains it or a newer one.
    """
    latest_first = [desc("received_at"), desc("update_id")]
    dated_updates = with_year(filter_dated_bars(updates))
    latest = top_n_per_key(dated_updates, SESSION_KEY, latest_first).select(
        lit("update").alias("origin"),
        col("update_id").alias("row_id"),
        *BAR_VALUES_SCHEMA.names,
        "received_at",
        lit(None).cast("int").alias("delivery"),
        YEAR_COLUMN,
    )
    applied = stored.filter(
        (col("origin") == "update")
        & build_pruning_filter(dated_updates, [YEAR_COLUMN, *SESSION_KEY])
    )
    same_session = [col(f"new.{key}") == col(f"old.{key}") for key in SESSION_KEY]
    not_newer = struct("new.received_at", "new.row_id") <= struct(
        "old.received_at", "old.row_id"
    )
    return latest.alias("new").join(
        applied.alias("old"), [*same_session, not_newer], "left_anti"
    )


def exclude_updated_sessions(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows whose trading session already has an update in ``stored``."""
    updated_sessions = stored.filter(col("origin") == "update").select(*SESSION_KEY)
    return join_lookup(df, updated_sessions, SESSION_KEY, "left_anti").select(
        *df.columns
    )


def mark_replaced(stored: DataFrame, effective_updates: DataFrame) -> DataFrame:
    """Add an ``is_replaced`` flag that is true for rows superseded by ``effective_updates``."""
    updated_sessions = effective_updates.select(
        *SESSION_KEY, lit(True).alias("is_replaced")
    )
    flagged = join_lookup(stored, updated_sessions, SESSION_KEY, "left").fillna(
        False, ["is_replaced"]
    )
    return flagged.select(*stored.columns, "is_replaced")


def replace_sessions(stored: DataFrame, effective_updates: DataFrame) -> DataFrame:
    """Replace all rows of each updated trading session with its update.

    ``stored`` must have few rows per session.
    """
    unchanged = stored.join(effective_updates, list(SESSION_KEY), "left_anti")
    return unchanged.select(*stored.columns).unionByName(effective_updates)
