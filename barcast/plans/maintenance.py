"""Incremental maintenance of the prices and features tables.

Each job validates its input and target table before writing anything, then applies a single change
that rewrites only the files containing changed rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sequence

from barcast.operators import incremental
from barcast.operators import updates as feed
from barcast.operators.features import require_date_windows, with_features
from barcast.operators.incremental import IS_NEW
from barcast.operators.reconciliation import find_discrepancies
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    SESSION_KEY,
    STORED_BARS_SCHEMA,
    UPDATES_SCHEMA,
    WINDOW_SIZE,
    YEAR_COLUMN,
    require_columns,
    require_exact_schema,
    build_schema,
)
from barcast.sources.scratch import materialize, scratch_scope
from barcast.sources.tables import (
    read_for_update,
    read_table,
    table_exists,
    upsert_table,
    write_table,
)


def import_bars(bars: DataFrame, output: str) -> DataFrame:
    """Publish externally loaded bars, with or without features, as an updatable table."""
    require_columns(bars, BAR_VALUES_SCHEMA, "the bars")
    return write_table(feed.to_stored_schema(bars), output)


@scratch_scope()
def upsert_prices(
    updates: DataFrame, table: str, quarantine: str | None = None
) -> DataFrame:
    """Upsert new and corrected bars into the prices table and return the table.

    The latest update for each trading session replaces all of that session's stored bars. Undated
    updates go to the ``quarantine`` table, which defaults to ``<table>_undated``. The upsert is
    idempotent.
    """
    spark = updates.sparkSession
    require_columns(updates, UPDATES_SCHEMA, "the updates")
    stored = open_prices(spark, table)
    _quarantine_undated(updates, table, quarantine)
    upsert_table(
        feed.get_effective_updates(updates, stored), table, [YEAR_COLUMN, *SESSION_KEY]
    )
    return read_table(spark, table, stored.schema)


@scratch_scope()
def refresh_features(
    updates: DataFrame,
    table: str,
    quarantine: str | None = None,
    window: int | None = None,
) -> DataFrame:
    """Upsert into the features table, as in ``upsert_prices``, and recompute affected windows.

    The window size comes from the table's metadata. Fails if the table uses file-order windows or
    its window size differs from ``window``.
    """
    spark = updates.sparkSession
    require_columns(updates, UPDATES_SCHEMA, "the updates")
    stored = open_features(spark, table)
    window = require_date_windows(stored, window, table)
    _quarantine_undated(updates, table, quarantine)
    effective_updates = materialize(feed.get_effective_updates(updates, stored))

    context_rows = feed.mark_replaced(
        incremental.load_context_rows(stored, effective_updates, window),
        effective_updates,
    )
    retained_rows = context_rows.filter(~col("is_replaced")).drop("is_replaced")
    recomputed = materialize(
        incremental.recompute_affected_features(
            retained_rows, effective_updates, window
        )
    )
    stale_rows = recomputed.filter(~col(IS_NEW)).unionByName(
        context_rows.filter(col("is_replaced")), allowMissingColumns=True
    )
    upsert_table(recomputed, table, [YEAR_COLUMN, *feed.ROW_KEY], removed=stale_rows)
    return read_table(spark, table, stored.schema)


@scratch_scope()
def backfill_features(
    prices: DataFrame, table: str, first: date, last: date, window: int | None = None
) -> DataFrame:
    """Overwrite the date range ``first`` to ``last`` in the features table and return that range.

    ``window`` is only needed for a new table; if given for an existing table, it must match.
    """
    if first > last:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    require_columns(prices, BAR_VALUES_SCHEMA, "the prices table")
    spark = prices.sparkSession
    if table_exists(spark, table):
        window = require_date_windows(read_for_update(spark, table), window, table)

    features = incremental.compute_features_between(
        prices, first, last, window or WINDOW_SIZE
    )
    backfill_dates = spark.tvf.explode(sequence(lit(first), lit(last))).toDF(
        "trade_date"
    )
    merge_keys = [
        name for name in (YEAR_COLUMN, "trade_date") if name in features.columns
    ]
    upsert_table(features, table, merge_keys, removed=feed.with_year(backfill_dates))
    return incremental.filter_date_range(read_table(spark, table), first, last)


def reconcile_features(
    spark: SparkSession,
    prices_table: str,
    features_table: str,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Report missing, orphaned and stale rows in a features table without modifying it.

    The expected features are recomputed from the prices table using date-ordered windows.
    """
    prices = read_table(spark, prices_table)
    features = read_table(spark, features_table)
    require_columns(prices, STORED_BARS_SCHEMA, prices_table)
    require_columns(
        features,
        build_schema(STORED_BARS_SCHEMA, FEATURE_VALUES_SCHEMA),
        features_table,
    )
    return find_discrepancies(features, with_features(prices, window))


def open_prices(spark: SparkSession, table: str) -> DataFrame:
    """Read a prices table for update, failing on a schema mismatch."""
    stored = read_for_update(spark, table)
    require_exact_schema(stored, STORED_BARS_SCHEMA, table)
    return stored


def open_features(spark: SparkSession, table: str) -> DataFrame:
    """Read a features table for update, failing on a schema mismatch."""
    stored = read_for_update(spark, table)
    require_exact_schema(
        stored, build_schema(STORED_BARS_SCHEMA, FEATURE_VALUES_SCHEMA), table
    )
    return stored


def _quarantine_undated(updates: DataFrame, table: str, quarantine: str | None) -> None:
    undated = feed.get_undated_updates(updates)
    if not undated.isEmpty():
        upsert_table(
            undated, quarantine or f"{table.rstrip('/')}_undated", ["update_id"]
        )
