"""Streaming jobs that incrementally update features and downstream tables as bars arrive.

A bar may arrive years late, so state is kept in a table rather than a watermarked state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from barcast.models.scoring import with_prediction
from barcast.models.store import load_model
from barcast.operators import incremental, updates
from barcast.operators.evaluation import errors_by_session
from barcast.operators.examples import prepare_examples
from barcast.operators.features import latest_features, with_features
from barcast.operators.incremental import IS_NEW
from barcast.operators.joins import join_lookup
from barcast.schemas import (
    BARS_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    UPDATES_SCHEMA,
    WINDOW_SIZE,
    YEAR_COLUMN,
    build_schema,
)
from barcast.sources import tables
from barcast.sources.scratch import materialize
from barcast.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    iter_possible_replay_flags,
    for_each_batch,
    read_feed,
)

# ``batch_no`` is the ID of the micro-batch that inserted or last updated the row.
STREAMED_FEATURES = build_schema(
    BARS_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    batch_no=LongType(),
    **{YEAR_COLUMN: IntegerType()},
)


def rolling_features(
    spark: SparkSession,
    feed: str,
    output: str,
    window: int = WINDOW_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``features`` in ``output`` to match a full rebuild over all bars so far.

    Each ``bar_id`` must appear only once in the feed; use ``refresh_features`` for corrections.
    """
    append_batch = _make_batch_appender(f"{output}/features", window)
    return for_each_batch(
        read_feed(spark, feed, BARS_SCHEMA, pace), append_batch, output, pace
    )


def monitor_errors(
    spark: SparkSession,
    feed: str,
    model_path: str,
    output: str,
    window: int = WINDOW_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``features`` and the model's ``errors`` per asset class and trading session.

    Only the sessions in which a batch inserted or updated a row are re-aggregated.
    """
    forest = load_model(spark, model_path)
    features_path = f"{output}/features"
    append_batch = _make_batch_appender(features_path, window)

    def update_errors(batch_df: DataFrame, batch_id: int) -> None:
        dates = materialize(
            append_batch(batch_df, batch_id)
            .select(YEAR_COLUMN, "trade_date")
            .distinct()
        )
        features = tables.read_table(
            batch_df.sparkSession, features_path, STREAMED_FEATURES
        )
        pruned_df = features.filter(tables.build_pruning_filter(dates, dates.columns))
        # At most one row per calendar day is broadcast.
        affected_df = pruned_df.join(broadcast(dates), "trade_date", "left_semi")
        errors = errors_by_session(
            with_prediction(prepare_examples(affected_df), forest)
        )
        tables.upsert_table(errors, f"{output}/errors", ["trade_date"], removed=dates)

    return for_each_batch(
        read_feed(spark, feed, BARS_SCHEMA, pace), update_errors, output, pace
    )


def latest_predictions(
    history: DataFrame,
    feed: str,
    model_path: str,
    output: str,
    window: int = WINDOW_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each instrument's current features and predicted volume in the ``latest`` table.

    ``history`` is read on the first run only. After that, state is kept in the ``recent`` table,
    which holds a bounded number of rows per instrument.
    """
    spark = history.sparkSession
    forest = load_model(spark, model_path)
    recent_path = f"{output}/recent"
    latest_path = f"{output}/latest"

    def predict(recent_df: DataFrame) -> DataFrame:
        return with_prediction(
            latest_features(recent_df, window).select(*SESSION_KEY, *FEATURE_COLUMNS),
            forest,
        )

    def update_predictions(batch_df: DataFrame, _: int) -> None:
        affected_keys = batch_df.select(*INSTRUMENT_KEY).distinct()
        state_df = updates.with_year(
            tables.read_table(batch_df.sparkSession, recent_path)
        )
        previous_df = join_lookup(
            state_df, affected_keys, INSTRUMENT_KEY, "left_semi"
        ).select(*state_df.columns)
        merged_df = updates.replace_sessions(
            previous_df, updates.get_effective_updates(batch_df, previous_df)
        )
        recent_df = materialize(incremental.get_lookback_rows(merged_df, window))
        tables.upsert_table(
            recent_df, recent_path, INSTRUMENT_KEY, removed=affected_keys
        )
        tables.upsert_table(
            predict(recent_df), latest_path, INSTRUMENT_KEY, removed=affected_keys
        )

    if not tables.table_exists(spark, latest_path):
        initial_state = incremental.get_lookback_rows(
            updates.to_stored_schema(history), window
        ).drop(YEAR_COLUMN)
        tables.write_table(
            predict(tables.write_table(initial_state, recent_path)), latest_path
        )
    return for_each_batch(
        read_feed(spark, feed, UPDATES_SCHEMA, pace), update_predictions, output, pace
    )


def _make_batch_appender(
    features_path: str, window: int
) -> Callable[[DataFrame, int], DataFrame]:
    """Build a handler that writes each batch's features exactly once and returns those rows."""
    replay_flags = iter_possible_replay_flags()

    def append_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        bars = updates.with_year(batch_df)
        batch_id_col = lit(batch_id).cast("bigint")
        is_possible_replay = next(replay_flags)
        if not tables.table_exists(batch_df.sparkSession, features_path):
            features = with_features(bars, window).withColumn("batch_no", batch_id_col)
            return tables.write_table(features, features_path)

        target_df = tables.read_table(
            batch_df.sparkSession, features_path, STREAMED_FEATURES
        )
        if (
            is_possible_replay
            and not (
                written_df := target_df.filter(col("batch_no") == batch_id)
            ).isEmpty()
        ):
            return written_df
        context_df = incremental.load_context_rows(target_df, bars, window)
        recomputed_df = materialize(
            incremental.recompute_affected_features(context_df, bars, window)
        )
        rows_to_replace = recomputed_df.filter(~col(IS_NEW))
        keys = [YEAR_COLUMN, *INSTRUMENT_KEY, "bar_id"]
        tables.upsert_table(
            recomputed_df.withColumn("batch_no", batch_id_col),
            features_path,
            keys,
            rows_to_replace,
        )
        return recomputed_df

    return append_batch
