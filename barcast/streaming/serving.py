"""Streaming jobs for the prediction service: request scoring, model reloads and traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from barcast.functions.times import hour_start
from barcast.models.catalog import Catalog
from barcast.models.registry import served_model_path
from barcast.models.scoring import with_prediction
from barcast.models.store import load_model
from barcast.operators import reloads
from barcast.operators.joins import join_lookup
from barcast.operators.requests import (
    format_responses,
    parse_requests,
    score_requests,
    get_valid_requests,
)
from barcast.operators.traffic import aggregate_hourly_traffic
from barcast.schemas import (
    DAY_COLUMN,
    FEATURE_COLUMNS,
    FOREST_NODES_SCHEMA,
    REQUESTS_SCHEMA,
    SAVED_MODELS_SCHEMA,
)
from barcast.sources import tables
from barcast.sources.scratch import materialize
from barcast.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_feed,
    build_stream_writer,
)


def answer_requests(
    spark: SparkSession,
    feed: str,
    model_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a response or an error for each prediction request to ``responses``, exactly once."""
    forest = load_model(spark, model_path)
    responses = format_responses(
        score_requests(read_feed(spark, feed, REQUESTS_SCHEMA, pace), forest)
    )
    return (
        build_stream_writer(responses, output, pace)
        .format("parquet")
        .start(f"{output}/responses")
    )


def answer_with_served_model(
    spark: SparkSession,
    feed: str,
    model_registry: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Like ``answer_requests``, but load the registry's served model at the start of each batch."""

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        model_path = served_model_path(spark, model_registry)
        responses = format_responses(
            score_requests(batch_df, load_model(spark, model_path))
        )
        tagged_responses = responses.withColumn("model_path", lit(model_path))
        tables.append_batch(tagged_responses, f"{output}/responses", batch_id)

    return for_each_batch(
        read_feed(spark, feed, REQUESTS_SCHEMA, pace), score_batch, output, pace
    )


def answer_with_reloads(
    spark: SparkSession,
    feed: str,
    saved_models: str,
    forest_nodes: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``responses``, scoring each request with the model active at its event time.

    Both catalog tables are re-read for every batch, so a reload can use a model saved while the
    stream runs. ``reloads`` records each reload's outcome. When a reload arrives late, stored
    responses from that time onward are rescored if their active model has changed.
    """
    reloads_path = f"{output}/reloads"
    responses_path = f"{output}/responses"

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        catalog = Catalog(
            tables.read_table(session, saved_models, SAVED_MODELS_SCHEMA),
            tables.read_table(session, forest_nodes, FOREST_NODES_SCHEMA),
        )
        validated_reloads = reloads.validate_reloads(batch_df, catalog).withColumn(
            "batch_no", lit(batch_id)
        )
        tables.upsert_table(validated_reloads, reloads_path, ["request_id"])
        reload_history = tables.read_table(
            session, reloads_path, validated_reloads.schema
        )

        pending_df = get_valid_requests(batch_df).withColumn(
            "answered_by", lit(None).cast("bigint")
        )
        if tables.table_exists(session, responses_path):
            successful_reloads = reload_history.filter(
                (col("batch_no") == batch_id) & isnotnull("model_id")
            )
            first_reload_time = successful_reloads.agg(
                F.min("received_at").cast("string")
            ).first()[0]
            existing_responses = (
                tables.read_for_update(session, responses_path)
                .filter(
                    col("received_at") >= lit(first_reload_time).cast("timestamp_ntz")
                )
                .withColumnRenamed("model_id", "answered_by")
                .drop("prediction")
            )
            pending_df = pending_df.unionByName(existing_responses).dropDuplicates(
                ["request_id"]
            )

        assigned_df = reloads.with_active_model(
            pending_df, reload_history, catalog.startup_id
        )
        changed_df = materialize(
            assigned_df.filter(~equal_null("model_id", "answered_by"))
        )
        scored_df = reloads.score_by_model(
            changed_df.drop("answered_by"), catalog.forests(changed_df)
        )
        tables.upsert_table(
            scored_df, responses_path, reloads.LOG_ORDER, removed=changed_df
        )

    return for_each_batch(
        read_feed(spark, feed, REQUESTS_SCHEMA, pace), score_batch, output, pace
    )


def monitor_requests(
    spark: SparkSession,
    feed: str,
    model_path: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain traffic, rejection and prediction metrics in the ``hourly`` table.

    Requests are deduplicated however late a duplicate arrives. Duplicates share a timestamp, so the
    ``requests`` table is partitioned by day and each batch reads only the affected hours.
    """
    forest = load_model(spark, model_path)
    requests_path = f"{output}/requests"

    def update_hourly_metrics(batch_df: DataFrame, _: int) -> None:
        time_cols = {
            "hour_start": hour_start(col("received_at")),
            DAY_COLUMN: coalesce(unix_date(col("received_at").cast("date")), lit(0)),
        }
        parsed_df = parse_requests(batch_df).withColumns(time_cols)
        deduplicated_df = parsed_df.select(
            "request_id", "route", *FEATURE_COLUMNS, *time_cols
        ).distinct()
        scored_df = materialize(
            with_prediction(deduplicated_df, forest).drop(*FEATURE_COLUMNS)
        )
        affected_hours = materialize(scored_df.select(*time_cols).distinct())
        pruning_filter = tables.build_pruning_filter(affected_hours, list(time_cols))

        def read_stored_requests() -> DataFrame:
            stored_df = tables.read_table_or_empty(
                batch_df.sparkSession, requests_path, scored_df.schema
            )
            return join_lookup(
                stored_df.filter(pruning_filter),
                affected_hours,
                list(time_cols),
                "left_semi",
            )

        tables.append_rows(
            scored_df.join(read_stored_requests(), "request_id", "left_anti"),
            requests_path,
        )
        tables.upsert_table(
            aggregate_hourly_traffic(read_stored_requests()),
            f"{output}/hourly",
            ["hour_start"],
            affected_hours,
        )

    return for_each_batch(
        read_feed(spark, feed, REQUESTS_SCHEMA, pace),
        update_hourly_metrics,
        output,
        pace,
    )
