"""Queries that replay a stored table through a streaming job and return the job's final table.

The input is delivered in several batches, and the job is stopped and resumed between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, pmod, substring_index, xxhash64

from barcast.models import registry
from barcast.plans.maintenance import import_bars
from barcast.plans.restore import restore_files
from barcast.queries import inputs
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    METADATA_COLUMNS,
    FEATURE_COLUMNS,
    SESSION_KEY,
)
from barcast.sources.dataset import load, table_path
from barcast.sources.paths import SharedPath
from barcast.sources.scratch import new_folder
from barcast.sources.tables import read_table, read_table_or_empty
from barcast.streaming import features, prices, retraining, serving
from barcast.streaming.feeds import TriggerConfig
from barcast.streaming.replay import DEFAULT_NUM_DELIVERIES, deliver, replay


def ingest_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw files in several micro-batches and return the prices table."""
    raw_dirs = inputs.restore_raw_folders(spark, data_dir)
    output_dir = new_folder(spark, "stream")
    max_dir_bytes = max(
        SharedPath(spark, raw_dir).size() for raw_dir in raw_dirs.values()
    )
    trigger = TriggerConfig(bytes_per_batch=max_dir_bytes // DEFAULT_NUM_DELIVERIES + 1)
    prices.ingest_files(spark, raw_dirs, output_dir, trigger).awaitTermination()
    return read_table_or_empty(spark, f"{output_dir}/prices", BAR_VALUES_SCHEMA).select(
        *BAR_VALUES_SCHEMA.names
    )


def upsert_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full update feed into the prices table and return the result."""
    feed_dir, output_dir = _create_stream_folders(spark)
    prices_path = f"{output_dir}/prices"
    import_bars(inputs.bars(spark, data_dir), prices_path)
    start_query = partial(prices.upsert_feed, spark, feed_dir, prices_path, output_dir)
    replay(inputs.load_updates(spark, data_dir), "update_id", feed_dir, start_query)
    return read_table(spark, prices_path).drop(*METADATA_COLUMNS)


def merge_files_and_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge interleaved file and update batches, then read the prices table as plain Parquet."""
    feed_dir, output_dir = _create_stream_folders(spark)
    lines_df = load(spark, data_dir, "price_lines")
    archive_dir = inputs.new_path(spark, "archive")
    delivery_bucket = pmod(xxhash64("file_name"), lit(DEFAULT_NUM_DELIVERIES))
    for delivery_no in deliver(
        inputs.load_updates(spark, data_dir), "update_id", feed_dir
    ):
        raw_dirs = restore_files(
            lines_df.filter(delivery_bucket == delivery_no), archive_dir
        )
        prices.merge_files_and_feed(
            spark, raw_dirs, feed_dir, output_dir
        ).awaitTermination()
    return spark.read.parquet(f"{output_dir}/prices").drop(*METADATA_COLUMNS)


def rolling_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars in load order and return the features table."""
    feed_dir, output_dir = _create_stream_folders(spark)
    start_query = partial(features.rolling_features, spark, feed_dir, output_dir)
    replay(inputs.bars(spark, data_dir), "bar_id", feed_dir, start_query)
    return read_table(spark, f"{output_dir}/features").select(
        "bar_id", *SESSION_KEY, *FEATURE_COLUMNS
    )


def monitor_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the startup model's error metrics per trading session."""
    feed_dir, output_dir = _create_stream_folders(spark)
    model_path = inputs.startup_model_path(spark, data_dir)
    start_query = partial(
        features.monitor_errors, spark, feed_dir, model_path, output_dir
    )
    replay(inputs.bars(spark, data_dir), "bar_id", feed_dir, start_query)
    return read_table(spark, f"{output_dir}/errors")


def latest_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all updates and return each instrument's latest features and predicted volume."""
    feed_dir, output_dir = _create_stream_folders(spark)
    history_df = inputs.bars(spark, data_dir)
    model_path = inputs.startup_model_path(spark, data_dir)
    start_query = partial(
        features.latest_predictions, history_df, feed_dir, model_path, output_dir
    )
    replay(inputs.load_updates(spark, data_dir), "update_id", feed_dir, start_query)
    return read_table(spark, f"{output_dir}/latest")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log through the scoring stream and return the responses."""
    feed_dir, output_dir = _create_stream_folders(spark)
    model_path = inputs.startup_model_path(spark, data_dir)
    start_query = partial(
        serving.answer_requests, spark, feed_dir, model_path, output_dir
    )
    replay(
        inputs.load_request_log(spark, data_dir), "request_id", feed_dir, start_query
    )
    return read_table(spark, f"{output_dir}/responses")


def model_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, applying reloads, and return each valid request's model and prediction."""
    feed_dir, output_dir = _create_stream_folders(spark)
    catalog_paths = table_path(data_dir, "saved_models"), table_path(
        data_dir, "forest_nodes"
    )
    start_query = partial(
        serving.answer_with_reloads, spark, feed_dir, *catalog_paths, output_dir
    )
    replay(
        inputs.load_request_log(spark, data_dir), "request_id", feed_dir, start_query
    )
    return read_table(spark, f"{output_dir}/responses").select(
        "request_id", "model_id", "prediction"
    )


def monitor_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full request log and return the service's hourly traffic metrics."""
    feed_dir, output_dir = _create_stream_folders(spark)
    model_path = inputs.startup_model_path(spark, data_dir)
    start_query = partial(
        serving.monitor_requests, spark, feed_dir, model_path, output_dir
    )
    replay(
        inputs.load_request_log(spark, data_dir), "request_id", feed_dir, start_query
    )
    return read_table(spark, f"{output_dir}/hourly")


def retrain_on_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream interleaved updates and requests, and return one row per retraining run.

    Each row compares the challenger with the served model, identifies the model served
    afterwards, and aggregates the predictions that the running scoring stream made with it.
    """
    bar_feed_dir, training_dir = _create_stream_folders(spark)
    request_feed_dir, scoring_dir = _create_stream_folders(spark)
    features_path = f"{training_dir}/features"
    registry_path = f"{training_dir}/registry"
    import_bars(inputs.features(spark, data_dir), features_path)
    registry.promote(spark, registry_path, inputs.startup_model_path(spark, data_dir))

    request_deliveries = deliver(
        inputs.load_request_log(spark, data_dir), "request_id", request_feed_dir
    )
    scoring_query = serving.answer_with_served_model(
        spark,
        request_feed_dir,
        registry_path,
        scoring_dir,
        TriggerConfig(interval="200 milliseconds"),
    )
    try:
        for _ in deliver(
            inputs.load_updates(spark, data_dir), "update_id", bar_feed_dir
        ):
            training_query = retraining.retrain_periodically(
                spark, bar_feed_dir, features_path, registry_path, training_dir
            )
            training_query.awaitTermination()
            next(request_deliveries)
            scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()

    response_stats_df = (
        read_table(spark, f"{scoring_dir}/responses")
        .groupBy("batch_no", col("model_path").alias("served_model"))
        .agg(
            count("prediction").alias("n_answered"),
            avg("prediction").alias("mean_prediction"),
        )
    )
    return (
        read_table(spark, f"{training_dir}/retrainings")
        .join(response_stats_df, ["batch_no", "served_model"], "left")
        .withColumn("served_model", substring_index("served_model", "/", -1))
        .fillna(0, ["n_answered"])
    )


def _create_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return new_folder(spark, "feed"), new_folder(spark, "stream")
