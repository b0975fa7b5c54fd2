"""Queries over the request log of the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from barcast.models.catalog import Catalog, load_latest_forest
from barcast.models.scoring import with_explanation, with_prediction
from barcast.models.store import load_metrics
from barcast.operators import reloads, requests, traffic
from barcast.plans import end_to_end, scoring
from barcast.queries import inputs
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.dataset import load


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the request log into a typed table of routes, inputs and errors."""
    return requests.parse_requests(inputs.load_request_log(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the startup model's prediction, or the error, for each prediction request."""
    forest = inputs.load_startup_model(spark, data_dir)
    return requests.score_requests(inputs.load_request_log(spark, data_dir), forest)


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response body for each valid prediction request."""
    scored_df = score_requests(spark, data_dir).filter(isnull("error"))
    return requests.format_responses(scored_df).select(
        "request_id", "prediction", "response"
    )


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full request log and return the published response table."""
    return scoring.score_table(
        inputs.load_request_log(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.new_path(spark, "responses"),
    )


def export_json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses and their inputs as JSON Lines, then read them back."""
    return scoring.export_json_responses(
        inputs.load_request_log(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.new_path(spark, "responses"),
    )


def rescore_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with both the oldest and the latest model."""
    latest_forest = load_latest_forest(load(spark, data_dir, "forest_nodes"))
    return scoring.rescore(
        inputs.load_request_log(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.deploy_model(spark, latest_forest, "newest"),
        inputs.new_path(spark, "rescored"),
    )


def score_with_model_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the model that was active when it was received."""
    log_df = inputs.load_request_log(spark, data_dir)
    catalog_tables = inputs.load_catalog_tables(spark, data_dir)
    return scoring.replay_service_log(
        log_df, *catalog_tables, inputs.new_path(spark, "service")
    )


def list_refused_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected reload requests with the reason for each rejection."""
    catalog = Catalog(*inputs.load_catalog_tables(spark, data_dir))
    return reloads.get_rejected_reloads(
        inputs.load_request_log(spark, data_dir), catalog
    )


def raw_files_to_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model on the raw files and return its responses to all requests."""
    output_dir = inputs.new_path(spark, "run")
    responses_df = end_to_end.raw_files_to_responses(
        inputs.restore_raw_folders(spark, data_dir),
        inputs.load_request_log(spark, data_dir),
        output_dir,
    )
    n_examples = load_metrics(spark, f"{output_dir}/model")["n_examples"]
    return responses_df.drop("response").withColumn(
        "n_examples", lit(n_examples).cast("bigint")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction's feature contributions and its range across trees."""
    valid_df = inputs.load_valid_requests(spark, data_dir)
    explained_df = with_explanation(
        valid_df, inputs.load_startup_model(spark, data_dir)
    )
    return explained_df.drop("received_at", *FEATURE_COLUMNS)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of request inputs relative to the training data."""
    valid_df = inputs.load_valid_requests(spark, data_dir)
    return traffic.compute_input_drift(valid_df, inputs.examples(spark, data_dir))


def frequent_request_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input pairs requested often enough to cache, with their predictions."""
    frequent_df = traffic.find_frequent_inputs(
        inputs.load_valid_requests(spark, data_dir)
    )
    return with_prediction(frequent_df, inputs.load_startup_model(spark, data_dir))
