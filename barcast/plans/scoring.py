"""Batch scoring of requests and price history with saved models.

Models are loaded before anything is written, so a corrupt model leaves existing output unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcast.models.catalog import Catalog, load_startup_forest
from barcast.models.scoring import with_prediction
from barcast.models.store import load_model
from barcast.operators import reloads
from barcast.operators.requests import (
    format_responses,
    score_requests,
    get_valid_requests,
)
from barcast.schemas import FEATURE_COLUMNS, SESSION_KEY, get_sequence_column
from barcast.sources.json_lines import read_json_responses, write_json_responses
from barcast.sources.scratch import scratch_scope
from barcast.sources.tables import write_table


def score_table(requests: DataFrame, model_path: str, output: str) -> DataFrame:
    """Publish a response or an error for every logged prediction request."""
    forest = load_model(requests.sparkSession, model_path)
    return write_table(format_responses(score_requests(requests, forest)), output)


def export_json_responses(
    requests: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Export each valid request's inputs and prediction as JSON Lines and read the result back."""
    spark = requests.sparkSession
    scored = with_prediction(
        get_valid_requests(requests), load_model(spark, model_path)
    )
    write_json_responses(format_responses(scored, echo_inputs=True), output)
    return read_json_responses(spark, output)


def rescore(
    requests: DataFrame, old_model_path: str, new_model_path: str, output: str
) -> DataFrame:
    """Score every valid request with both models and publish the predictions side by side."""
    spark = requests.sparkSession
    scored = get_valid_requests(requests).drop("received_at")
    for output_col, path in {
        "old_prediction": old_model_path,
        "new_prediction": new_model_path,
    }.items():
        scored = with_prediction(scored, load_model(spark, path), output_col)
    return write_table(scored, output)


@scratch_scope()
def replay_service_log(
    requests: DataFrame, saved_models: DataFrame, forest_nodes: DataFrame, output: str
) -> DataFrame:
    """Score each valid request with the model active at the time, based on the reload requests.

    Publishes two tables under ``output``: ``reloads``, which includes the reason for each rejected
    reload, and ``responses``, which is returned.
    """
    valid_requests = get_valid_requests(requests)
    catalog = Catalog(saved_models, forest_nodes)
    reload_results = write_table(
        reloads.validate_reloads(requests, catalog), f"{output}/reloads"
    )
    requests_with_model = reloads.with_active_model(
        valid_requests, reload_results, catalog.startup_id
    )
    forests = {catalog.startup_id: load_startup_forest(forest_nodes)} | catalog.forests(
        reload_results
    )
    return write_table(
        reloads.score_by_model(requests_with_model, forests), f"{output}/responses"
    )


def predict_history(features: DataFrame, model_path: str, output: str) -> DataFrame:
    """Publish the predicted and actual volume for every bar."""
    forest = load_model(features.sparkSession, model_path)
    bars = features.select(
        get_sequence_column(features), *SESSION_KEY, "volume", *FEATURE_COLUMNS
    )
    return write_table(with_prediction(bars, forest), output)
