"""Queries that validate saved models and evaluate them on the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.functions import errors
from barcast.models import catalog, store
from barcast.models.scoring import with_prediction
from barcast.operators import evaluation
from barcast.operators.features import latest_features
from barcast.plans import scoring
from barcast.queries import inputs
from barcast.schemas import FEATURE_COLUMNS, SESSION_KEY


def validate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's validation status, size and feature importances."""
    return catalog.validate_models(*inputs.load_catalog_tables(spark, data_dir))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the startup model from its path and score every example."""
    forest = store.load_model(spark, inputs.startup_model_path(spark, data_dir))
    scored = with_prediction(inputs.examples(spark, data_dir), forest)
    return scored.select("bar_id", "label", "prediction")


def predict_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return volume predictions for the full price history."""
    return scoring.predict_history(
        inputs.features(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.new_path(spark, "predictions"),
    )


def predict_latest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features and predicted volume for each instrument."""
    latest = latest_features(inputs.bars(spark, data_dir)).select(
        *SESSION_KEY, "bar_id", *FEATURE_COLUMNS
    )
    return with_prediction(latest, inputs.load_startup_model(spark, data_dir))


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the startup model's mean absolute error over all examples."""
    return _score_examples(spark, data_dir).agg(errors.mae().alias("mae"))


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the startup model's mean squared error over all examples."""
    return _score_examples(spark, data_dir).agg(errors.mse().alias("mse"))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every loadable model on the same examples."""
    forests = catalog.Catalog(*inputs.load_catalog_tables(spark, data_dir)).loadable
    return evaluation.compare_models(inputs.examples(spark, data_dir), forests)


def errors_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the startup model's error metrics per instrument and year."""
    return evaluation.errors_by_instrument(_score_examples(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the startup model's approximate error quantiles per asset class and year."""
    return evaluation.error_quantiles(_score_examples(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual volume by prediction decile."""
    return evaluation.calibration(_score_examples(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the startup model's error when each feature is permuted."""
    forest = inputs.load_startup_model(spark, data_dir)
    return evaluation.permutation_importance(inputs.examples(spark, data_dir), forest)


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_prediction(
        inputs.examples(spark, data_dir), inputs.load_startup_model(spark, data_dir)
    )
