"""Queries that prepare training examples and fit, tune and save models."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barcast.functions.times import start_of_day
from barcast.models import registry
from barcast.operators import baselines, examples, profiles
from barcast.plans import etl, model_selection, training
from barcast.queries import inputs
from barcast.schemas import FEATURE_COLUMNS, SESSION_KEY


def select_training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used for training from the features table."""
    return examples.select_training_columns(
        inputs.features(spark, data_dir), keep=["bar_id"]
    )


def date_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bar's trade date to a start-of-day timestamp."""
    trade_time = start_of_day(col("trade_date")).alias("trade_time")
    return inputs.bars(spark, data_dir).select("bar_id", "trade_date", trade_time)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training columns and drop rows with missing values."""
    return examples.drop_incomplete(select_training_columns(spark, data_dir))


def label_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with volume as the label."""
    return examples.label_target(drop_incomplete(spark, data_dir)).drop("trade_date")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid request's feature vector in the order the model expects."""
    assembled_df = examples.assemble_features(
        inputs.load_valid_requests(spark, data_dir)
    )
    return assembled_df.select(
        "request_id", vector_to_array(col("features")).alias("features")
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled feature vectors for all usable bars."""
    return examples.training_set(inputs.features(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to the training or test split."""
    return examples.with_train_test_split(inputs.examples(spark, data_dir)).select(
        "bar_id", *SESSION_KEY, "side"
    )


def approx_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 31 split thresholds per feature that divide the examples into 32 bins."""
    return profiles.compute_split_candidates(inputs.examples(spark, data_dir))


def train_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the stored features table and return its holdout error metrics."""
    features_path = inputs.new_path(spark, "features")
    etl.build_features(inputs.bars(spark, data_dir), features_path)
    return training.train_volume_model(
        spark, features_path, inputs.new_path(spark, "model")
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on all examples and return its saved tree nodes."""
    return _fit_final_model(spark, data_dir).drop("impurity", "gain", "n_samples")


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest, then return the size of each tree in the saved model."""
    feature_no = col("feature_no")
    return (
        _fit_final_model(spark, data_dir)
        .groupBy("tree_no")
        .agg(
            count("*").alias("n_nodes"),
            *(
                count_if(feature_no == i).alias(f"n_{name}_splits")
                for i, name in enumerate(FEATURE_COLUMNS)
            ),
            F.max("n_samples").alias("n_samples"),
        )
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's split and its prediction from a saved and reloaded forest."""
    features_df = inputs.features(spark, data_dir)
    return training.predict_holdout(features_df, inputs.new_path(spark, "model"))


def train_per_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train separate forests for stocks and ETFs and return their holdout error metrics."""
    features_df = inputs.features(spark, data_dir)
    models_dir = inputs.new_path(spark, "models")
    return training.train_per_asset_class(features_df, models_dir).drop("n_train")


def forecast_next_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next bar's volume on dates held out from training."""
    bars_df = inputs.bars(spark, data_dir)
    return training.train_forecast_model(bars_df, inputs.new_path(spark, "model"))


def fit_instrument_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear volume model for each instrument."""
    return baselines.fit_instrument_baselines(inputs.examples(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors for each tree depth and feature subset size."""
    features_df = inputs.features(spark, data_dir)
    return model_selection.tune_forest(features_df, inputs.new_path(spark, "model"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining over the last four quarters and return the error metrics."""
    return model_selection.walk_forward_backtest(inputs.features(spark, data_dir))


def boost_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees and return the training and validation errors per iteration."""
    features_df = inputs.features(spark, data_dir)
    return model_selection.boost_volume_model(
        features_df, inputs.new_path(spark, "model")
    )


def refresh_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each leaf value of the startup model from the examples."""
    return model_selection.refresh_leaf_values(
        inputs.features(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.new_path(spark, "model"),
    )


def select_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the startup model's trees in the order that reduces the error most."""
    return model_selection.select_forest_trees(
        inputs.features(spark, data_dir),
        inputs.startup_model_path(spark, data_dir),
        inputs.new_path(spark, "model"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a newly trained forest with the startup model and report whether it was promoted."""
    registry_path = inputs.new_path(spark, "registry")
    registry.promote(spark, registry_path, inputs.startup_model_path(spark, data_dir))
    features_df = inputs.features(spark, data_dir)
    return model_selection.retrain_and_promote(
        features_df, registry_path, inputs.new_path(spark, "model")
    )


def _fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = inputs.features(spark, data_dir)
    return training.fit_final_model(features_df, inputs.new_path(spark, "model"))
