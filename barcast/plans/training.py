"""Jobs that train volume models on the features table and save them."""

from __future__ import annotations

from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from barcast.functions.errors import mae, mse
from barcast.models import store
from barcast.models.fitting import (
    DEFAULT_SETTINGS,
    ForestSettings,
    fit_forest,
    fit_in_parallel,
)
from barcast.models.forest import Forest
from barcast.models.scoring import with_prediction
from barcast.operators.examples import (
    cut_off_date,
    prepare_examples,
    next_bar_examples,
    with_train_test_split,
)
from barcast.schemas import (
    FEATURE_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    NODES_SCHEMA,
    WINDOW_SIZE,
    require_columns,
    get_sequence_column,
)
from barcast.sources.local import create_local_dataframe
from barcast.sources.scratch import materialize, scratch_scope
from barcast.sources.tables import read_table

MIN_CLASS_EXAMPLES = 100

_REPORT_SCHEMA = "n_examples bigint, n_train bigint, n_test bigint, mae double, mse double, baseline_mae double"


def train_volume_model(
    spark: SparkSession,
    features_table: str,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a forest on a random 80/20 train/test split and save it with its test metrics.

    Returns the metrics as one row; ``baseline_mae`` is the MAE of always predicting the mean label.
    """
    store.require_free_path(spark, model_path, overwrite)
    examples = _split_examples(read_table(spark, features_table), settings)
    metrics = _train_and_evaluate(examples, model_path, overwrite, settings)
    return create_local_dataframe(spark, [metrics], _REPORT_SCHEMA)


@scratch_scope()
def train_per_asset_class(
    features: DataFrame,
    models_folder: str,
    overwrite: bool = False,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a model, as in ``train_volume_model``, for each asset class with enough examples.

    Each model is saved in ``models_folder`` under the name of its asset class.
    """
    spark = features.sparkSession
    examples = materialize(_split_examples(features, settings, "security_name"))
    class_counts = (
        examples.groupBy("security_name")
        .count()
        .filter(col("count") >= MIN_CLASS_EXAMPLES)
    )

    def train(asset_class: str) -> dict[str, Any]:
        class_examples = examples.filter(col("security_name") == asset_class)
        path = f"{models_folder}/{quote(asset_class, safe='')}"
        return {"security_name": asset_class} | _train_and_evaluate(
            class_examples, path, overwrite, settings
        )

    class_metrics = fit_in_parallel(
        spark, train, sorted(row.security_name for row in class_counts.collect())
    )
    return create_local_dataframe(
        spark, class_metrics, f"security_name string, {_REPORT_SCHEMA}"
    )


def predict_holdout(
    features: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a forest, then score every example with the saved model.

    The ``side`` column indicates whether an example is in the train or test split.
    """
    spark = features.sparkSession
    store.require_free_path(spark, model_path, overwrite)
    examples = materialize(
        _split_examples(features, settings, get_sequence_column(features))
    )
    model = fit_forest(examples.filter(col("side") == "train"), settings)
    return with_prediction(
        examples, store.save_model(spark, model, model_path, overwrite)
    )


@scratch_scope()
def fit_final_model(
    features: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a forest on all examples, save it and return the saved model's nodes."""
    spark = features.sparkSession
    store.require_free_path(spark, model_path, overwrite)
    model = fit_forest(
        materialize(prepare_examples(features).select(*FEATURE_COLUMNS, "label")),
        settings,
    )
    saved_model = store.save_model(spark, model, model_path, overwrite)
    return create_local_dataframe(
        spark, saved_model.nodes.to_dict("records"), NODES_SCHEMA
    )


def train_forecast_model(
    prices: DataFrame,
    model_path: str,
    overwrite: bool = False,
    settings: ForestSettings = DEFAULT_SETTINGS,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Train a next-bar volume forecasting model on the earliest 80% of the history and save it.

    Returns the later, held-out examples with their predictions.
    """
    spark = prices.sparkSession
    store.require_free_path(spark, model_path, overwrite)
    examples = materialize(next_bar_examples(prices, window))
    is_train = col("target_date") <= lit(cut_off_date(examples, "target_date"))
    model = fit_forest(examples.filter(is_train), settings)
    saved_model = store.save_model(spark, model, model_path, overwrite)
    return with_prediction(examples.filter(~is_train), saved_model)


def _split_examples(
    features: DataFrame, settings: ForestSettings, *extra_columns: str
) -> DataFrame:
    require_columns(features, FEATURE_VALUES_SCHEMA, "the features table")
    examples = with_train_test_split(prepare_examples(features), seed=settings.seed)
    return examples.select(*extra_columns, *FEATURE_COLUMNS, "label", "side")


def _train_and_evaluate(
    examples: DataFrame, model_path: str, overwrite: bool, settings: ForestSettings
) -> dict[str, Any]:
    spark = examples.sparkSession
    is_test = col("side") == "test"

    def compute_metrics(forest: Forest) -> dict[str, Any]:
        test_prediction = when(is_test, col("prediction"))
        scored = with_prediction(examples, forest)
        metrics = scored.withColumn(
            "mean_label", examples.agg(avg("label")).scalar()
        ).agg(
            count("*").alias("n_examples"),
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            mae(test_prediction).alias("mae"),
            mse(test_prediction).alias("mse"),
            mae("mean_label").alias("baseline_mae"),
        )
        return metrics.first().asDict()

    model = fit_forest(examples.filter(~is_test), settings)
    store.save_model(spark, model, model_path, overwrite, compute_metrics)
    return store.load_metrics(spark, model_path)
