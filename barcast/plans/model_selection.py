"""Model selection: hyperparameter tuning, backtesting, boosting, pruning and promotion."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, trunc

from barcast.functions.errors import mae, mse
from barcast.models import boosting, editing, registry, store
from barcast.models.fitting import (
    DEFAULT_SETTINGS,
    ForestSettings,
    NoExamplesError,
    fit_forest,
    fit_in_parallel,
    extract_forest,
)
from barcast.models.forest import Forest
from barcast.models.grid import mean_squared_errors
from barcast.models.scoring import with_prediction
from barcast.operators.examples import (
    assemble_features,
    cut_off_date,
    prepare_examples,
    with_fold,
)
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.local import create_local_dataframe
from barcast.sources.scratch import materialize, scratch_scope

PROMOTION_REPORT_SCHEMA = (
    "cut_off date, n_train bigint, n_test bigint, "
    "served_mse double, mean_mse double, new_mse double, promoted boolean"
)


@scratch_scope()
def tune_forest(
    features: DataFrame,
    model_path: str,
    overwrite: bool = False,
    depths: Sequence[int] = (3, 5),
    features_per_node: Sequence[int] = (1, 2),
    n_folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search, then refit the best model on all examples and save it.

    Only the deepest forest is fitted: trees grow level by level, so a shallow forest is a truncated
    deeper one with the same seed. Ties are broken by lower depth, then by fewer features.
    """
    spark = features.sparkSession
    store.require_free_path(spark, model_path, overwrite)
    examples_with_folds = with_fold(prepare_examples(features), n_folds)
    examples = materialize(
        examples_with_folds.select(*FEATURE_COLUMNS, "label", "fold_no")
    )
    n_examples = examples.count()

    def evaluate_trial(trial: tuple[int, int]) -> list[dict[str, Any]]:
        n_features, fold_no = trial
        in_fold = col("fold_no") == fold_no
        settings = ForestSettings(max_depth=max(depths), features_per_node=n_features)
        forest = extract_forest(spark, fit_forest(examples.filter(~in_fold), settings))
        cells = forest.grid.summarise(examples.filter(in_fold))
        points = forest.grid.points(cells["cell"])
        return [
            {
                "max_depth": depth,
                "features_per_node": n_features,
                "fold_no": fold_no,
                "n_examples": n_examples,
                "n_test": cells["n"].sum(),
                "mse": mean_squared_errors(
                    cells, forest.cut_at(depth).predict(points)[:, None]
                )[0],
            }
            for depth in depths
        ]

    trials = list(itertools.product(features_per_node, range(1, n_folds + 1)))
    results = list(
        itertools.chain.from_iterable(fit_in_parallel(spark, evaluate_trial, trials))
    )
    best_params = _select_best_hyperparameters(results)
    settings = replace(
        DEFAULT_SETTINGS, max_depth=best_params[0], features_per_node=best_params[1]
    )
    store.save_model(spark, fit_forest(examples, settings), model_path, overwrite)
    return create_local_dataframe(
        spark,
        [
            result | {"is_best": _get_hyperparameters(result) == best_params}
            for result in results
        ],
        "max_depth int, features_per_node int, fold_no int, n_examples bigint, n_test bigint, "
        "mse double, is_best boolean",
    )


@scratch_scope()
def walk_forward_backtest(
    features: DataFrame,
    n_quarters: int = 4,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each of the last ``n_quarters`` with a forest trained on all preceding data."""
    spark = features.sparkSession
    quarter = trunc("trade_date", "quarter").alias("quarter_start")
    examples = materialize(
        prepare_examples(features).select(quarter, *FEATURE_COLUMNS, "label")
    )
    train_window = Window.orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    test_quarters = (
        examples.groupBy("quarter_start")
        .agg(count("*").alias("n"), F.sum("label").alias("total"))
        .withColumns(
            {
                "n_train": F.sum("n").over(train_window),
                "total": F.sum("total").over(train_window),
            }
        )
        .filter(col("n_train") > 0)
        .orderBy(desc("quarter_start"))
        .take(n_quarters)
    )

    def evaluate_quarter(test_quarter: Row) -> dict[str, Any]:
        quarter_start = col("quarter_start")
        model = fit_forest(
            examples.filter(quarter_start < test_quarter.quarter_start), settings
        )
        scored = model.transform(
            assemble_features(
                examples.filter(quarter_start == test_quarter.quarter_start)
            )
        )
        metrics = scored.agg(
            count("*").alias("n_test"),
            mae(lit(test_quarter.total / test_quarter.n_train)).alias("mean_mae"),
            mae("vol_moving_avg").alias("moving_avg_mae"),
            mae().alias("mae"),
            mse().alias("mse"),
        )
        return test_quarter.asDict() | metrics.first().asDict()

    return create_local_dataframe(
        spark,
        fit_in_parallel(spark, evaluate_quarter, test_quarters[::-1]),
        "quarter_start date, n_train bigint, n_test bigint, mean_mae double, "
        "moving_avg_mae double, mae double, mse double",
    )


@scratch_scope()
def boost_volume_model(
    features: DataFrame,
    model_path: str,
    overwrite: bool = False,
    n_trees: int = 20,
    max_depth: int = 5,
) -> DataFrame:
    """Fit boosted trees and save the model at the round with the lowest validation MSE.

    Trains on the earliest 80% of the examples and validates on the rest. Returns the training and
    validation MSE for the initial prediction (``round_no`` 0) and after each tree.
    """
    spark = features.sparkSession
    store.require_free_path(spark, model_path, overwrite)
    examples, _ = _split_by_date(features)
    grid = boosting.quantile_grid(examples.filter(col("is_earlier")))
    cells = grid.summarise(examples, by=["is_earlier"])
    train = cells[cells["is_earlier"]]
    validation = cells[~cells["is_earlier"]]

    model = boosting.fit_boosted_trees(spark, grid, train, n_trees, max_depth)
    train_mse, valid_mse = (
        mean_squared_errors(split, model.staged_predictions(grid.points(split["cell"])))
        for split in (train, validation)
    )
    best_round = None if validation.empty else valid_mse.index(min(valid_mse))
    best_model = model.as_forest(n_trees if best_round is None else best_round)
    store.save_model(spark, best_model, model_path, overwrite)
    round_metrics = [
        {
            "round_no": round_no,
            "n_train": train["n"].sum(),
            "n_valid": validation["n"].sum(),
            "train_mse": train_mse[round_no],
            "valid_mse": valid_mse[round_no],
            "is_best": round_no == best_round,
        }
        for round_no in range(n_trees + 1)
    ]
    return create_local_dataframe(
        spark,
        round_metrics,
        "round_no int, n_train bigint, n_valid bigint, train_mse double, valid_mse double, "
        "is_best boolean",
    )


def refresh_leaf_values(
    features: DataFrame, model_path: str, new_path: str, overwrite: bool = False
) -> DataFrame:
    """Save a copy of a model with leaf values refitted on the examples; return one row per leaf."""
    spark = features.sparkSession
    store.require_free_path(spark, new_path, overwrite)
    forest = store.load_model(spark, model_path)
    refreshed, leaves = editing.refresh_leaves(forest, prepare_examples(features))
    store.save_model(spark, refreshed, new_path, overwrite)
    return create_local_dataframe(
        spark,
        leaves.to_dict("records"),
        "tree_no int, node_no int, n_examples bigint, old_value double, new_value double",
    )


def select_forest_trees(
    features: DataFrame, model_path: str, new_path: str, overwrite: bool = False
) -> DataFrame:
    """Rank a model's trees greedily and save the best subset as a new model."""
    spark = features.sparkSession
    store.require_free_path(spark, new_path, overwrite)
    forest = store.load_model(spark, model_path)
    steps = editing.rank_trees(forest, prepare_examples(features))
    if steps:
        store.save_model(
            spark, editing.keep_best_trees(forest, steps), new_path, overwrite
        )
    return create_local_dataframe(spark, steps, "step_no int, tree_no int, mse double")


@scratch_scope()
def retrain_and_promote(
    features: DataFrame,
    model_registry: str,
    model_path: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a challenger and promote it if its test MSE is lower than the served model's.

    Trains on the earliest 80% of the examples and tests on the rest. The challenger is always saved
    to ``model_path``, which must be a new path, along with the returned comparison metrics.
    """
    spark = features.sparkSession
    store.require_free_path(spark, model_path, overwrite=False)
    champion = store.load_model(
        spark, registry.served_model_path(spark, model_registry)
    )
    examples, cut_off = _split_by_date(features)
    train = examples.filter(col("is_earlier"))
    test = examples.filter(~col("is_earlier"))
    n_train, mean_label = train.agg(count("*"), avg("label")).first()

    def evaluate_challenger(challenger: Forest) -> dict[str, Any]:
        scored = with_prediction(
            with_prediction(test, champion, "served"), challenger, "new"
        )
        metrics = scored.agg(
            count("*").alias("n_test"),
            mse("served").alias("served_mse"),
            mse(lit(mean_label)).alias("mean_mse"),
            mse("new").alias("new_mse"),
            coalesce(mse("new") < mse("served"), lit(False)).alias("promoted"),
        )
        return {
            "cut_off": cut_off.isoformat(),
            "n_train": n_train,
        } | metrics.first().asDict()

    store.save_model(
        spark, fit_forest(train, settings), model_path, measure=evaluate_challenger
    )
    return promote_if_better(spark, model_registry, model_path)


def promote_if_better(
    spark: SparkSession, model_registry: str, model_path: str
) -> DataFrame:
    """Promote a challenger if its saved metrics show that it outperformed the served model.

    Can also be used to complete an interrupted ``retrain_and_promote`` run.
    """
    metrics = store.load_metrics(spark, model_path)
    if metrics["promoted"]:
        registry.promote(spark, model_registry, model_path)
    metrics["cut_off"] = date.fromisoformat(metrics["cut_off"])
    return create_local_dataframe(spark, [metrics], PROMOTION_REPORT_SCHEMA)


def _split_by_date(features: DataFrame) -> tuple[DataFrame, date]:
    examples = materialize(
        prepare_examples(features).select("trade_date", *FEATURE_COLUMNS, "label")
    )
    cut_off = cut_off_date(examples)
    if cut_off is None:
        raise NoExamplesError("no row has a date, a volume and both features")
    return examples.withColumn("is_earlier", col("trade_date") <= cut_off), cut_off


def _get_hyperparameters(result: dict[str, Any]) -> tuple[int, int]:
    return result["max_depth"], result["features_per_node"]


def _select_best_hyperparameters(results: list[dict[str, Any]]) -> tuple[int, int]:
    def mean_cv_mse(params: tuple[int, int]) -> float:
        return fmean(
            r["mse"]
            for r in results
            if _get_hyperparameters(r) == params and r["n_test"]
        )

    return min(
        sorted({_get_hyperparameters(result) for result in results}), key=mean_cv_mse
    )
