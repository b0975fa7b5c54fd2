"""Fitting random forests with MLlib."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barcast.models.forest import Forest
from barcast.models.store import read_mllib_nodes
from barcast.operators.examples import SEED, assemble_features
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import get_max_fit_rows
from barcast.sources.scratch import materialize_in_parts, new_folder, scratch_scope

PARALLEL_FITS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest using bootstrap sampling and variance impurity."""

    n_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    features_per_node: int = 1
    seed: int = SEED


DEFAULT_SETTINGS = ForestSettings()


@scratch_scope()
def fit_forest(
    examples: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> RandomForestRegressionModel:
    """Fit one forest on all ``examples``. Materialize them first, as MLlib makes several passes."""
    training_df = _split_large_partitions(examples.select(*FEATURE_COLUMNS, "label"))
    regressor = RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(settings.features_per_node),
        seed=settings.seed,
    )
    return regressor.fit(assemble_features(training_df).select("features", "label"))


def extract_forest(spark: SparkSession, model: MLWritable) -> Forest:
    """Extract a fitted ensemble's trees via a saved copy, as PySpark does not expose the nodes."""
    with scratch_scope():
        path = f"{new_folder(spark, 'trees')}/model"
        model.save(path)
        return Forest(read_mllib_nodes(spark, path))


def fit_in_parallel(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent fits concurrently, as a single fit leaves executors idle between passes."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _split_large_partitions(examples: DataFrame) -> DataFrame:
    """Split partitions that exceed the row limit for a training task, keeping all rows.

    MLlib caches each partition as one block (about 200 bytes per example for 20 trees) and reads
    it at every tree level, so one split of a well-compressed Parquet file can expand to gigabytes.
    """
    partition_sizes = examples.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not total_rows:
        raise NoExamplesError(
            "no training example has a date, a volume and both features"
        )
    row_limit = get_max_fit_rows(examples.sparkSession)
    if max_partition_rows <= row_limit:
        return examples
    n_parts = math.ceil(max_partition_rows / row_limit)
    return materialize_in_parts(examples, math.ceil(max_partition_rows / n_parts))
