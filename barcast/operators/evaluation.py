"""Model evaluation: error metrics and breakdowns, calibration and feature importance."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile_approx, year

from barcast.functions.errors import absolute_error, mae, mse
from barcast.models.forest import Forest
from barcast.models.grid import sum_over_batches
from barcast.models.scoring import with_prediction
from barcast.operators.rows import aggregate_to_rows
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY
from barcast.sources.local import create_local_dataframe
from barcast.sources.scratch import materialize

ERROR_PERCENTILES = (50, 90, 99)
# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_COMPARISON_SCHEMA = (
    "model_id bigint, n_examples bigint, mae double, mse double, "
    "moving_avg_mae double, moving_avg_mse double"
)
_IMPORTANCE_SCHEMA = (
    "feature_name string, n_examples bigint, mae double, shuffled_mae double"
)


def compare_models(examples: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Compare each model's MAE and MSE with the moving average baseline in a single pass."""
    if not forests:
        return create_local_dataframe(examples.sparkSession, [], _COMPARISON_SCHEMA)
    metrics_by_model = {}
    for index, (model_id, forest) in enumerate(forests.items()):
        examples = with_prediction(examples, forest, f"prediction_{index}")
        metrics_by_model[model_id] = {
            "n_examples": count("*"),
            "mae": mae(f"prediction_{index}"),
            "mse": mse(f"prediction_{index}"),
            "moving_avg_mae": mae("vol_moving_avg"),
            "moving_avg_mse": mse("vol_moving_avg"),
        }
    comparison = aggregate_to_rows(examples, "model_id", metrics_by_model)
    return comparison.withColumn("model_id", col("model_id").cast("bigint"))


def errors_by_instrument(scored: DataFrame) -> DataFrame:
    """Compute mean volume, mean prediction and error metrics per instrument and calendar year."""
    return scored.groupBy(*INSTRUMENT_KEY, year("trade_date").alias("trade_year")).agg(
        count("*").alias("n_examples"),
        avg("label").alias("mean_volume"),
        avg("prediction").alias("mean_prediction"),
        mae().alias("mae"),
        mse().alias("mse"),
        mae("vol_moving_avg").alias("moving_avg_mae"),
    )


def errors_by_session(scored: DataFrame) -> DataFrame:
    """Compute error metrics per asset class and session."""
    return scored.groupBy("security_name", "trade_date").agg(
        count("*").alias("n_examples"), mae().alias("mae"), mse().alias("mse")
    )


def error_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate error percentiles and the exact maximum per asset class and year."""
    probabilities = [percent / 100 for percent in ERROR_PERCENTILES]
    error_stats = scored.groupBy(
        "security_name", year("trade_date").alias("trade_year")
    ).agg(
        count("*").alias("n_examples"),
        percentile_approx(absolute_error(), probabilities, PERCENTILE_ACCURACY).alias(
            "errors"
        ),
        F.max(absolute_error()).alias("max_error"),
    )
    percentiles = (
        col("errors")[index].alias(f"p{percent}_error")
        for index, percent in enumerate(ERROR_PERCENTILES)
    )
    return error_stats.select(
        "security_name", "trade_year", "n_examples", *percentiles, "max_error"
    )


def calibration(scored: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compare predicted and actual volume by prediction quantile band; ties share a band.

    A forest has one prediction per grid cell, so the number of rows in the unpartitioned windows
    is bounded by the model size rather than the data size.
    """
    n = col("n")
    per_prediction = scored.groupBy("prediction").agg(
        count("*").alias("n"), F.sum("label").alias("sum")
    )
    ranked = per_prediction.withColumns(
        {
            "below": F.sum(n).over(Window.orderBy("prediction")) - n,
            "total": F.sum(n).over(Window.partitionBy()),
        }
    )
    return ranked.groupBy(
        expr(f"1 + {n_bands} * below div total").cast("int").alias("band")
    ).agg(
        F.sum(n).alias("n_examples"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        (F.sum(n * col("prediction")) / F.sum(n)).alias("mean_prediction"),
        (F.sum("sum") / F.sum(n)).alias("mean_volume"),
    )


def permutation_importance(examples: DataFrame, forest: Forest) -> DataFrame:
    """Compute the model's baseline MAE and its expected MAE when each feature is permuted.

    A forest's prediction depends only on the bin of each value. So instead of permuting the data,
    each label is compared with the predictions for all bins of the feature, weighted by bin count.
    With sorted predictions and prefix sums this takes one binary search per label and gives the
    exact expectation, without sampling noise.
    """
    shape = forest.grid.shape
    binned = materialize(forest.grid.with_cell(examples).select("cell", "label"))

    def count_by_bin(batch: pd.DataFrame) -> np.ndarray:
        bins = np.unravel_index(batch["cell"], shape)
        return np.concatenate(
            [np.bincount(bin_ids, minlength=size) for bin_ids, size in zip(bins, shape)]
        )

    bin_counts = np.split(
        sum_over_batches(binned.select("cell"), count_by_bin, sum(shape)), shape[:1]
    )

    def sum_errors(batch: pd.DataFrame) -> np.ndarray:
        bins = np.unravel_index(batch["cell"], shape)
        labels = batch["label"].to_numpy()
        totals = np.zeros((len(FEATURE_COLUMNS), 2))
        for index, weights in enumerate(bin_counts):
            for other_bin, row_indices in batch.groupby(
                bins[1 - index]
            ).indices.items():
                predictions = forest.section(index, other_bin)
                group_labels = labels[row_indices]
                baseline_error = np.abs(
                    predictions[bins[index][row_indices]] - group_labels
                ).sum()
                totals[index] += (
                    baseline_error,
                    _expected_distances(group_labels, predictions, weights).sum(),
                )
        return totals.ravel()

    n_examples = int(bin_counts[0].sum())
    totals = sum_over_batches(binned, sum_errors, 2 * len(FEATURE_COLUMNS)).reshape(
        -1, 2
    )
    report = [
        {"feature_name": name, "n_examples": n_examples}
        | (
            dict(zip(("mae", "shuffled_mae"), error_sums / n_examples))
            if n_examples
            else {}
        )
        for name, error_sums in zip(FEATURE_COLUMNS, totals)
    ]
    return create_local_dataframe(examples.sparkSession, report, _IMPORTANCE_SCHEMA)


def _expected_distances(
    labels: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each label's weighted mean absolute distance from ``values``."""
    order = np.argsort(values)
    values = values[order]
    probabilities = weights[order] / weights.sum()
    cdf = np.r_[0, np.cumsum(probabilities)]
    prefix_sums = np.r_[0, np.cumsum(probabilities * values)]
    positions = np.searchsorted(values, labels)
    return (
        labels * (2 * cdf[positions] - 1) + prefix_sums[-1] - 2 * prefix_sums[positions]
    )
