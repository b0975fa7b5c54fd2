"""Discretization of the feature space into a grid defined by split thresholds.

Trees only compare features with thresholds, so all points in a cell reach the same leaves. With the
default 32 bins per feature there are at most 1,024 cells. This reduces scoring to a table lookup,
and lets any number of examples be aggregated into a few sufficient statistics per cell.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, var_pop

from barcast.operators.rows import with_bin
from barcast.schemas import FEATURE_COLUMNS

_BINS = ["_volume_bin", "_price_bin"]


class Grid:
    """Per-feature bins, where bin ``i`` covers the interval ``(limits[i - 1], limits[i]]``."""

    def __init__(self, thresholds: Sequence[Iterable[float]]):
        self.limits = [
            np.unique(
                [
                    *(value for value in values if math.isfinite(value)),
                    sys.float_info.max,
                ]
            )
            for values in thresholds
        ]
        self.shape = tuple(len(bin_edges) for bin_edges in self.limits)
        self.size = math.prod(self.shape)

    def points(self, cell_ids: np.ndarray) -> np.ndarray:
        """Return a representative point for each cell, as a row of feature values."""
        bins = np.unravel_index(np.asarray(cell_ids, dtype=np.int64), self.shape)
        return np.column_stack(
            [bin_edges[idx] for bin_edges, idx in zip(self.limits, bins)]
        )

    def with_cell(self, df: DataFrame, output_col: str = "cell") -> DataFrame:
        """Add a cell ID column, which is null unless both features are finite."""
        for feature, bin_edges, bin_col in zip(FEATURE_COLUMNS, self.limits, _BINS):
            df = with_bin(df, col(feature), bin_edges, bin_col)
        cell_id = col(_BINS[0]).cast("long") * self.shape[1] + col(_BINS[1])
        return df.withColumn(output_col, cell_id).drop(*_BINS)

    def cells(self, examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the count ``n`` and label ``mean`` and ``variance`` of each non-empty cell."""
        return (
            self.with_cell(examples)
            .groupBy(*by, "cell")
            .agg(
                count("*").alias("n"),
                avg("label").alias("mean"),
                var_pop("label").alias("variance"),
            )
        )

    def summarise(self, examples: DataFrame, by: Sequence[str] = ()) -> pd.DataFrame:
        """Collect ``cells`` to the driver. Intended for training grids, which have few bins."""
        cell_stats = self.cells(examples, by).toArrow().to_pandas()
        return cell_stats.sort_values([*by, "cell"], ignore_index=True)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pd.DataFrame], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting length-``size`` vectors."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(map(batch_fn, batches), np.zeros(size))
        yield pd.DataFrame(
            {"place": np.flatnonzero(total), "amount": total[total != 0]}
        )

    partial_sums = df.mapInPandas(sum_partition, "place long, amount double")
    indices, sums = partial_sums.groupBy("place").sum("amount").toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size)


def mean_squared_errors(
    cell_stats: pd.DataFrame, predictions: np.ndarray
) -> list[float | None]:
    """Return the MSE of each column of per-cell predictions; each is None if there is no data."""
    if cell_stats.empty:
        return [None] * predictions.shape[1]
    n, mean, variance = (
        cell_stats[[name]].to_numpy() for name in ("n", "mean", "variance")
    )
    return ((n * (variance + (predictions - mean) ** 2)).sum(axis=0) / n.sum()).tolist()
