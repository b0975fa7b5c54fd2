"""Gradient-boosted trees, fitted to one weighted row per grid cell.

With squared error loss, a tree depends only on the count and mean residual of each bin. The
examples are therefore pre-aggregated by cell and MLlib trains on the aggregates, which avoids a
full scan of the examples for every level of every tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from barcast.models.fitting import extract_forest
from barcast.models.forest import Forest
from barcast.models.grid import Grid
from barcast.operators.examples import SEED, assemble_features
from barcast.operators.profiles import compute_split_candidates
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.local import create_local_dataframe


@dataclass(frozen=True)
class BoostedTrees:
    """An additive ensemble: an initial prediction plus a weighted sum of tree predictions."""

    start: float
    trees: Forest
    weights: np.ndarray

    def staged_predictions(self, points: np.ndarray) -> np.ndarray:
        """Return each point's initial prediction and its prediction after each boosting stage."""
        contributions = self.trees.tree_predictions(points) * self.weights
        return np.cumsum(np.insert(contributions, 0, self.start, axis=1), axis=1)

    def as_forest(self, n_trees: int) -> Forest:
        """Return the first ``n_trees`` trees, rescaled so their mean is the boosted prediction.

        This lets the scoring jobs serve the model like any other forest.
        """
        if n_trees == 0:
            return Forest(
                self.trees.cut_at(0).nodes.head(1).assign(node_value=self.start)
            )
        nodes = self.trees.nodes[self.trees.nodes["tree_no"] < n_trees]
        scale = n_trees * self.weights[nodes["tree_no"]]
        return Forest(nodes.assign(node_value=self.start + scale * nodes["node_value"]))


def quantile_grid(examples: DataFrame, n_bins: int = 32) -> Grid:
    """Build a grid with approximately equal-frequency bins for each feature."""
    splits = compute_split_candidates(examples, n_bins).collect()
    return Grid(
        [
            [row.cut_value for row in splits if row.feature_name == name]
            for name in FEATURE_COLUMNS
        ]
    )


def fit_boosted_trees(
    spark: SparkSession,
    grid: Grid,
    cell_stats: pd.DataFrame,
    n_trees: int,
    max_depth: int,
) -> BoostedTrees:
    """Fit boosted trees on the grid's per-cell label statistics, starting from the mean label."""
    mean_label = float(np.average(cell_stats["mean"], weights=cell_stats["n"]))
    bins = dict(
        zip(
            FEATURE_COLUMNS, np.unravel_index(cell_stats["cell"].to_numpy(), grid.shape)
        )
    )
    rows = cell_stats.assign(**bins, label=cell_stats["mean"] - mean_label).to_dict(
        "records"
    )
    schema = ", ".join(
        [*(f"{name} int" for name in FEATURE_COLUMNS), "label double", "n bigint"]
    )
    regressor = GBTRegressor(
        weightCol="n",
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=max(2, *grid.shape),
        seed=SEED,
    )
    model = regressor.fit(
        assemble_features(create_local_dataframe(spark, rows, schema).coalesce(1))
    )

    # The trees split between bin indices. Convert each threshold back to a feature value using
    # the upper edge of the lower bin.
    nodes = extract_forest(spark, model).nodes
    for feature_no, bin_edges in enumerate(grid.limits):
        mask = nodes["feature_no"] == feature_no
        nodes.loc[mask, "threshold"] = bin_edges[
            nodes.loc[mask, "threshold"].astype(int)
        ]
    return BoostedTrees(mean_label, Forest(nodes), np.array(model.treeWeights))
