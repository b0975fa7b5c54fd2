"""Leaf refitting and ensemble pruning. Each adapts a forest in one pass, without new trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barcast.models.forest import LEAF, Forest
from barcast.models.grid import sum_over_batches


def refresh_leaves(forest: Forest, examples: DataFrame) -> tuple[Forest, pd.DataFrame]:
    """Refit each reached leaf to its mean label; return the new forest and a per-leaf report."""
    n_nodes = len(forest.nodes)

    def compute_leaf_totals(batch: pd.DataFrame) -> np.ndarray:
        leaves = forest.leaves(forest.grid.points(batch["cell"]))
        weights = (
            np.repeat(x, leaves.shape[1])
            for x in (batch["n"], batch["n"] * batch["mean"])
        )
        return np.concatenate(
            [np.bincount(leaves.ravel(), x, n_nodes) for x in weights]
        )

    counts, sums = sum_over_batches(
        forest.grid.cells(examples), compute_leaf_totals, 2 * n_nodes
    ).reshape(2, -1)
    counts = counts.astype(np.int64)
    old_values = forest.nodes["node_value"]
    new_values = np.where(counts > 0, sums / counts.clip(1), old_values)
    report = forest.nodes.assign(
        n_examples=counts, old_value=old_values, new_value=new_values
    )
    return (
        Forest(forest.nodes.assign(node_value=new_values)),
        report[report["feature_no"] == LEAF],
    )


def rank_trees(forest: Forest, examples: DataFrame) -> list[dict]:
    """Rank trees by greedy forward selection, recording the ensemble MSE after each step.

    The MSE of any subset of trees is the mean of their pairwise error products, so the search
    only needs a single matrix of those products.
    """
    n_trees = len(forest.tree_nos)

    def sum_error_products(batch: pd.DataFrame) -> np.ndarray:
        n, mean, variance = (
            batch[[name]].to_numpy() for name in ("n", "mean", "variance")
        )
        errors = forest.tree_predictions(forest.grid.points(batch["cell"])) - mean
        return np.r_[n.sum(), (errors.T @ (n * errors) + (n * variance).sum()).ravel()]

    totals = sum_over_batches(
        forest.grid.cells(examples), sum_error_products, 1 + n_trees**2
    )
    if totals[0] == 0:
        return []
    error_products = totals[1:].reshape(n_trees, n_trees) / totals[0]
    selected, steps = [], []
    for step_no in range(1, n_trees + 1):
        selected_sum = error_products[np.ix_(selected, selected)].sum()
        cross_terms = 2 * error_products[selected].sum(axis=0)
        mse = (selected_sum + cross_terms + error_products.diagonal()) / step_no**2
        mse[selected] = np.inf
        selected.append(best := mse.argmin())
        steps.append(
            {"step_no": step_no, "tree_no": forest.tree_nos[best], "mse": mse[best]}
        )
    return steps


def keep_best_trees(forest: Forest, steps: list[dict]) -> Forest:
    """Keep the trees selected by ``rank_trees`` through the first step with the lowest MSE."""
    best_step = min(steps, key=lambda step: step["mse"])
    selected_trees = [step["tree_no"] for step in steps[: best_step["step_no"]]]
    return Forest(forest.nodes[forest.nodes["tree_no"].isin(selected_trees)])
