"""A regression forest as a table of nodes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from barcast.models.grid import Grid
from barcast.schemas import FEATURE_COLUMNS, NODES_SCHEMA

LEAF = -1


class ModelError(ValueError):
    """A model is absent, incomplete or not a forest over the two features."""


class Forest:
    """Trees that send a value left when it is at most the threshold, and predict their mean leaf.

    The methods take points as rows of feature values. ``barcast.models.scoring`` applies a forest
    to a table.
    """

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes[NODES_SCHEMA.names].sort_values(
            ["tree_no", "node_no"], ignore_index=True
        )
        self.tree_nos = self.nodes["tree_no"].unique()
        self._feature = self.nodes["feature_no"].to_numpy()
        self._threshold = self.nodes["threshold"].to_numpy()
        self._value = self.nodes["node_value"].to_numpy()
        self._roots = np.flatnonzero(self.nodes["node_no"] == 0)
        if not 0 < len(self._roots) == len(self.tree_nos):
            raise ModelError("a forest needs at least one tree, and each tree one root")
        if self._feature.max() >= len(FEATURE_COLUMNS):
            raise ModelError(
                f"the forest tests more features than {', '.join(FEATURE_COLUMNS)}"
            )
        self._left, self._right = self._child_rows("left_no"), self._child_rows(
            "right_no"
        )

    @cached_property
    def grid(self) -> Grid:
        """The cells within which nothing about the forest's answer changes."""
        return Grid(
            [
                self._threshold[self._feature == index]
                for index in range(len(FEATURE_COLUMNS))
            ]
        )

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Per point and tree, the row of ``nodes`` at which the point ends."""
        reached = np.tile(self._roots, (len(points), 1))
        for _, reached in self._descend(points):
            pass
        return reached

    def tree_predictions(self, points: np.ndarray) -> np.ndarray:
        """Per point and tree, the value of the leaf reached."""
        return self._value[self.leaves(points)]

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.tree_predictions(points).mean(axis=1)

    def section(self, feature_no: int, other_bin: int) -> np.ndarray:
        """The prediction in every bin of one feature, while the other stays in ``other_bin``."""
        firsts, ends = self._boxes
        other = 1 - feature_no
        crossed = (firsts[:, other] <= other_bin) & (other_bin < ends[:, other])
        leaves = np.flatnonzero(crossed & (self._feature == LEAF))
        size = self.grid.shape[feature_no] + 1
        rises, falls = (
            np.bincount(edges[leaves, feature_no], self._value[leaves], size)
            for edges in (firsts, ends)
        )
        return np.cumsum(rises - falls)[:-1] / len(self._roots)

    def explain(self, points: np.ndarray) -> dict[str, np.ndarray]:
        """Each prediction as a base value plus an effect per feature, and the range of the trees.

        Every step down a tree credits its change in value to the feature that it tested.
        """
        effects = np.zeros((len(FEATURE_COLUMNS), len(points)))
        for parent, child in self._descend(points):
            change = self._value[child] - self._value[parent]
            for index, effect in enumerate(effects):
                effect += np.where(self._feature[parent] == index, change, 0.0).mean(
                    axis=1
                )
        by_tree = self.tree_predictions(points)
        return {
            "base_value": np.full(len(points), self._value[self._roots].mean()),
            "volume_effect": effects[0],
            "price_effect": effects[1],
            "prediction": by_tree.mean(axis=1),
            "tree_low": by_tree.min(axis=1),
            "tree_high": by_tree.max(axis=1),
        }

    def cut_at(self, depth: int) -> Forest:
        """The forest with the nodes at ``depth`` turned into leaves."""
        level, above = self._roots, []
        for _ in range(depth):
            above.extend(level)
            splits = level[self._feature[level] != LEAF]
            level = np.concatenate([self._left[splits], self._right[splits]])
        leaves = self.nodes.iloc[level].assign(
            feature_no=LEAF, threshold=0.0, left_no=LEAF, right_no=LEAF, gain=0.0
        )
        return Forest(pd.concat([self.nodes.iloc[above], leaves]))

    @cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Per node and feature, the first bin that reaches the node and the one after the last."""
        firsts, ends = np.zeros(
            (2, len(self.nodes), len(FEATURE_COLUMNS)), dtype=np.int64
        )
        ends[self._roots], level = self.grid.shape, self._roots
        for _ in range(len(self.nodes)):
            splits = level[self._feature[level] != LEAF]
            if not len(splits):
                return firsts, ends
            left = self._left[splits]
            right = self._right[splits]
            tested = self._feature[splits]
            level = np.r_[left, right]
            parents = np.r_[splits, splits]
            firsts[level], ends[level] = firsts[parents], ends[parents]
            cuts = [
                np.searchsorted(x, self._threshold[splits], "right")
                for x in self.grid.limits
            ]
            cut = np.choose(tested, cuts).clip(
                firsts[splits, tested], ends[splits, tested]
            )
            ends[left, tested] = firsts[right, tested] = cut
        raise ModelError("a tree contains a cycle")

    def _child_rows(self, side: str) -> np.ndarray:
        """The row of each node's child; a leaf is its own child."""
        child_no = self.nodes[side].where(self._feature != LEAF, self.nodes["node_no"])
        rows = pd.MultiIndex.from_frame(self.nodes[["tree_no", "node_no"]]).get_indexer(
            pd.MultiIndex.from_arrays([self.nodes["tree_no"], child_no])
        )
        if (rows < 0).any():
            raise ModelError("a tree lacks some of its nodes")
        return rows

    def _descend(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, where each point is in each tree and where it goes next."""
        at = np.tile(self._roots, (len(points), 1))
        for _ in range(len(self.nodes)):
            if (self._feature[at] == LEAF).all():
                return
            tested = np.take_along_axis(points, self._feature[at].clip(0), axis=1)
            child = np.where(
                tested <= self._threshold[at], self._left[at], self._right[at]
            )
            yield at, child
            at = child
        raise ModelError("a tree contains a cycle")
