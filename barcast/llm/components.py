"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from barcast import settings
from barcast.llm.frames import join_results
from barcast.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node ``key`` in the edges ``(a, b)`` to a ``leader`` identifying its component.

    Each iteration relabels every node to whichever of itself and its neighbours has the smallest
    hash, which contracts the graph by a constant fraction regardless of its topology
    (Bögeholz et al., ICDE 2020). Once the remaining edges fit in a single task, their components
    are computed in memory. The result is materialized.
    """
    links = materialize(links)
    mappings = []
    while links.count() > settings.block_rows(links.sparkSession):
        mappings.append(materialize(_select_leaders(links, seed=len(mappings))))
        relabeled = _relabel_nodes(
            _relabel_nodes(links, "a", mappings[-1]), "b", mappings[-1]
        )
        normalized = relabeled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        links = materialize(normalized.filter(col("a") != col("b")).distinct())

    leaders = materialize(
        links.groupBy().applyInArrow(_compute_local_components, "key long, leader long")
    )
    for mapping in reversed(mappings):
        leaders = materialize(_relabel_nodes(mapping, "leader", leaders))
    return leaders


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets containing ``left[i]`` and ``right[i]`` in place (union-find).

    ``roots`` maps each index to the smallest index in its set.
    """
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    leader = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = links.select(
        explode(array("a", "b")).alias("key"), leader.alias("leader")
    )
    return candidates.groupBy("key").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = join_results(
        df, col(column), leaders.withColumnRenamed("leader", "new_name")
    )
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(2, -1))
    return pa.table({"key": nodes, "leader": nodes[roots]})
