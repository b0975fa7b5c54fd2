"""Model persistence on shared storage.

A fitted forest is stored in MLlib's native format, so ``RandomForestRegressionModel.load`` can read
it, and any MLlib forest trained on the two features can be served. MLlib cannot build a model from
nodes, so a forest that was edited or loaded from a catalog is stored as its node table instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from barcast.models.forest import LEAF, Forest, ModelError
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.paths import SharedPath
from barcast.sources.publishing import published, publishing

MAX_NODES = 2_000_000

_NODES_FILE = "nodes.json"
_METRICS_FILE = "metrics.json"


def save_model(
    spark: SparkSession,
    model: Forest | RandomForestRegressionModel,
    path: str,
    overwrite: bool = False,
    measure: Callable[[Forest], Mapping[str, Any]] | None = None,
) -> Forest:
    """Publish a model and return the saved copy. An existing path requires ``overwrite``.

    The staged copy is reloaded to validate it before publishing. If provided, ``measure`` is called
    with that copy, and the metrics it returns are saved with the model.
    """
    with publishing(spark, path, overwrite) as staging:
        if isinstance(model, Forest):
            (staging / _NODES_FILE).write_json(model.nodes.to_dict("list"))
        else:
            model.save(str(staging))
        saved_forest = load_model(spark, str(staging))
        if measure is not None:
            (staging / _METRICS_FILE).write_json(dict(measure(saved_forest)))
    return saved_forest


def load_model(spark: SparkSession, path: str) -> Forest:
    """Load the forest at ``path``, raising ``ModelError`` if it is missing or corrupt."""
    folder = published(spark, path)
    try:
        if (folder / _NODES_FILE).exists():
            return Forest(pd.DataFrame((folder / _NODES_FILE).read_json()))
        return _load_mllib_forest(folder)
    except (KeyError, json.JSONDecodeError, Py4JJavaError, PySparkException) as error:
        raise ModelError(f"the model at {path} is damaged") from error


def load_metrics(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the metrics saved with a model."""
    return (published(spark, path) / _METRICS_FILE).read_json()


def require_free_path(spark: SparkSession, path: str, overwrite: bool) -> None:
    """Fail fast before training if the model path exists and ``overwrite`` is not set."""
    if not overwrite and published(spark, path).exists():
        raise FileExistsError(
            f"{path} exists; ask for it to be overwritten or choose a new path"
        )


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect a node table to the driver, raising ``ModelError`` if it exceeds ``MAX_NODES``."""
    collected = nodes.limit(MAX_NODES + 1).toArrow().to_pandas()
    if len(collected) > MAX_NODES:
        raise ModelError(f"models with more than {MAX_NODES} nodes cannot be loaded")
    return collected


def read_mllib_nodes(spark: SparkSession, path: str) -> pd.DataFrame:
    """Read a saved MLlib tree ensemble into the node table schema."""
    node = col("nodeData")
    is_split = node["leftChild"] != LEAF
    threshold = get(node["split"]["leftCategoriesOrThreshold"], 0)
    return collect_nodes(
        spark.read.parquet(f"{path}/data").select(
            col("treeID").alias("tree_no"),
            node["id"].alias("node_no"),
            node["split"]["featureIndex"].alias("feature_no"),
            when(is_split, threshold).otherwise(0.0).alias("threshold"),
            node["leftChild"].alias("left_no"),
            node["rightChild"].alias("right_no"),
            node["prediction"].alias("node_value"),
            node["impurity"].alias("impurity"),
            when(is_split, node["gain"]).otherwise(0.0).alias("gain"),
            node["rawCount"].alias("n_samples"),
        )
    )


def _load_mllib_forest(folder: SharedPath) -> Forest:
    part_files = [
        name for name in (folder / "metadata").child_names() if name.startswith("part-")
    ]
    if not part_files or not (folder / "data").exists():
        raise ModelError(f"no complete model is stored at {folder}")
    metadata = (folder / f"metadata/{part_files[0]}").read_json()
    is_forest = metadata["class"].endswith(RandomForestRegressionModel.__name__)
    if not is_forest or metadata["numFeatures"] != len(FEATURE_COLUMNS):
        raise ModelError(
            f"{folder} holds no regression forest over {len(FEATURE_COLUMNS)} features"
        )
    forest = Forest(read_mllib_nodes(folder.spark, str(folder)))
    if len(forest.tree_nos) != metadata["numTrees"]:
        raise ModelError(
            f"{folder} holds {len(forest.tree_nos)} of {metadata['numTrees']} trees"
        )
    return forest
