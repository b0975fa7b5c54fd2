"""A model catalog backed by two tables: one row per saved model, and one row per tree node."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    bool_and,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    rint,
    size,
    to_json,
    try_divide,
    try_parse_json,
    try_variant_get,
    when,
)

from barcast.models.forest import LEAF, Forest, ModelError
from barcast.models.store import collect_nodes
from barcast.schemas import FEATURE_COLUMNS


class Catalog:
    """Validates saved models in Spark and loads them onto the driver only on demand."""

    def __init__(self, saved_models: DataFrame, forest_nodes: DataFrame):
        self._nodes = forest_nodes
        is_broken = (col("status") == "ok") & ~col("is_whole")
        status = when(is_broken, "broken_trees").otherwise(col("status"))
        self.entries = _with_status(saved_models, forest_nodes).select(
            "model_id", "model_path", status.alias("status")
        )

    @cached_property
    def startup_id(self) -> int:
        """The ID of the oldest model with trees, which is served until another is requested."""
        model_id = self._nodes.agg(F.min("model_id")).first()[0]
        if model_id is None:
            raise ModelError("the catalog holds no trees")
        return model_id

    @property
    def loadable(self) -> dict[int, Forest]:
        """The models that passed validation."""
        return self.forests(self.entries.filter(col("status") == "ok"))

    def forests(self, df: DataFrame) -> dict[int, Forest]:
        """Load the models referenced by the ``model_id`` column of ``df``, keyed by ID."""
        model_ids = sorted(df.agg(collect_set("model_id")).first()[0])
        return {
            model_id: _load_forest(self._nodes, lit(model_id)) for model_id in model_ids
        }


def load_startup_forest(forest_nodes: DataFrame) -> Forest:
    """Load the forest with the lowest ``model_id``."""
    return _load_forest(forest_nodes, forest_nodes.agg(F.min("model_id")).scalar())


def load_latest_forest(forest_nodes: DataFrame) -> Forest:
    """Load the forest with the highest ``model_id``."""
    return _load_forest(forest_nodes, forest_nodes.agg(F.max("model_id")).scalar())


def validate_models(saved_models: DataFrame, forest_nodes: DataFrame) -> DataFrame:
    """Return the size, validation status and feature importances of each saved model.

    A feature's importance is its share of a tree's sample-weighted gain, averaged over trees.
    """
    is_ok = col("status") == "ok"
    return _with_status(saved_models, forest_nodes).select(
        "model_id",
        "declared_trees",
        "n_trees",
        "n_nodes",
        "status",
        when(is_ok, col("volume_importance")).alias("volume_importance"),
        when(is_ok, col("price_importance")).alias("price_importance"),
    )


def _load_forest(forest_nodes: DataFrame, model_id: Column) -> Forest:
    return Forest(collect_nodes(forest_nodes.filter(col("model_id") == model_id)))


def _with_status(saved_models: DataFrame, forest_nodes: DataFrame) -> DataFrame:
    def sum_weighted_gain(feature_no: int) -> Column:
        weighted_gain = col("gain") * col("n_samples")
        return F.sum(
            when(col("feature_no") == feature_no, weighted_gain).otherwise(0.0)
        )

    is_split = col("feature_no") != LEAF
    children = (
        collect_list(when(is_split, col(side))) for side in ("left_no", "right_no")
    )
    missing_nodes = array_except(
        concat(array(lit(0)), *children), collect_list("node_no")
    )
    is_valid_tree = (size(missing_nodes) == 0) & (
        F.max("feature_no") < len(FEATURE_COLUMNS)
    )
    total_gain = col("volume") + col("price")
    model_stats = (
        forest_nodes.groupBy("model_id", "tree_no")
        .agg(
            count("*").alias("n"),
            is_valid_tree.alias("is_whole"),
            sum_weighted_gain(0).alias("volume"),
            sum_weighted_gain(1).alias("price"),
        )
        .groupBy("model_id")
        .agg(
            count("*").cast("int").alias("n_trees"),
            F.sum("n").alias("n_nodes"),
            bool_and("is_whole").alias("is_whole"),
            avg(try_divide("volume", total_gain)).alias("volume_importance"),
            avg(try_divide("price", total_gain)).alias("price_importance"),
        )
    )
    status = (
        when(isnull("declared_trees"), "bad_metadata")
        .when(col("n_trees") == 0, "no_trees")
        .when(col("n_trees") != col("declared_trees"), "wrong_tree_count")
        .otherwise("ok")
    )
    return (
        saved_models.withColumn(
            "declared_trees", _parse_num_trees(col("metadata_json"))
        )
        .join(model_stats, "model_id", "left")
        .fillna(0, ["n_trees", "n_nodes"])
        .withColumn("status", status)
    )


def _parse_num_trees(metadata: Column) -> Column:
    """Parse ``numTrees``; return null unless the JSON is valid and the value is an integer."""
    # The parser ignores trailing content. Wrapping the text in an array makes it detectable.
    values = try_parse_json(concat(lit("["), metadata, lit("]")))
    is_single_value = try_variant_get(values, "$[1]", "variant").isNull()
    n_trees_json = to_json(try_variant_get(values, "$[0].numTrees", "variant"))
    n_trees = n_trees_json.try_cast("double")
    return when(is_single_value & (n_trees == rint(n_trees)), n_trees.try_cast("int"))
