"""Forest scoring for batch and streaming DataFrames, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, pandas_udf, struct

from barcast.functions.numbers import constant_array
from barcast.models.forest import Forest
from barcast.schemas import FEATURE_COLUMNS

# Largest grid (256 bins per feature) whose outputs are embedded in the query plan as literals.
MAX_LOOKUP_CELLS = 1 << 16

Outputs = Callable[[np.ndarray], Mapping[str, np.ndarray]]


def with_prediction(
    df: DataFrame, forest: Forest, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column, which is null unless both features are finite."""
    return _with_outputs(
        df, forest, lambda points: {output_col: forest.predict(points)}
    )


def with_explanation(df: DataFrame, forest: Forest) -> DataFrame:
    """Add the outputs of ``Forest.explain`` as columns."""
    return _with_outputs(df, forest, forest.explain)


def _with_outputs(df: DataFrame, forest: Forest, score_fn: Outputs) -> DataFrame:
    grid = forest.grid
    if grid.size > MAX_LOOKUP_CELLS:
        return _score_by_traversal(df, score_fn)
    lookups = score_fn(grid.points(np.arange(grid.size)))
    cell_id = col("_cell").cast("int")
    output_cols = {
        name: get(constant_array(values), cell_id) for name, values in lookups.items()
    }
    return grid.with_cell(df, "_cell").withColumns(output_cols).drop("_cell")


def _score_by_traversal(df: DataFrame, score_fn: Outputs) -> DataFrame:
    """Score by tree traversal in a pandas UDF, for grids too large for a lookup table."""
    names = list(score_fn(np.empty((0, len(FEATURE_COLUMNS)))))

    @pandas_udf(", ".join(f"{name} double" for name in names))
    def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
        points = batch.to_numpy(dtype=float)
        outputs = pd.DataFrame(score_fn(points))
        outputs[~np.isfinite(points).all(axis=1)] = np.nan
        return outputs

    scored_df = df.withColumn("_answers", score_batch(struct(*FEATURE_COLUMNS)))
    return scored_df.withColumns({name: col("_answers")[name] for name in names}).drop(
        "_answers"
    )
