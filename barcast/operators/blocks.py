"""Skew-resistant ordered windows that stay parallel when one key holds a large share of the rows.

A Spark window processes each key in a single task. ``Blocks`` splits skewed keys into contiguous
ranges of roughly equal size, so that a window can be partitioned by key and block instead. Each
block receives context from preceding rows in one of two ways:

- overlap rows copied from the end of the previous block, for trailing frames and ``lag``;
- one aggregate per block, for running totals and forward fills.

Block boundaries come from a sample. Sampling only affects load balancing: every row is
processed, and the results do not depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lag,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from barcast import settings
from barcast.operators.rows import with_columns_once

# Blocks grow once the sample would exceed this size, so there are at most about 50,000 split points
# regardless of table size. This bounds every broadcast in this module.
MAX_SAMPLE_ROWS = 10_000_000
SAMPLES_PER_BLOCK = 200
# About one in this many rows of a skewed key is copied into the next block.
ROWS_PER_COPY = 8

BLOCK = "_block"
IS_COPY = "_is_copy"


class Blocks:
    """Split ``df`` into blocks for parallel window evaluation.

    Evaluate expressions over ``window`` on ``rows``, then call ``finish``.

    With a ``lookback``, each block also includes at least that many preceding rows, flagged by
    ``IS_COPY``; ``order_cols`` must then be unique within a key. ``df`` is counted and sampled
    eagerly, so it should be materialized rather than the result of an expensive plan.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        lookback: int = 0,
    ):
        self.keys = list(keys)
        self.partition = [*keys, BLOCK]
        self.window = Window.partitionBy(*self.partition).orderBy(*order_cols)
        self._edges, max_edges = _compute_block_boundaries(
            df, keys, order_cols, lookback
        )
        self.is_split = max_edges > 0
        if self.is_split:
            self.rows = _assign_blocks(df, self._edges, max_edges, keys, order_cols)
        else:
            self.rows = df.withColumns({BLOCK: lit(0), IS_COPY: lit(False)})

    def with_earlier(
        self,
        output_col: str,
        agg_expr: Column,
        combine: Callable[[str], Column] = F.sum,
    ) -> DataFrame:
        """Return ``rows`` with ``agg_expr`` combined over the key's preceding blocks.

        The result is added as ``output_col`` and is null in each key's first block.
        """
        original_rows = self.rows.filter(~col(IS_COPY))
        block_aggs = original_rows.groupBy(*self.partition).agg(
            agg_expr.alias(output_col)
        )
        if not self.is_split:
            return self.rows.withColumn(
                output_col, lit(None).cast(block_aggs.schema[output_col].dataType)
            )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = block_aggs.withColumn(
            output_col, combine(output_col).over(preceding_blocks)
        ).filter(col(BLOCK) > 0)
        joined = self.rows.join(broadcast(prefix_aggs), self.partition, "left")
        return joined.select(*self.rows.columns, output_col)

    def with_split_mark(self, output_col: str) -> DataFrame:
        """Return ``rows`` with ``output_col`` set to true for split keys and null otherwise."""
        if not self.is_split:
            return self.rows.withColumn(output_col, lit(None).cast("boolean"))
        split_keys = self._edges.select(*self.keys, lit(True).alias(output_col))
        return self.rows.join(broadcast(split_keys), self.keys, "left")

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows and the helper columns."""
        return df.filter(~col(IS_COPY)).drop(BLOCK, IS_COPY)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the value of ``input_col`` from the previous row of the same key."""
    blocks = Blocks(df, keys, order_cols, lookback=1)
    return blocks.finish(
        blocks.rows.withColumn(output_col, lag(input_col).over(blocks.window))
    )


def with_count_at_most(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in ``sorted_array`` that are at most ``value``.

    Uses a binary search with one projection per step to stay within whole-stage codegen.
    """
    result = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        candidate_count = col(output_col) + (1 << power)
        can_advance = get(sorted_array, candidate_count - 1) <= value
        result = result.withColumn(
            output_col, when(can_advance, candidate_count).otherwise(col(output_col))
        )
    return with_columns_once(result, {output_col: col(output_col)})


def _compute_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], lookback: int
) -> tuple[DataFrame | None, int]:
    """Return a sorted array of block edges per skewed key, and the maximum array length.

    Each split point has two edges: the start of the overlap rows and the start of the next block.
    They are ``lookback`` sampled rows apart, and therefore at least that many input rows apart.
    """
    spark = df.sparkSession
    block_rows = settings.block_rows(spark)
    n_rows = df.count()
    if n_rows <= block_rows:
        return None, 0

    target_samples = max(SAMPLES_PER_BLOCK, ROWS_PER_COPY * lookback)
    stride = max(min(target_samples, block_rows), lookback + 1)
    fraction = min(1.0, stride / block_rows, MAX_SAMPLE_ROWS / n_rows)
    key_window = Window.partitionBy(*keys).orderBy(*order_cols)
    sort_key = struct(*order_cols)
    edges = (
        df.select(*keys, *order_cols)
        .sample(fraction, seed=0)
        .select(
            *keys,
            row_number().over(key_window).alias("_sample_no"),
            array(lag(sort_key, lookback).over(key_window), sort_key).alias("_edges"),
        )
        .filter(col("_sample_no") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list("_edges"))).alias("_edges"))
    )
    edges_table = edges.toArrow()
    if edges_table.num_rows == 0:
        return None, 0
    max_edges = pc.max(pc.list_value_length(edges_table["_edges"])).as_py()
    return spark.createDataFrame(edges_table, edges.schema), max_edges


def _assign_blocks(
    df: DataFrame,
    edges: DataFrame,
    max_edges: int,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    joined = df.join(broadcast(edges), list(keys), "left")
    indexed = with_count_at_most(
        joined, "_passed", col("_edges"), struct(*order_cols), max_edges
    )
    edge_count = col("_passed")
    copy_flags = when(edge_count % 2 == 1, lit([False, True])).otherwise(lit([False]))
    return (
        indexed.select(*df.columns, edge_count, explode(copy_flags).alias(IS_COPY))
        .withColumn(BLOCK, shiftright(edge_count, 1) + col(IS_COPY).cast("int"))
        .drop("_passed")
    )
