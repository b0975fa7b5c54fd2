"""Trailing means and exact trailing medians over a fixed number of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import and_
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.types import DoubleType

from barcast.functions.numbers import is_finite, nan_to_null
from barcast.operators.blocks import IS_COPY, Blocks
from barcast.operators.rows import with_columns_once
from barcast.schemas import build_schema

# Spark collects and sorts each window frame from scratch. Above this frame size it is cheaper to
# pass the sorted rows to pandas, which updates a sliding window incrementally.
MAX_JVM_FRAME_ROWS = 64

_DEPTH = "_depth"


@dataclass(frozen=True)
class RollingStatistic:
    """A statistic of ``column`` over a trailing window of ``rows`` rows, including the current row."""

    statistic: Literal["mean", "median"]
    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.statistic not in ("mean", "median"):
            raise ValueError(f"unknown statistic {self.statistic!r}")
        if self.rows < 1:
            raise ValueError("a window needs at least one row")


def rolling(
    df: DataFrame,
    outputs: Mapping[str, RollingStatistic],
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``outputs``, using a single shuffle and sort.

    A result is null unless its frame is full and all its values are finite. Rows with a null in
    ``order_by`` count as missing values. ``order_by`` must be unique within a key, and a key may have
    any number of rows. If set, ``row_number`` names an extra column of 1-based row numbers per key.
    """
    blocks = Blocks(
        df, keys, order_by, lookback=max(spec.rows for spec in outputs.values()) - 1
    )
    rows = blocks.rows
    if row_number is not None:
        cumulative_window = blocks.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        block_row_number = count_if(~col(IS_COPY)).over(cumulative_window)
        rows = blocks.with_earlier(row_number, count("*"))
        rows = rows.withColumn(
            row_number, coalesce(row_number, lit(0)) + block_row_number
        )
    return blocks.finish(rolling_bounded(rows, outputs, blocks.partition, order_by))


def rolling_mean(
    df: DataFrame,
    column: str,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Add the trailing mean of ``column`` as ``name``."""
    return rolling(
        df, {name: RollingStatistic("mean", column, window_size)}, keys, order_by
    )


def rolling_median(
    df: DataFrame,
    column: str,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Add the exact trailing median of ``column`` as ``name``."""
    return rolling(
        df, {name: RollingStatistic("median", column, window_size)}, keys, order_by
    )


def rolling_bounded(
    df: DataFrame,
    outputs: Mapping[str, RollingStatistic],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Like ``rolling``, for keys with a bounded row count, such as one row per session."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    has_sort_key = reduce(and_, (col(name).isNotNull() for name in order_by))
    valid_inputs = {
        name: when(
            has_sort_key & is_finite(spec.column), col(spec.column).cast("double")
        )
        for name, spec in outputs.items()
    }
    masked = df.withColumns(valid_inputs)
    if max(spec.rows for spec in outputs.values()) <= MAX_JVM_FRAME_ROWS:
        return _rolling_in_jvm(masked, outputs, window)
    numbered = masked.withColumn(_DEPTH, F.row_number().over(window))
    return _rolling_in_arrow(numbered.sortWithinPartitions(*keys, *order_by), outputs)


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array: its middle element or the mean of the middle two."""
    size = F.size(sorted_values)
    lower = get(sorted_values, shiftright(size - 1, 1))
    upper = get(sorted_values, shiftright(size, 1))
    return lower / 2 + upper / 2


def _rolling_in_jvm(
    df: DataFrame, outputs: Mapping[str, RollingStatistic], window: WindowSpec
) -> DataFrame:
    window_columns = {_DEPTH: F.row_number().over(window)}
    result_columns = {}
    for name, spec in outputs.items():
        frame = window.rowsBetween(1 - spec.rows, Window.currentRow)
        if spec.statistic == "mean":
            # NaN propagates through the sum, which avoids counting the non-null values in each frame.
            window_columns[name] = F.sum(coalesce(name, lit(math.nan))).over(frame)
            result_columns[name] = when(
                col(_DEPTH) >= spec.rows, nan_to_null(name) / spec.rows
            )
        else:
            window_columns[name] = sort_array(collect_list(name).over(frame))
            result_columns[name] = when(
                F.size(name) == spec.rows, median_of_sorted(col(name))
            )
    return with_columns_once(df.withColumns(window_columns), result_columns).drop(
        _DEPTH
    )


def _rolling_in_arrow(
    df: DataFrame, outputs: Mapping[str, RollingStatistic]
) -> DataFrame:
    specs = {name: astuple(spec) for name, spec in outputs.items()}

    def compute_rolling_batches(batches):
        lookback = {
            name: np.full(window_size - 1, np.nan)
            for name, (_, _, window_size) in specs.items()
        }
        for batch in batches:
            row_numbers = batch[_DEPTH].to_numpy()
            result = batch.drop_columns([_DEPTH, *specs])
            for name, (statistic, _, window_size) in specs.items():
                values = np.concatenate(
                    [lookback[name], batch[name].to_numpy(zero_copy_only=False)]
                )
                lookback[name] = values[batch.num_rows :]
                if statistic == "mean":
                    stats = (
                        np.convolve(values, np.ones(window_size), "valid") / window_size
                    )
                else:
                    stats = (
                        pd.Series(values)
                        .rolling(window_size)
                        .median()
                        .to_numpy()[window_size - 1 :]
                    )
                # Mask each key's first rows, whose frames extend into the previous key.
                null_mask = np.isnan(stats) | (row_numbers < window_size)
                result = result.append_column(name, pa.array(stats, mask=null_mask))
            yield result

    schema = build_schema(
        df.drop(_DEPTH, *specs).schema, **dict.fromkeys(specs, DoubleType())
    )
    return df.mapInArrow(compute_rolling_batches, schema)
