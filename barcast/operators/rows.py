"""Row-level helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from barcast.functions.numbers import finite_or_null


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but prevents expensive expressions from being re-evaluated.

    Catalyst inlines a projected expression into every downstream filter that uses it. It does not
    inline generator output, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(values)))


def with_bin(
    df: DataFrame, value: Column, boundaries: Iterable[float], name: str
) -> DataFrame:
    """Add the bin index as ``name``: the number of distinct ``boundaries`` below a finite ``value``."""
    # Bucketizer excludes the upper bound but these bins include it, so split at the next double.
    # Adding 0.0 normalizes -0.0, which Bucketizer would otherwise order before 0.0.
    splits = sorted(
        {-math.inf, *(math.nextafter(x, math.inf) + 0.0 for x in boundaries), math.inf}
    )
    normalized = df.withColumn("_value", finite_or_null(value) + 0.0)
    if len(splits) == 2:
        return normalized.withColumn(name, when(isnotnull("_value"), 0)).drop("_value")
    binned = Bucketizer(splits=splits, inputCol="_value", outputCol="_bin").transform(
        normalized
    )
    return binned.withColumn(name, col("_bin").cast("int")).drop("_value", "_bin")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_column`` if given.

    Spark applies the window group limit in each task before the shuffle, so hot keys do not cause
    skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_column or "_place", row_number).filter(
        col(rank_column or "_place") <= n
    )
    return top_rows.drop("_place")


def aggregate_to_rows(
    df: DataFrame,
    key: str,
    aggregations: Mapping[Any, Mapping[str, Column]],
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` in one pass into one row per ``aggregations`` entry, grouped by ``per`` if given.

    Each entry maps a value of the output column ``key`` to that row's named aggregates.
    """
    row_structs = [
        struct(
            lit(value).alias(key),
            *(column.alias(name) for name, column in columns.items()),
        )
        for value, columns in aggregations.items()
    ]
    return (
        df.groupBy(*per)
        .agg(array(*row_structs).alias("rows"))
        .select(*per, inline("rows"))
    )


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``; each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)
