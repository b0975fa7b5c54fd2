"""Exact global ranks and order statistics without a single-partition sort or a join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    rank,
    when,
    xxhash64,
)

from barcast import settings
from barcast.functions.numbers import constant_array
from barcast.operators.rows import with_bin

MIN_CUTS = 128
MAX_CUTS = 20_000


class QuantileBuckets:
    """Quantile buckets, with exact counts, over the finite values of the given columns.

    The cut points are approximate quantiles, and each gets its own bucket. A very frequent value is
    always a cut point, so it never needs sorting. The buckets in between are small, and a global
    rank is the row count of all lower buckets plus the rank within the bucket. The constructor
    scans ``df`` twice, so it should be materialized.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._n_tasks = settings.get_shuffle_partitions(df.sparkSession)
        n_cuts = min(max(MIN_CUTS, 4 * self._n_tasks), MAX_CUTS)
        probabilities = constant_array(np.linspace(0, 1, n_cuts))
        quantiles = df.agg(
            *(percentile_approx(c, probabilities, 4 * n_cuts) for c in columns)
        ).first()

        self._rows, self._is_cut, self._sizes = df, {}, {}
        for name, column_quantiles in zip(columns, quantiles):
            cut_points = np.array(column_quantiles or [])
            boundaries = np.union1d(cut_points, np.nextafter(cut_points, -math.inf))
            self._rows = with_bin(self._rows, col(name), boundaries, f"{name}_band")
            self._is_cut[name] = np.append(np.isin(boundaries, cut_points), False)
            self._sizes[name] = np.zeros(len(boundaries) + 1, dtype=np.int64)

        buckets = self._rows.select(
            posexplode(array(*(f"{name}_band" for name in columns)))
        )
        for index, bucket, size in buckets.groupBy(*buckets.columns).count().collect():
            self._sizes[columns[index]][bucket] = size
        self.n_rows = int(self._sizes[columns[0]].sum())

    def with_mean_ranks(self, row_key: str) -> DataFrame:
        """Add ``<column>_rank`` for each column, assigning ties their average rank.

        Rows equal to a cut point are salted by ``row_key`` to spread them across all partitions.
        """
        df = self._rows
        salt = pmod(xxhash64(row_key), lit(4 * self._n_tasks))
        for name, sizes in self._sizes.items():
            is_cut_point = self._of_band(name, self._is_cut[name]) == 1
            bucket_window = Window.partitionBy(
                f"{name}_band", when(is_cut_point, salt)
            ).orderBy(name)
            mean_rank = (
                rank().over(bucket_window) + count("*").over(bucket_window)
            ) / 2
            local_rank = when(
                is_cut_point, (self._of_band(name, sizes) + 1) / 2
            ).otherwise(mean_rank)
            df = df.withColumn(f"{name}_rank", self._below(name) + local_rank).drop(
                f"{name}_band"
            )
        return df

    def values_at(self, positions: Sequence[int]) -> dict[str, list[Row]]:
        """Return each column's ``value`` and cumulative count (``at_most``) at each 1-based position.

        Only buckets that contain a requested position are shuffled.
        """
        order_stats = reduce(
            DataFrame.union, (self._select(name, positions) for name in self._sizes)
        )
        rows_by_key = {(row.name, row.position): row for row in order_stats.collect()}
        return {
            name: [rows_by_key[name, position] for position in positions]
            for name in self._sizes
        }

    def _select(self, name: str, positions: Sequence[int]) -> DataFrame:
        bucket_column = f"{name}_band"
        target_buckets = np.searchsorted(self._sizes[name].cumsum(), positions).tolist()
        cumulative_count = self._below(name) + F.sum("count").over(
            Window.partitionBy(bucket_column).orderBy(name)
        )
        return (
            self._rows.filter(col(bucket_column).isin(*target_buckets))
            .groupBy(bucket_column, name)
            .count()
            .withColumn("at_most", cumulative_count.cast("bigint"))
            .withColumn("position", explode(lit(list(positions))))
            .filter((col("at_most") - col("position")).between(0, col("count") - 1))
            .select(
                lit(name).alias("name"), "position", col(name).alias("value"), "at_most"
            )
        )

    def _below(self, name: str) -> Column:
        return self._of_band(name, self._sizes[name].cumsum() - self._sizes[name])

    @staticmethod
    def _of_band(name: str, bucket_values: np.ndarray) -> Column:
        return get(constant_array(bucket_values), f"{name}_band")
