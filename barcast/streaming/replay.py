"""Replay a stored table through a streaming job to backfill its output or test a change."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from barcast.sources.paths import SharedPath
from barcast.sources.tables import write_table

DEFAULT_NUM_DELIVERIES = 2


def split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of roughly equal size by the numeric ``order_col``."""
    bounds = df.approxQuantile(
        order_col, [k / num_ranges for k in range(1, num_ranges)], 0.01
    )
    range_index = sum(
        ((col(order_col) > bound).cast("int") for bound in bounds), lit(0)
    )
    return [
        df.filter(coalesce(range_index, lit(0)) == index) for index in range(num_ranges)
    ]


def deliver(
    df: DataFrame,
    order_col: str,
    feed: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> Iterator[int]:
    """Write ``df`` to ``feed`` one ``order_col`` range at a time, yielding the index after each."""
    SharedPath(df.sparkSession, feed).make_folder()
    for index, range_df in enumerate(split_into_ranges(df, order_col, num_deliveries)):
        write_table(range_df, f"{feed}/{index:04d}")
        yield index


def replay(
    df: DataFrame,
    order_col: str,
    feed: str,
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Write ``df`` to ``feed`` in ranges, running the query to completion after each one."""
    for _ in deliver(df, order_col, feed, num_deliveries):
        start_query().awaitTermination()
