"""Rolling features over calendar-day windows, which may contain any number of bars.

Bars are partitioned into time periods, each including lookback rows from the preceding days. Sparse
periods collect and sort each window in memory. Dense periods compute exact medians with a selection
algorithm that never collects a whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    percentile_approx,
    sequence,
    sort_array,
    try_divide,
    unix_date,
)

from barcast import settings
from barcast.functions.numbers import finite_or_null
from barcast.operators.blocks import with_count_at_most
from barcast.operators.features import filter_dated_bars
from barcast.operators.joins import join_lookup
from barcast.operators.rolling import median_of_sorted
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY, WINDOW_SIZE
from barcast.sources.scratch import materialize

WINDOWS_PER_PERIOD = 6
PRICE_BANDS = 256

_PERIOD = [*INSTRUMENT_KEY, "period"]


def calendar_day_features(bars: DataFrame, days: int = WINDOW_SIZE) -> DataFrame:
    """Compute both features per instrument and session over the last ``days`` calendar days.

    Non-finite values are skipped, and there is no warm-up period.
    """
    day = unix_date("trade_date")
    periods = sequence(_period_index(day, days), _period_index(day + days - 1, days))
    quotes = filter_dated_bars(bars).select(
        *INSTRUMENT_KEY,
        day.alias("day"),
        finite_or_null("volume").alias("volume"),
        finite_or_null("adj_close").alias("price"),
        explode(periods).alias("period"),
    )
    period_counts = quotes.groupBy(*_PERIOD).count()
    dense_periods = materialize(
        period_counts.filter(col("count") > settings.block_rows(bars.sparkSession))
    )

    if dense_periods.isEmpty():
        features = _compute_sparse_period_features(quotes, days)
    else:
        sparse_features = _compute_sparse_period_features(
            join_lookup(quotes, dense_periods, _PERIOD, "left_anti"), days
        )
        dense_features = _compute_dense_period_features(
            join_lookup(quotes, dense_periods, _PERIOD, "left_semi"), days
        )
        features = sparse_features.unionByName(dense_features)
    return features.select(
        *INSTRUMENT_KEY,
        date_from_unix_date("day").alias("trade_date"),
        "n_bars",
        *FEATURE_COLUMNS,
    )


def _period_index(day: Column, days: int) -> Column:
    return floor(day / (WINDOWS_PER_PERIOD * days))


def _compute_sparse_period_features(quotes: DataFrame, days: int) -> DataFrame:
    window_aggs = _aggregate_windows(
        quotes.repartition(*_PERIOD), days, gather_prices=True
    )
    return window_aggs.withColumn(
        "adj_close_rolling_med", median_of_sorted(col("prices"))
    ).drop("prices")


def _compute_dense_period_features(quotes: DataFrame, days: int) -> DataFrame:
    window_aggs = _aggregate_windows(quotes, days, gather_prices=False)
    return window_aggs.join(_select_medians(quotes, days), [*_PERIOD, "day"], "left")


def _aggregate_windows(quotes: DataFrame, days: int, gather_prices: bool) -> DataFrame:
    frame = (
        Window.partitionBy(*_PERIOD)
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    daily_exprs = [
        count("*").alias("n"),
        F.sum("volume").alias("volume"),
        count("volume").alias("n_volumes"),
    ]
    window_exprs = [
        F.sum("n").over(frame).alias("n_bars"),
        try_divide(F.sum("volume").over(frame), F.sum("n_volumes").over(frame)).alias(
            "vol_moving_avg"
        ),
    ]
    if gather_prices:
        daily_exprs.append(collect_list("price").alias("prices"))
        window_prices = flatten(collect_list("prices").over(frame))
        window_exprs.append(sort_array(window_prices).alias("prices"))
    return (
        quotes.groupBy(*_PERIOD, "day")
        .agg(*daily_exprs)
        .select(*_PERIOD, "day", *window_exprs)
        .filter(_period_index(col("day"), days) == col("period"))
    )


def _select_medians(quotes: DataFrame, days: int) -> DataFrame:
    """Compute exact medians from per-window histograms, ranking only prices in the median bands."""
    price_counts = _count_prices_by_band(quotes)
    window_days = sequence("quoted_day", col("quoted_day") + days - 1)
    band_counts = (
        price_counts.groupBy(*_PERIOD, "quoted_day", "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("day", explode(window_days))
        .filter(_period_index(col("day"), days) == col("period"))
        .groupBy(*_PERIOD, "day", "band")
        .agg(F.sum("n").alias("n"))
    )
    day_window = Window.partitionBy(*_PERIOD, "day")
    median_bands = (
        band_counts.withColumn("total", F.sum("n").over(day_window))
        .withColumn("below", F.sum("n").over(day_window.orderBy("band")) - col("n"))
        .filter(_contains_median())
        .withColumn("quoted_day", explode(sequence(col("day") - days + 1, "day")))
        .drop("n")
    )
    band_window = Window.partitionBy(*_PERIOD, "day", "band").orderBy("price")
    return (
        price_counts.join(median_bands, [*_PERIOD, "quoted_day", "band"])
        .groupBy(*_PERIOD, "day", "band", "total", "below", "price")
        .agg(F.sum("n").alias("n"))
        .withColumn("below", col("below") + F.sum("n").over(band_window) - col("n"))
        .filter(_contains_median())
        .groupBy(*_PERIOD, "day")
        .agg((F.min("price") / 2 + F.max("price") / 2).alias("adj_close_rolling_med"))
    )


def _count_prices_by_band(quotes: DataFrame) -> DataFrame:
    valid_quotes = quotes.filter(col("price").isNotNull())
    counts = materialize(
        valid_quotes.groupBy(*_PERIOD, col("day").alias("quoted_day"), "price").agg(
            count("*").alias("n")
        )
    )
    probabilities = [band / PRICE_BANDS for band in range(1, PRICE_BANDS)]
    band_edges = counts.groupBy(*_PERIOD).agg(
        percentile_approx("price", probabilities, 4 * PRICE_BANDS).alias("limits")
    )
    joined = join_lookup(counts, materialize(band_edges), _PERIOD)
    binned = with_count_at_most(
        joined, "band", col("limits"), col("price"), len(probabilities)
    )
    return binned.drop("limits")


def _contains_median() -> Column:
    """Check whether ranks ``below + 1`` to ``below + n`` include a median rank of ``total`` values."""
    n_below, total = col("below"), col("total")
    return (2 * n_below <= total) & (2 * (n_below + col("n")) >= total)
