"""Rolling features: moving average of volume and rolling median of adjusted close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, try_divide

from barcast.functions.numbers import finite_or_null
from barcast.operators.rolling import (
    RollingStatistic,
    rolling,
    rolling_mean,
    rolling_bounded,
)
from barcast.operators.rows import top_n_per_key
from barcast.schemas import (
    FEATURE_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    WINDOW_SIZE,
    SchemaError,
    require_columns,
    get_sequence_column,
)

# Sorting is faster with the high-cardinality column first.
_BY_INSTRUMENT = ("series", "security_name")


def feature_windows(window: int = WINDOW_SIZE) -> dict[str, RollingStatistic]:
    """Map each feature column to its rolling statistic."""
    return {
        "vol_moving_avg": RollingStatistic("mean", "volume", window),
        "adj_close_rolling_med": RollingStatistic("median", "adj_close", window),
    }


def bar_order(bars: DataFrame) -> list[str]:
    """Return the sort columns for an instrument's bars: trade date, then load order."""
    return ["trade_date", get_sequence_column(bars)]


def filter_dated_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a non-null trade date."""
    return bars.filter(col("trade_date").isNotNull())


def with_features(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Add both features over each instrument's last ``window`` bars; undated bars get nulls."""
    features = rolling(bars, feature_windows(window), _BY_INSTRUMENT, bar_order(bars))
    return _with_window_metadata(features, window, by_date=True)


def with_file_order_features(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Add both features in file order, ignoring dates, and replace ``line_id`` with ``row_no``."""
    statistics = feature_windows(window)
    features = rolling(
        bars, statistics, _BY_INSTRUMENT, ["line_id"], row_number="row_no"
    )
    return _with_window_metadata(features.drop("line_id"), window, by_date=False)


def get_window_metadata(
    features: DataFrame, window: int | None, table_name: str
) -> tuple[int, bool]:
    """Return a features table's window size and whether its windows are ordered by date.

    Both are stored in the feature columns' metadata, which Parquet preserves. Raises
    ``SchemaError`` if ``window`` is given and differs from the stored size.
    """
    require_columns(features, FEATURE_VALUES_SCHEMA, table_name)
    metadata = (
        features.schema[FEATURE_COLUMNS[0]].metadata
        | features.schema[FEATURE_COLUMNS[1]].metadata
    )
    window_size = metadata.get("window", window or WINDOW_SIZE)
    if window not in (None, window_size):
        raise SchemaError(
            f"{table_name}: its windows have {window_size} bars, not {window}"
        )
    return window_size, metadata.get("by_date", True)


def require_date_windows(
    features: DataFrame, window: int | None, table_name: str
) -> int:
    """Validate that the windows are date-ordered, as updates require, and return their size."""
    window_size, by_date = get_window_metadata(features, window, table_name)
    if not by_date:
        raise SchemaError(
            f"{table_name}: its windows follow file order; build it by date to update it"
        )
    return window_size


def with_multi_window_features(
    bars: DataFrame, window_sizes: Sequence[int] = (5, 63, 252)
) -> DataFrame:
    """Add ``vol_avg_N`` and ``adj_med_N`` per window size (default: a week, a quarter and a year)."""
    statistics = {}
    for size in window_sizes:
        statistics[f"vol_avg_{size}"], statistics[f"adj_med_{size}"] = feature_windows(
            size
        ).values()
    return rolling(bars, statistics, _BY_INSTRUMENT, bar_order(bars))


def latest_features(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Return each instrument's latest dated bar with its features, shuffling only recent bars."""
    order_cols = bar_order(bars)
    recent_bars = top_n_per_key(
        filter_dated_bars(bars),
        _BY_INSTRUMENT,
        [desc(c) for c in order_cols],
        window,
        "age",
    )
    features = rolling_bounded(
        recent_bars, feature_windows(window), _BY_INSTRUMENT, order_cols
    )
    return features.filter(col("age") == 1).drop("age")


def session_features(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Deduplicate to the last loaded bar per session, then compute both features."""
    sessions = _last_bar_per_session(bars, "adj_close", "volume")
    return rolling_bounded(
        sessions, feature_windows(window), _BY_INSTRUMENT, ["trade_date"]
    )


def symbol_volume_average(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Sum volume across share classes per symbol and session, and add its moving average."""
    symbol_volumes = (
        _last_bar_per_session(bars, "symbol", "volume")
        .groupBy("security_name", "symbol", "trade_date")
        .agg(
            count("*").alias("n_series"),
            F.sum(finite_or_null("volume")).alias("total_volume"),
        )
    )
    statistics = {"vol_moving_avg": RollingStatistic("mean", "total_volume", window)}
    return rolling_bounded(
        symbol_volumes, statistics, ["symbol", "security_name"], ["trade_date"]
    )


def unusual_volume(
    bars: DataFrame, top: int = 10, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return each session's ``top`` instruments by the ``ratio`` of volume to its moving average."""
    order_cols = bar_order(bars)
    averages = rolling_mean(
        bars, "volume", "vol_moving_avg", _BY_INSTRUMENT, order_cols, window
    )
    ratios = averages.filter(col("vol_moving_avg") > 0).withColumn(
        "ratio", try_divide("volume", "vol_moving_avg")
    )
    rank_order = [desc("ratio"), get_sequence_column(bars)]
    per_instrument = top_n_per_key(ratios, ["trade_date", *INSTRUMENT_KEY], rank_order)
    return top_n_per_key(per_instrument, ["trade_date"], rank_order, top, "place")


def _with_window_metadata(features: DataFrame, window: int, by_date: bool) -> DataFrame:
    for name in FEATURE_COLUMNS:
        features = features.withMetadata(name, {"window": window, "by_date": by_date})
    return features


def _last_bar_per_session(bars: DataFrame, *columns: str) -> DataFrame:
    sequence_col = get_sequence_column(bars)
    return (
        filter_dated_bars(bars)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max(sequence_col).alias(sequence_col),
            count("*").alias("n_bars"),
            *(max_by(name, sequence_col).alias(name) for name in columns),
        )
    )
