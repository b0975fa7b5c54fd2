"""Queries that build and analyze the rolling features and their variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import calendar_windows, features, profiles, quality
from barcast.operators.point_in_time import compute_point_in_time_features
from barcast.operators.rolling import rolling_mean, rolling_median
from barcast.plans import etl, maintenance
from barcast.queries import inputs
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    METADATA_COLUMNS,
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    WINDOW_SIZE,
)
from barcast.sources.dataset import table_path
from barcast.sources.tables import read_table

_ORDER = ["trade_date", "bar_id"]


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the features table, with both 30-bar features for every bar."""
    prices = read_table(spark, table_path(data_dir, "price_bars"))
    return etl.build_features(prices, inputs.new_path(spark, "features"))


def vol_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar moving average of volume for each bar."""
    bars = inputs.bars(spark, data_dir).select("bar_id", *SESSION_KEY, "volume")
    return rolling_mean(
        bars, "volume", "vol_moving_avg", INSTRUMENT_KEY, _ORDER, WINDOW_SIZE
    )


def adj_close_rolling_med(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar rolling median of adjusted close for each bar."""
    bars = inputs.bars(spark, data_dir).select("bar_id", *SESSION_KEY, "adj_close")
    return rolling_median(
        bars, "adj_close", "adj_close_rolling_med", INSTRUMENT_KEY, _ORDER, WINDOW_SIZE
    )


def features_for_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2024, 10, 31),
) -> DataFrame:
    """Backfill a features table for the given date range and return the features."""
    features_path = inputs.new_path(spark, "features")
    backfilled = maintenance.backfill_features(
        inputs.bars(spark, data_dir), features_path, start_date, end_date
    )
    return backfilled.select("bar_id", *SESSION_KEY, *FEATURE_COLUMNS)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to the features table, recomputing only the affected windows."""
    features_path = inputs.create_bars_table(
        inputs.features(spark, data_dir), "features"
    )
    return maintenance.refresh_features(
        inputs.load_updates(spark, data_dir), features_path
    ).drop(*METADATA_COLUMNS)


def reconcile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price updates without refreshing the features table and report the discrepancies."""
    prices_path = inputs.create_bars_table(inputs.bars(spark, data_dir), "prices")
    features_path = inputs.new_path(spark, "features")
    etl.build_features(read_table(spark, prices_path), features_path)
    maintenance.upsert_prices(inputs.load_updates(spark, data_dir), prices_path)
    return maintenance.reconcile_features(spark, prices_path, features_path)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest features as of the end of each day in the update feed."""
    return compute_point_in_time_features(
        inputs.bars(spark, data_dir), inputs.load_updates(spark, data_dir)
    )


def multi_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both features over windows of one trading week, quarter and year."""
    bars = inputs.bars(spark, data_dir).select(
        "bar_id", *SESSION_KEY, "adj_close", "volume"
    )
    return features.with_multi_window_features(bars).drop(*BAR_VALUES_SCHEMA.names)


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both features over a window of 30 calendar days."""
    return calendar_windows.calendar_day_features(inputs.bars(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one bar per session and compute both features over 30 sessions."""
    return features.session_features(inputs.bars(spark, data_dir))


def symbol_volume_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-session moving average of each symbol's total volume across share classes."""
    return features.symbol_volume_average(inputs.bars(spark, data_dir))


def unusual_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten instruments per session by ratio of volume to its moving average."""
    return features.unusual_volume(inputs.bars(spark, data_dir)).select(
        "trade_date",
        "place",
        "bar_id",
        *INSTRUMENT_KEY,
        "volume",
        "vol_moving_avg",
        "ratio",
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's training examples and its excluded bars by reason."""
    return quality.compute_feature_coverage(inputs.bars(spark, data_dir))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the features table per asset class."""
    return profiles.profile_numeric_columns(inputs.features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlations with volume."""
    return profiles.compute_feature_correlations(inputs.examples(spark, data_dir))
