"""Data quality checks for prices that would distort features or be excluded from training."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnull,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from barcast.functions.numbers import finite_or_null, is_infinite, is_missing
from barcast.operators.features import bar_order, filter_dated_bars, feature_windows
from barcast.operators.joins import join_lookup
from barcast.operators.rolling import RollingStatistic, rolling
from barcast.schemas import (
    BAR_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    SESSION_KEY,
    WINDOW_SIZE,
    get_sequence_column,
)
from barcast.sources.scratch import materialize


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule, identified by ``rule_name``."""
    sequence_column = get_sequence_column(bars)
    keyed = bars.withColumn("values", struct(*BAR_VALUES_SCHEMA.names))
    duplicates = materialize(
        bars.groupBy(*BAR_VALUES_SCHEMA.names)
        .agg(F.min(sequence_column).alias("first_copy"), count("*").alias("n"))
        .filter(col("n") > 1)
        .select(struct(*BAR_VALUES_SCHEMA.names).alias("values"), "first_copy")
    )
    rules = {
        "undated": isnull("trade_date"),
        "missing_value": _any(is_missing(name) for name in NUMERIC_COLUMNS),
        "infinite_value": _any(is_infinite(name) for name in NUMERIC_COLUMNS),
        "non_positive_price": _any(finite_or_null(name) <= 0 for name in PRICE_COLUMNS),
        "negative_volume": finite_or_null("volume") < 0,
        "high_below_low": finite_or_null("high_price") < finite_or_null("low_price"),
        "duplicate": col(sequence_column) > col("first_copy"),
    }
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        join_lookup(keyed, duplicates, ["values"], "left")
        .select(
            sequence_column, explode(violated_rules).alias("rule_name"), *SESSION_KEY
        )
        .filter(col("rule_name").isNotNull())
    )


def find_session_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps between an instrument's consecutive dates during which other instruments traded."""
    sessions = filter_dated_bars(bars).select(*SESSION_KEY)
    # At most one row per calendar day, so a single-partition window and a broadcast are both safe.
    calendar = (
        sessions.select("trade_date")
        .distinct()
        .withColumn(
            "session_no", row_number().over(Window.orderBy("trade_date")).cast("bigint")
        )
    )
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY).orderBy("session_no")
    return (
        sessions.distinct()
        .join(broadcast(calendar), "trade_date")
        .select(
            *INSTRUMENT_KEY,
            lag("trade_date").over(instrument_window).alias("date_before"),
            col("trade_date").alias("date_after"),
            (col("session_no") - lag("session_no").over(instrument_window) - 1).alias(
                "n_missing"
            ),
        )
        .filter(col("n_missing") > 0)
    )


def compute_feature_coverage(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Count each instrument's bars that become examples, and its excluded bars by reason."""
    # Use the mean as a cheaper proxy for the median: both are null for exactly the same frames.
    proxy_specs = {
        name: RollingStatistic("mean", spec.column, spec.rows)
        for name, spec in feature_windows(window).items()
    }
    is_example = ~_any(isnull(name) for name in FEATURE_COLUMNS)
    example_date = when(is_example, col("trade_date"))
    n_dated = count("trade_date")
    n_warm_up = least(n_dated, lit(window - 1))
    return (
        rolling(bars, proxy_specs, INSTRUMENT_KEY, bar_order(bars))
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            count("*").alias("n_bars"),
            (count("*") - n_dated).alias("n_undated"),
            n_warm_up.alias("n_warm_up"),
            (n_dated - n_warm_up - count(example_date)).alias("n_blanked"),
            count(example_date).alias("n_examples"),
            F.min(example_date).alias("first_example_date"),
            F.max(example_date).alias("last_example_date"),
        )
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
