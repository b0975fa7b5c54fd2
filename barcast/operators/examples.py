"""Training example preparation, train/test splitting and fold assignment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from barcast.functions.numbers import is_finite, deterministic_uniform
from barcast.functions.times import start_of_day
from barcast.operators.blocks import Blocks
from barcast.operators.features import bar_order, filter_dated_bars, feature_windows
from barcast.operators.rolling import rolling_bounded
from barcast.schemas import (
    FEATURE_COLUMNS,
    INSTRUMENT_KEY,
    SESSION_KEY,
    WINDOW_SIZE,
    get_sequence_column,
)

SEED = 42
TRAIN_PERCENT = 80
TRAINING_COLUMNS = (*FEATURE_COLUMNS, "trade_date", "volume")


def select_training_columns(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the training columns."""
    return features.select(*keep, *TRAINING_COLUMNS)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in ``columns``, ignoring missing values in other columns."""
    return df.dropna(subset=list(columns))


def label_target(df: DataFrame, target_col: str = "volume") -> DataFrame:
    """Rename the target column to ``label``."""
    return df.withColumnRenamed(target_col, "label")


def assemble_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add the MLlib ``features`` vector; null or NaN inputs raise an error."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def prepare_examples(features: DataFrame) -> DataFrame:
    """Return the complete rows with their ID columns, date, both features and ``label``."""
    id_cols = [get_sequence_column(features), *INSTRUMENT_KEY]
    return label_target(drop_incomplete(select_training_columns(features, id_cols)))


def training_set(features: DataFrame) -> DataFrame:
    """Return the examples as labelled feature arrays for use outside MLlib."""
    return assemble_features(prepare_examples(features)).select(
        get_sequence_column(features),
        start_of_day(col("trade_date")).alias("trade_time"),
        vector_to_array(col("features")).alias("features"),
        "label",
    )


def next_bar_examples(bars: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Label each bar's features with the next bar's volume, dated by ``target_date``.

    This avoids the target leakage of standard examples, whose moving average includes their own
    label. Feature computation and label alignment share one shuffle.
    """
    order_cols = bar_order(bars)
    blocks = Blocks(
        filter_dated_bars(bars), INSTRUMENT_KEY, order_cols, lookback=window
    )
    features = rolling_bounded(
        blocks.rows, feature_windows(window), blocks.partition, order_cols
    )
    lag_cols = [get_sequence_column(bars), *FEATURE_COLUMNS]
    lagged = features.withColumns(
        {name: lag(name).over(blocks.window) for name in lag_cols}
    )
    valid_rows = drop_incomplete(blocks.finish(lagged)).filter(is_finite("volume"))
    return label_target(valid_rows).select(
        *lag_cols, col("trade_date").alias("target_date"), "label"
    )


def example_random_value(examples: DataFrame, seed: int = SEED) -> Column:
    """Return a deterministic random number in [0, 1) per example, independent of features and label."""
    return deterministic_uniform(seed, *SESSION_KEY, get_sequence_column(examples))


def with_train_test_split(
    examples: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column assigning each example to ``train`` or ``test``.

    Unlike ``randomSplit``, this needs no sort and gives the same split under any partitioning.
    """
    is_training = example_random_value(examples, seed) < train_percent / 100
    return examples.withColumn("side", when(is_training, "train").otherwise("test"))


def with_fold(examples: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold_no``, sampled uniformly from 1 to ``n_folds``."""
    return examples.withColumn(
        "fold_no", (example_random_value(examples, seed) * n_folds).cast("int") + 1
    )


def cut_off_date(
    examples: DataFrame,
    date_col: str = "trade_date",
    train_percent: int = TRAIN_PERCENT,
) -> date | None:
    """Return the earliest date with at least ``train_percent`` of the examples on or before it."""
    # The unpartitioned windows only process one row per calendar day.
    cumulative_count = F.sum("count").over(Window.orderBy(date_col))
    total = F.sum("count").over(Window.partitionBy())
    daily_counts = examples.groupBy(date_col).count()
    flagged_dates = daily_counts.withColumn(
        "is_enough", cumulative_count * 100 >= total * train_percent
    )
    return flagged_dates.filter(col("is_enough")).agg(F.min(date_col)).first()[0]
