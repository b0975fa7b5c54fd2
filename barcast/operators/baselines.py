"""Per-instrument least-squares volume models, used as baselines for the global forest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from barcast.functions.errors import mae
from barcast.operators.joins import join_lookup
from barcast.operators.profiles import safe_correlation
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY
from barcast.sources.scratch import materialize

MIN_EXAMPLES = 30
MAX_SQUARED_CORRELATION = 0.999


def fit_instrument_baselines(examples: DataFrame) -> DataFrame:
    """Fit a linear regression on both features per instrument; return its coefficients and MAE.

    The normal equations are solved from means and covariances, which support partial aggregation,
    so no task has to hold all rows of an instrument. Coefficients are null if there are too few
    examples or the fit is degenerate (e.g. collinear features).
    """
    training_df = materialize(
        examples.select(*INSTRUMENT_KEY, *FEATURE_COLUMNS, "label")
    )
    coefficients_df = materialize(_fit_least_squares(training_df))
    prediction = (
        col("intercept")
        + col("volume_weight") * col("vol_moving_avg")
        + col("price_weight") * col("adj_close_rolling_med")
    )
    joined_df = join_lookup(training_df, coefficients_df, INSTRUMENT_KEY)
    return joined_df.groupBy(*coefficients_df.columns).agg(mae(prediction).alias("mae"))


def _fit_least_squares(examples: DataFrame) -> DataFrame:
    volume, price = FEATURE_COLUMNS
    feature_corr = safe_correlation(volume, price)
    can_fit = (count("*") >= MIN_EXAMPLES) & (
        feature_corr**2 <= MAX_SQUARED_CORRELATION
    )

    def compute_weight(feature: str, other: str) -> Column:
        adjusted_corr = safe_correlation(
            feature, "label"
        ) - feature_corr * safe_correlation(other, "label")
        scale = stddev_pop("label") / stddev_pop(feature)
        return when(can_fit, adjusted_corr / (1 - feature_corr**2) * scale)

    volume_weight = compute_weight(volume, price)
    price_weight = compute_weight(price, volume)
    intercept = avg("label") - volume_weight * avg(volume) - price_weight * avg(price)
    return examples.groupBy(*INSTRUMENT_KEY).agg(
        count("*").alias("n_examples"),
        intercept.alias("intercept"),
        volume_weight.alias("volume_weight"),
        price_weight.alias("price_weight"),
    )
