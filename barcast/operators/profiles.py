"""Descriptive statistics for profiling prices, features and examples before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from barcast.functions.numbers import finite_or_null, is_infinite, is_missing
from barcast.operators.examples import example_random_value
from barcast.operators.features import filter_dated_bars
from barcast.operators.ranks import QuantileBuckets
from barcast.operators.rows import aggregate_to_rows
from barcast.schemas import FEATURE_COLUMNS, NUMERIC_COLUMNS
from barcast.sources.scratch import materialize

# Sketch sizes: about 0.4% standard error for distinct counts, and 0.2% rank error for medians.
DISTINCT_SKETCH_BITS = 16
MEDIAN_SKETCH_SIZE = 2000


def profile_numeric_columns(features: DataFrame) -> DataFrame:
    """Return missing, infinite and finite counts and summary statistics per asset class and column."""
    finite_value = finite_or_null("value")
    return (
        features.unpivot(
            "security_name",
            [*NUMERIC_COLUMNS, *FEATURE_COLUMNS],
            "column_name",
            "value",
        )
        .groupBy("security_name", "column_name")
        .agg(
            count_if(is_missing("value")).alias("n_missing"),
            count_if(is_infinite("value")).alias("n_infinite"),
            count(finite_value).alias("n_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_pop(finite_value).alias("stddev_value"),
        )
    )


def compute_feature_correlations(examples: DataFrame) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with the label."""
    values = materialize(
        examples.select(
            *FEATURE_COLUMNS, "label", example_random_value(examples).alias("draw")
        )
    )
    ranked = QuantileBuckets(values, [*FEATURE_COLUMNS, "label"]).with_mean_ranks(
        "draw"
    )
    aggregations = {
        name: {
            "n_examples": count("*"),
            "pearson": safe_correlation(name, "label"),
            "spearman": safe_correlation(f"{name}_rank", "label_rank"),
        }
        for name in FEATURE_COLUMNS
    }
    return aggregate_to_rows(ranked, "feature_name", aggregations)


def safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation; a constant column yields null instead of an error or noise."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def compute_split_candidates(examples: DataFrame, n_bins: int = 32) -> DataFrame:
    """Compute each feature's cut points for ``n_bins`` approximately equal-frequency bins."""
    probabilities = [cut_no / n_bins for cut_no in range(1, n_bins)]
    aggregations = {
        name: {"n_examples": count("*"), "cuts": percentile_approx(name, probabilities)}
        for name in FEATURE_COLUMNS
    }
    return (
        aggregate_to_rows(examples, "feature_name", aggregations)
        .select(
            "feature_name", "n_examples", posexplode("cuts").alias("index", "cut_value")
        )
        .select(
            "feature_name",
            (col("index") + 1).alias("cut_no"),
            "n_examples",
            "cut_value",
        )
    )


def summarize_archive(bars: DataFrame) -> DataFrame:
    """Count bars and estimate distinct instruments and median volume by month, by year and overall.

    Sketches are built once per month, then merged for the yearly and overall totals.
    """
    monthly_sketches = (
        filter_dated_bars(bars)
        .groupBy("security_name", trunc("trade_date", "month").alias("month"))
        .agg(
            count("*").alias("n_bars"),
            count(finite_or_null("volume")).alias("n_volumes"),
            hll_sketch_agg(xxhash64("series"), DISTINCT_SKETCH_BITS).alias(
                "instruments"
            ),
            kll_sketch_agg_double(finite_or_null("volume"), MEDIAN_SKETCH_SIZE).alias(
                "volumes"
            ),
        )
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    volume_sketch = kll_merge_agg_double("volumes", MEDIAN_SKETCH_SIZE)
    median = when(
        F.sum("n_volumes") > 0, kll_sketch_get_quantile_double(volume_sketch, lit(0.5))
    )
    return (
        monthly_sketches.withColumn("period_name", explode(array(*periods)))
        .groupBy("security_name", "period_name")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            hll_sketch_estimate(hll_union_agg("instruments")).alias("n_instruments"),
            median.alias("median_volume"),
        )
    )
