"""Request traffic metrics: input drift, hourly volume and most frequent inputs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, log

from barcast.operators.ranks import QuantileBuckets
from barcast.operators.rows import aggregate_to_rows
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.scratch import materialize

# Additive smoothing applied to every bin count to avoid log(0) for empty bins.
SMOOTHING = 0.5


def compute_input_drift(
    valid_requests: DataFrame, examples: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of the requests per day and feature.

    ``examples`` is the reference distribution, and its exact quantiles are the bin edges.
    ``psi`` is null if there are no examples.
    """
    buckets = QuantileBuckets(
        materialize(examples.select(*FEATURE_COLUMNS)), FEATURE_COLUMNS
    )
    psi_by_feature = dict.fromkeys(FEATURE_COLUMNS, lit(None).cast("double"))
    if buckets.n_rows:
        positions = [-(-k * buckets.n_rows // n_bins) for k in range(1, n_bins)]
        for name, edges in buckets.values_at(positions).items():
            observed = [
                0,
                *(count_if(col(name) <= edge.value) for edge in edges),
                count("*"),
            ]
            expected = [0, *(edge.at_most for edge in edges), buckets.n_rows]
            proportions = zip(_bin_proportions(observed), _bin_proportions(expected))
            psi_by_feature[name] = sum((p - q) * log(p / q) for p, q in proportions)

    metrics = {
        name: {"n_requests": count("*"), "psi": psi}
        for name, psi in psi_by_feature.items()
    }
    dated_requests = valid_requests.withColumn(
        "request_date", col("received_at").cast("date")
    )
    return aggregate_to_rows(
        dated_requests, "feature_name", metrics, per=["request_date"]
    )


def aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate request counts by type and the mean and max prediction per ``hour_start``."""
    return requests.groupBy("hour_start").agg(
        count("*").alias("n_requests"),
        count_if(col("route") == "health").alias("n_health"),
        count("prediction").alias("n_scored"),
        count_if((col("route") == "predict") & isnull("prediction")).alias(
            "n_rejected"
        ),
        avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
    )


def find_frequent_inputs(
    valid_requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return input pairs found in at least ``min_share`` of valid requests, with exact counts."""
    counts = materialize(
        valid_requests.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("n_requests"))
    )
    n_valid = counts.agg(F.sum("n_requests")).scalar()
    return counts.withColumn("n_valid", n_valid).filter(
        col("n_requests") / col("n_valid") >= min_share
    )


def _bin_proportions(cumulative_counts: Sequence[Column | int]) -> list[Column | float]:
    """Convert cumulative counts, running from 0 to the total, to smoothed bin proportions."""
    total = cumulative_counts[-1] + (len(cumulative_counts) - 1) * SMOOTHING
    return [
        (upper - lower + SMOOTHING) / total
        for lower, upper in pairwise(cumulative_counts)
    ]
