"""Retrain as bars arrive and promote better models for use by the scoring stream."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from barcast.models.fitting import NoExamplesError
from barcast.models.registry import served_model_path
from barcast.plans.maintenance import refresh_features
from barcast.plans.model_selection import promote_if_better, retrain_and_promote
from barcast.schemas import UPDATES_SCHEMA
from barcast.sources.publishing import published
from barcast.sources.tables import append_batch
from barcast.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_feed,
)

logger = logging.getLogger(__name__)


def retrain_periodically(
    spark: SparkSession,
    feed: str,
    features_table: str,
    model_registry: str,
    output: str,
    every: int = 1,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the feed into ``features_table`` and train a challenger once per ``every`` batches.

    A challenger that outperforms the served model is promoted in the registry, where
    ``answer_with_served_model`` picks it up on its next batch; scoring never blocks on training.
    Challengers are saved under ``models`` in ``output``, and their comparison reports in the
    ``retrainings`` table.
    """

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        features = refresh_features(batch_df, features_table, f"{output}/quarantine")
        if (batch_id + 1) % every:
            return
        challenger_path = f"{output}/models/batch-{batch_id}"
        if published(spark, challenger_path).exists():
            report = promote_if_better(spark, model_registry, challenger_path)
        else:
            try:
                report = retrain_and_promote(features, model_registry, challenger_path)
            except NoExamplesError:
                logger.warning(
                    "batch %d: no examples yet, so the served model stays", batch_id
                )
                return
        served_model_col = lit(served_model_path(spark, model_registry))
        append_batch(
            report.withColumn("served_model", served_model_col),
            f"{output}/retrainings",
            batch_id,
        )

    return for_each_batch(
        read_feed(spark, feed, UPDATES_SCHEMA, pace), retrain, output, pace
    )
