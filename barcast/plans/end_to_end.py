"""Restartable end-to-end pipeline: ingestion, feature computation, training and scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barcast.plans.etl import publish_archive
from barcast.plans.scoring import score_table
from barcast.plans.training import train_volume_model
from barcast.schemas import WINDOW_SIZE
from barcast.sources.publishing import published
from barcast.sources.raw_files import read_lines
from barcast.sources.scratch import scratch_scope
from barcast.sources.tables import read_table


@scratch_scope()
def raw_files_to_responses(
    folders: Mapping[str, str],
    requests: DataFrame,
    output: str,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Load the raw files, train a model on them and score ``requests`` with the saved model.

    Use a separate ``output`` folder for each run. A stage's final output is published only when
    the stage completes, so resuming an interrupted run skips the completed stages.
    """
    spark = requests.sparkSession
    prices_table, features_table, model_path, responses_table = (
        f"{output}/{name}" for name in ("prices", "features", "model", "responses")
    )
    if not published(spark, prices_table).exists():
        publish_archive(read_lines(spark, folders), output, window)
    if not published(spark, model_path).exists():
        train_volume_model(spark, features_table, model_path)
    if not published(spark, responses_table).exists():
        return score_table(requests, model_path, responses_table)
    return read_table(spark, responses_table)
