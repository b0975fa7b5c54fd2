"""A model registry that tracks which stored model is being served.

A registry is a directory of numbered promotion records, each pointing to a model path. The latest
record is the active one. Models are immutable and each promotion is committed by an atomic rename,
so there is always exactly one complete model to serve. To roll back, promote an earlier model.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from barcast.models.forest import ModelError
from barcast.models.store import load_model
from barcast.sources.paths import SharedPath
from barcast.sources.publishing import publishing

_PROMOTION_FILE = "promotion.json"


def promote(spark: SparkSession, registry: str, model_path: str) -> None:
    """Verify that the model at ``model_path`` loads, then make it the served model."""
    load_model(spark, model_path)
    version = max(map(int, _list_promotions(spark, registry)), default=0) + 1
    with publishing(
        spark, f"{registry}/promotions/{version:06d}", overwrite=False
    ) as staging:
        (staging / _PROMOTION_FILE).write_json(
            {"model_path": str(SharedPath(spark, model_path))}
        )


def served_model_path(spark: SparkSession, registry: str) -> str:
    """Return the path of the most recently promoted model."""
    promotions = _list_promotions(spark, registry)
    if not promotions:
        raise ModelError(f"no model has been promoted in {registry}")
    promotion_file = SharedPath(
        spark, f"{registry}/promotions/{promotions[-1]}/{_PROMOTION_FILE}"
    )
    return promotion_file.read_json()["model_path"]


def _list_promotions(spark: SparkSession, registry: str) -> list[str]:
    names = SharedPath(spark, f"{registry}/promotions").child_names()
    return [name for name in names if name.isdigit()]
