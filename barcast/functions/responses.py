"""JSON response bodies for prediction requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, to_json, when


def response_json(prediction: Column, *passthrough_cols: str) -> Column:
    """Build ``{"predictions":[[x]]}`` with ``passthrough_cols`` first; null if no prediction."""
    body = struct(*passthrough_cols, array(array(prediction)).alias("predictions"))
    return when(prediction.isNotNull(), to_json(body))
