"""Reconcile a stored features table against its expected contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct, when

from barcast.functions.numbers import is_finite
from barcast.operators.updates import ROW_KEY
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY, NUMERIC_COLUMNS

TOLERANCE = 1e-9


def find_discrepancies(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each mismatched row with its ``finding`` and its stored and expected features.

    A row is ``missing`` if only expected, ``left_over`` if only stored, and ``stale`` if a value
    differs. Null equals null and NaN equals NaN; features may differ by a relative ``TOLERANCE``.
    """
    values = struct("symbol", "trade_date", *NUMERIC_COLUMNS).alias("values")
    stored_row = col("have")
    expected_row = col("want")
    joined = stored.select(
        *ROW_KEY, struct(values, *FEATURE_COLUMNS).alias("have")
    ).join(
        expected.select(*ROW_KEY, struct(values, *FEATURE_COLUMNS).alias("want")),
        list(ROW_KEY),
        "full",
    )
    avg, median = FEATURE_COLUMNS
    features_match = _is_close(stored_row[avg], expected_row[avg]) & _is_close(
        stored_row[median], expected_row[median]
    )
    finding = (
        when(stored_row.isNull(), "missing")
        .when(expected_row.isNull(), "left_over")
        .when(
            (stored_row["values"] != expected_row["values"]) | ~features_match, "stale"
        )
    )
    return joined.select(
        "origin",
        "row_id",
        *INSTRUMENT_KEY,
        coalesce(expected_row, stored_row)["values"]["trade_date"].alias("trade_date"),
        finding.alias("finding"),
        stored_row[avg].alias("stored_avg"),
        expected_row[avg].alias("expected_avg"),
        stored_row[median].alias("stored_med"),
        expected_row[median].alias("expected_med"),
    ).filter(isnotnull("finding"))


def _is_close(a: Column, b: Column) -> Column:
    within_tolerance = F.abs(a - b) <= TOLERANCE * greatest(
        lit(1.0), F.abs(a), F.abs(b)
    )
    return a.eqNullSafe(b) | coalesce(is_finite(a - b) & within_tolerance, lit(False))
