"""Numeric column helpers for handling null, NaN and infinity and validating numeric strings."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnan,
    isnull,
    lit,
    nanvl,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

# Spark's cast also accepts formats such as "7.5d" and "0x1p3", so strings are validated first.
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INFINITY = r"[+-]?(?i:infinity|inf)"
NOT_A_NUMBER = r"[+-]?(?i:nan)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_spelled_as(text: Column, *patterns: str) -> Column:
    """Check whether the text fully matches any of the patterns, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+(?:{'|'.join(patterns)}) *+\z")


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite; null for null.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def is_infinite(value: Column | str) -> Column:
    """Check whether the value is positive or negative infinity; null for null."""
    return F.abs(value) == math.inf


def is_missing(value: Column | str) -> Column:
    """Check whether the value is null or NaN."""
    return isnull(value) | isnan(value)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return nanvl(value, lit(None))


def constant_array(values: Iterable[float]) -> Column:
    """Build a double array from one string literal, since ``lit`` makes a JVM call per element."""
    text = ",".join(repr(float(value)) for value in values)
    return split(lit(text), ",").cast("array<double>")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
