"""Error metrics as aggregate expressions, so that several can be computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from barcast.functions.numbers import as_column


def absolute_error(
    prediction: Column | str = "prediction", label: str = "label"
) -> Column:
    return F.abs(as_column(prediction) - col(label))


def mae(prediction: Column | str = "prediction", label: str = "label") -> Column:
    """Compute the mean absolute error over rows that have a prediction."""
    return avg(absolute_error(prediction, label))


def mse(prediction: Column | str = "prediction", label: str = "label") -> Column:
    """Compute the mean squared error over rows that have a prediction."""
    error = absolute_error(prediction, label)
    return avg(error * error)
