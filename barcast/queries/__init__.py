"""Entry points for running every job and report against a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that publish output
write to a new folder under ``spark.checkpoint.dir``, which lasts for the application's lifetime.

The ``<area>_sql`` modules provide equivalent DuckDB queries for results that can be expressed in
SQL. The tests compare the two implementations.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = ("ingest", "prices", "features", "training", "evaluation", "serving", "streams")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every module in ``AREAS``, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
