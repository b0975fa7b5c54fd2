"""Access to the seven input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast import schemas

TABLES = {
    "price_lines": schemas.LINES_SCHEMA,
    "resent_lines": schemas.LINES_SCHEMA,
    "price_bars": schemas.BARS_SCHEMA,
    "bar_updates": schemas.UPDATES_SCHEMA,
    "api_requests": schemas.REQUESTS_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
    "forest_nodes": schemas.FOREST_NODES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )
