"""Shared helpers that load and prepare query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.models import catalog, store
from barcast.models.forest import Forest
from barcast.operators import requests
from barcast.operators.examples import prepare_examples
from barcast.operators.features import with_features
from barcast.operators.ingest import tag_asset_class
from barcast.plans.maintenance import import_bars
from barcast.plans.restore import restore_files
from barcast.sources.dataset import load
from barcast.sources.scratch import new_folder


def new_path(spark: SparkSession, name: str) -> str:
    """Return an output path that does not exist yet."""
    return f"{new_folder(spark, 'output')}/{name}"


def lines(spark: SparkSession, data_dir: str, table: str = "price_lines") -> DataFrame:
    """Load a delivery's archived lines and tag them with their asset class."""
    return tag_asset_class(load(spark, data_dir, table))


def restore_raw_folders(
    spark: SparkSession, data_dir: str, table: str = "price_lines"
) -> dict[str, str]:
    """Restore an archived delivery to one folder of CSV files per asset class."""
    return restore_files(load(spark, data_dir, table), new_path(spark, "archive"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "price_bars")


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bar_updates")


def create_bars_table(bars: DataFrame, name: str) -> str:
    """Write ``bars`` to a new table that supports upserts and return its path."""
    path = new_path(bars.sparkSession, name)
    import_bars(bars, path)
    return path


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_features(bars(spark, data_dir))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(features(spark, data_dir))


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "api_requests")


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_valid_requests(load_request_log(spark, data_dir))


def load_catalog_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "saved_models"), load(spark, data_dir, "forest_nodes")


def load_startup_model(spark: SparkSession, data_dir: str) -> Forest:
    return catalog.load_startup_forest(load(spark, data_dir, "forest_nodes"))


def deploy_model(spark: SparkSession, forest: Forest, name: str) -> str:
    """Save a catalog model where the scoring jobs can load it and return its path."""
    path = new_path(spark, name)
    store.save_model(spark, forest, path)
    return path


def startup_model_path(spark: SparkSession, data_dir: str) -> str:
    return deploy_model(spark, load_startup_model(spark, data_dir), "startup")
