"""Run a job on your own paths, or a query on a data directory.

Each job's options are generated from its function signature, so the two stay in sync. DataFrame
parameters are passed as table paths.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.models import registry
from barcast.plans import (
    end_to_end,
    etl,
    exports,
    maintenance,
    model_selection,
    restore,
    scoring,
    training,
)
from barcast.queries import all_queries
from barcast.sources import tables
from barcast.streaming import features, prices, retraining, serving

JOBS = (
    restore.restore_files,
    etl.build_prices,
    etl.build_features,
    etl.run_archive_etl,
    etl.reload_resent_files,
    etl.run_archive_upkeep,
    exports.export_series_csv,
    exports.export_merged_csv,
    exports.csv_to_parquet,
    maintenance.import_bars,
    maintenance.upsert_prices,
    maintenance.refresh_features,
    maintenance.backfill_features,
    maintenance.reconcile_features,
    tables.compact_table,
    training.train_volume_model,
    training.train_per_asset_class,
    training.train_forecast_model,
    training.predict_holdout,
    training.fit_final_model,
    model_selection.tune_forest,
    model_selection.walk_forward_backtest,
    model_selection.boost_volume_model,
    model_selection.refresh_leaf_values,
    model_selection.select_forest_trees,
    model_selection.retrain_and_promote,
    registry.promote,
    scoring.score_table,
    scoring.export_json_responses,
    scoring.rescore,
    scoring.replay_service_log,
    scoring.predict_history,
    end_to_end.raw_files_to_responses,
    prices.ingest_files,
    prices.upsert_feed,
    prices.merge_files_and_feed,
    features.rolling_features,
    features.monitor_errors,
    features.latest_predictions,
    serving.answer_requests,
    serving.answer_with_served_model,
    serving.answer_with_reloads,
    serving.monitor_requests,
    retraining.retrain_periodically,
)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a query on a data directory and write the result if an output path is given."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"no query is named {name}; choose from: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return result if output is None else tables.write_table(result, output)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"barcast {job.__name__}").getOrCreate()
    result = _call_with_options(job, spark, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (query, *JOBS):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=description
        )
        command.set_defaults(job=job)
        _add_options(command, job)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(type_hints[name]):
            _add_options(command, type_hints[name])
        elif type_hints[name] is not SparkSession:
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            command.add_argument(
                f"--{_to_kebab_case(name)}",
                **kwargs,
                **_get_argument_spec(type_hints[name]),
            )


def _get_argument_spec(type_hint: Any) -> dict[str, Any]:
    return {
        bool: {"action": argparse.BooleanOptionalAction},
        int: {"type": int, "metavar": "N"},
        int | None: {"type": int, "metavar": "N"},
        Sequence[int]: {"type": int, "nargs": "+", "metavar": "N"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        DataFrame: {"metavar": "TABLE"},
        Mapping[str, str]: {"nargs": "+", "metavar": "CLASS=FOLDER"},
    }.get(type_hint, {})


def _call_with_options(
    function: Callable, spark: SparkSession, options: Mapping[str, Any]
) -> Any:
    type_hints = typing.get_type_hints(function)

    def resolve_argument(name: str) -> Any:
        if type_hints[name] is SparkSession:
            return spark
        if type_hints[name] is DataFrame:
            return tables.read_table(spark, options[name])
        if type_hints[name] == Mapping[str, str]:
            return dict(pair.split("=", 1) for pair in options[name])
        if dataclasses.is_dataclass(type_hints[name]):
            return _call_with_options(type_hints[name], spark, options)
        return options[name]

    return function(
        **{
            name: resolve_argument(name)
            for name in inspect.signature(function).parameters
        }
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
