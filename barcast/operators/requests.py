"""Parse, validate and score requests from the scoring service's log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, isnull, lit, nullif, when

from barcast.functions import numbers, urls
from barcast.functions.responses import response_json
from barcast.models.forest import Forest
from barcast.models.scoring import with_prediction
from barcast.operators.rows import with_columns_once
from barcast.schemas import FEATURE_COLUMNS, REQUESTS_SCHEMA, require_columns

# Map the service's URL paths and query parameters to their routes.
ROUTES = {
    "/": "health",
    "/health": "health",
    "/predict": "predict",
    "/loadNewModel": "reload",
}
PARAMETERS = dict.fromkeys(FEATURE_COLUMNS, "predict") | {"modelPath": "reload"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each logged request into its ``route``, both features, ``error`` and ``model_path``.

    ``error`` describes the first invalid input of a prediction request: ``missing``, ``not_finite``
    or ``not_a_number``.
    """
    require_columns(requests, REQUESTS_SCHEMA, "the request log")
    decoded = _with_decoded_parameters(requests)
    features = {
        name: _parse_finite_decimal(col(f"{name}_text")) for name in FEATURE_COLUMNS
    }
    errors = [
        when(isnull(name), _parameter_error(col(f"{name}_text")))
        for name in FEATURE_COLUMNS
    ]
    return with_columns_once(decoded, features).select(
        "request_id",
        "received_at",
        "route",
        *FEATURE_COLUMNS,
        when(col("route") == "predict", coalesce(*errors)).alias("error"),
        nullif("modelPath_text", lit("")).alias("model_path"),
    )


def get_prediction_requests(requests: DataFrame) -> DataFrame:
    """Return all parsed prediction requests, including invalid and duplicate ones."""
    return (
        parse_requests(requests)
        .filter(col("route") == "predict")
        .drop("route", "model_path")
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid prediction requests, deduplicated by ``request_id``."""
    valid_requests = (
        get_prediction_requests(requests)
        .dropna(subset=list(FEATURE_COLUMNS))
        .drop("error")
    )
    return valid_requests.dropDuplicates(["request_id"])


def score_requests(requests: DataFrame, forest: Forest) -> DataFrame:
    """Return each prediction request with its inputs and either a ``prediction`` or an ``error``."""
    scored = with_prediction(get_prediction_requests(requests), forest)
    return scored.select("request_id", *FEATURE_COLUMNS, "prediction", "error")


def format_responses(scored: DataFrame, echo_inputs: bool = False) -> DataFrame:
    """Add the JSON ``response``, optionally including the request id and inputs."""
    echo_columns = ("request_id", *FEATURE_COLUMNS) if echo_inputs else ()
    return scored.withColumn(
        "response", response_json(col("prediction"), *echo_columns)
    )


def _with_decoded_parameters(requests: DataFrame) -> DataFrame:
    """Add ``route`` and a decoded ``<name>_text`` column for each of that route's parameters."""
    url = col("url")
    route_map = create_map(*(lit(text) for pair in ROUTES.items() for text in pair))
    route = coalesce(route_map[urls.url_path(url)], lit("other"))
    routed = with_columns_once(requests, {"route": route, "query": urls.url_query(url)})
    raw_params = {
        name: when(col("route") == param_route, urls.find_parameter(col("query"), name))
        for name, param_route in PARAMETERS.items()
    }
    decoded_params = {
        f"{name}_text": urls.decode_parameter_value(col(name)) for name in PARAMETERS
    }
    return with_columns_once(with_columns_once(routed, raw_params), decoded_params)


def _parse_finite_decimal(text: Column) -> Column:
    is_decimal = numbers.is_spelled_as(text, numbers.DECIMAL)
    return when(is_decimal, numbers.finite_or_null(text.try_cast("double")))


def _parameter_error(text: Column) -> Column:
    """Return the error code for an unparsed parameter; a well-formed decimal must have overflowed."""
    numeric_patterns = numbers.DECIMAL, numbers.INFINITY, numbers.NOT_A_NUMBER
    is_numeric = numbers.is_spelled_as(text, *numeric_patterns)
    return (
        when(text.isNull(), "missing")
        .when(is_numeric, "not_finite")
        .otherwise("not_a_number")
    )
