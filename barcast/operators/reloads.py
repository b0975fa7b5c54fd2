"""Validate model reload requests and determine which model was active for each request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    raise_error,
    sort_array,
    struct,
    when,
)

from barcast.models.catalog import Catalog
from barcast.models.forest import Forest
from barcast.models.scoring import with_prediction
from barcast.operators.blocks import Blocks, with_count_at_most
from barcast.operators.joins import join_lookup
from barcast.operators.requests import parse_requests
from barcast.operators.rows import top_n_per_key
from barcast.sources.scratch import materialize

LOG_ORDER = ("received_at", "request_id")
MAX_SEARCHED_RELOADS = 5000


def validate_reloads(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return deduplicated reloads with the activated ``model_id`` or a ``refusal`` reason.

    A reload without a model path reverts to the startup model.
    """
    status = col("status")
    model_id = when(isnull("model_path"), catalog.startup_id)
    model_id = model_id.when(status == "ok", col("model_id"))
    return _with_requested_model(requests, catalog).select(
        "request_id",
        "received_at",
        "model_path",
        model_id.alias("model_id"),
        when(model_id.isNull(), coalesce(status, lit("unknown_model"))).alias(
            "refusal"
        ),
    )


def get_rejected_reloads(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return deduplicated rejected reloads with the requested ``model_id``, if any, and ``reason``."""
    reloads_with_path = _with_requested_model(requests, catalog).filter(
        isnotnull("model_path")
    )
    reason = coalesce("status", lit("unknown_path"))
    rejected = reloads_with_path.withColumn("reason", reason).filter(reason != "ok")
    return rejected.select(
        "request_id", "received_at", "model_path", "model_id", "reason"
    )


def with_active_model(
    requests: DataFrame, reloads: DataFrame, startup_id: int
) -> DataFrame:
    """Add the ``model_id`` of the last successful reload before each request, or ``startup_id``.

    With few reloads, each task searches the full list, which avoids shuffling the requests.
    Otherwise the reloads are unioned with the log and ``model_id`` is forward-filled.
    """
    activations = reloads.filter(col("model_id").isNotNull()).select(
        *LOG_ORDER, "model_id"
    )
    n_activations = activations.count()
    if n_activations <= MAX_SEARCHED_RELOADS:
        assigned = _assign_model_by_search(requests, activations, n_activations)
    else:
        assigned = _assign_model_by_forward_fill(requests, activations)
    model_id = coalesce("model_id", lit(startup_id))
    return assigned.select(*requests.columns, model_id.alias("model_id"))


def score_by_model(requests: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Add a ``prediction`` from the model identified by each row's ``model_id``, in one pass."""
    scored = requests
    prediction = raise_error("an active model is no longer in the catalog").cast(
        "double"
    )
    for index, (model_id, forest) in enumerate(forests.items()):
        scored = with_prediction(scored, forest, f"answer_{index}")
        model_prediction = when(col("model_id") == model_id, col(f"answer_{index}"))
        prediction = model_prediction.otherwise(prediction)
    return scored.select(*requests.columns, prediction.alias("prediction"))


def _with_requested_model(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate reloads and add the ``model_id`` and ``status`` of the latest model at each path."""
    latest_models = materialize(
        top_n_per_key(catalog.entries, ["model_path"], [desc("model_id")])
    )
    reloads = parse_requests(requests).filter(col("route") == "reload")
    distinct_reloads = reloads.select(*LOG_ORDER, "model_path").distinct()
    return join_lookup(distinct_reloads, latest_models, ["model_path"], "left")


def _assign_model_by_search(
    requests: DataFrame, activations: DataFrame, n_activations: int
) -> DataFrame:
    timeline = sort_array(collect_list(struct(*LOG_ORDER, "model_id")))
    with_timeline = requests.withColumn("timeline", activations.agg(timeline).scalar())
    search_key = struct(*LOG_ORDER, lit(None).cast("bigint").alias("model_id"))
    indexed = with_count_at_most(
        with_timeline, "n_before", col("timeline"), search_key, n_activations
    )
    return indexed.withColumn(
        "model_id", get("timeline", col("n_before") - 1)["model_id"]
    )


def _assign_model_by_forward_fill(
    requests: DataFrame, activations: DataFrame
) -> DataFrame:
    events = requests.unionByName(activations, allowMissingColumns=True)
    blocks = Blocks(
        materialize(events.withColumn("log_no", lit(0))), ["log_no"], LOG_ORDER
    )
    is_activation = col("model_id").isNotNull()
    last_model_id = max_by("model_id", when(is_activation, struct(*LOG_ORDER)))
    with_prior_model = blocks.with_earlier(
        "inherited", last_model_id, lambda name: last(name, True)
    )
    active_model_id = coalesce(last("model_id", True).over(blocks.window), "inherited")
    filled = with_prior_model.withColumn("active", active_model_id).filter(
        ~is_activation
    )
    return filled.withColumn("model_id", col("active"))
