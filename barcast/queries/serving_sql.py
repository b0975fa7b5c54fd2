"""DuckDB SQL equivalents of ``barcast.queries.serving``, excluding JSON serialization."""

from __future__ import annotations

from barcast.queries.inputs_sql import (
    EXAMPLES,
    MODELS,
    REQUESTS,
    STARTUP_ID,
    build_query,
    forest_scoring_ctes,
)

_FEATURE_COLUMNS = "vol_moving_avg, adj_close_rolling_med"

PARSED_REQUESTS = build_query(REQUESTS, "SELECT * FROM parsed")

SCORED_REQUESTS = build_query(
    REQUESTS,
    forest_scoring_ctes("calls"),
    f"SELECT request_id, {_FEATURE_COLUMNS}, prediction, error FROM scored",
)

VALID_PREDICTIONS = build_query(
    REQUESTS,
    forest_scoring_ctes("valid"),
    f"SELECT request_id, {_FEATURE_COLUMNS}, prediction FROM scored",
)

OLD_AND_NEW_PREDICTIONS = build_query(
    REQUESTS,
    forest_scoring_ctes(
        "valid", "(SELECT unnest([min(model_id), max(model_id)]) FROM forest_nodes)"
    ),
    f"""SELECT request_id, {_FEATURE_COLUMNS}, arg_min(prediction, model_id) AS old_prediction,
           arg_max(prediction, model_id) AS new_prediction
    FROM scored GROUP BY ALL""",
)

REJECTED_RELOADS = build_query(
    REQUESTS,
    MODELS,
    """SELECT DISTINCT request_id, received_at, model_path, model_id,
           coalesce(status, 'unknown_path') AS reason
    FROM parsed
    LEFT JOIN (FROM models QUALIFY model_id = max(model_id) OVER (PARTITION BY model_path))
        USING (model_path)
    WHERE model_path IS NOT NULL AND reason <> 'ok'""",
)

ACTIVE_MODEL_PREDICTIONS = build_query(
    REQUESTS,
    MODELS,
    f"""active AS (
        SELECT request_id,
               coalesce(
                   last_value(if(route = 'reload' AND model_path IS NULL, {STARTUP_ID}, model_id)
                              IGNORE NULLS) OVER (ORDER BY received_at, request_id),
                   {STARTUP_ID}) AS model_id
        FROM (SELECT DISTINCT * FROM parsed)
        LEFT JOIN (FROM models WHERE status = 'ok') USING (model_path)
    )""",
    forest_scoring_ctes("valid", "(SELECT model_id FROM active)"),
    f"""SELECT request_id, received_at, {_FEATURE_COLUMNS}, model_id, prediction
    FROM scored JOIN active USING (request_id, model_id)""",
)

EXPLANATIONS = build_query(
    REQUESTS,
    forest_scoring_ctes("valid"),
    f"""SELECT request_id,
           (SELECT avg(node_value) FROM forest_nodes
            WHERE model_id = {STARTUP_ID} AND node_no = 0) AS base_value,
           avg(volume_credit) AS volume_effect, avg(price_credit) AS price_effect,
           avg(node_value) AS prediction, min(node_value) AS tree_low, max(node_value) AS tree_high
    FROM valid JOIN leaves USING ({_FEATURE_COLUMNS}) GROUP BY request_id""",
)

INPUT_DRIFT = build_query(
    REQUESTS,
    EXAMPLES,
    f"trained AS (SELECT feature_name, x FROM examples UNPIVOT (x FOR feature_name IN ({_FEATURE_COLUMNS})))",
    """edges AS (
        SELECT feature_name, [xs[ceil(k * len(xs) / 10)::BIGINT] FOR k IN range(1, 10)] AS at_tenths
        FROM (SELECT feature_name, list(x ORDER BY x) AS xs FROM trained GROUP BY ALL)
    )""",
    f"""binned AS (
        SELECT request_date, feature_name, len([e FOR e IN at_tenths IF e < x]) AS bin
        FROM (SELECT NULL::DATE AS request_date, * FROM trained
              UNION ALL
              SELECT received_at::DATE, feature_name, x
              FROM valid UNPIVOT (x FOR feature_name IN ({_FEATURE_COLUMNS})))
        JOIN edges USING (feature_name)
    )""",
    """shares AS (
        SELECT request_date, feature_name, b, count(*) AS n,
               (count(*) FILTER (bin = b) + 0.5)::DOUBLE / (count(*) + 5) AS share
        FROM (SELECT *, unnest(range(10)) AS b FROM binned) GROUP BY ALL
    )""",
    """SELECT p.request_date, feature_name, p.n AS n_requests,
           sum((p.share - q.share) * ln(p.share / q.share)) AS psi
    FROM shares AS p JOIN shares AS q USING (feature_name, b)
    WHERE p.request_date IS NOT NULL AND q.request_date IS NULL GROUP BY ALL""",
)

FREQUENT_INPUTS = build_query(
    REQUESTS,
    forest_scoring_ctes("valid"),
    f"""SELECT {_FEATURE_COLUMNS}, count(*) AS n_requests, (SELECT count(*) FROM valid) AS n_valid, prediction
    FROM scored GROUP BY {_FEATURE_COLUMNS}, prediction
    HAVING count(*) * 500 >= (SELECT count(*) FROM valid)""",
)
