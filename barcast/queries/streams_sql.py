"""DuckDB SQL equivalents of the ``barcast.queries.streams`` queries with no batch counterpart."""

from __future__ import annotations

from barcast.queries.evaluation_sql import MAE, MSE
from barcast.queries.inputs_sql import (
    FEATURES,
    MERGED,
    REQUESTS,
    SCORED_EXAMPLES,
    feature_columns,
    build_query,
    forest_scoring_ctes,
)
from barcast.queries.serving_sql import ACTIVE_MODEL_PREDICTIONS

BAR_FEATURES = build_query(
    FEATURES,
    """SELECT bar_id, security_name, series, trade_date, vol_moving_avg, adj_close_rolling_med
    FROM features""",
)

SESSION_ERRORS = build_query(
    SCORED_EXAMPLES,
    f"""SELECT security_name, trade_date, count(*) AS n_examples, {MAE}, {MSE}
    FROM scored GROUP BY ALL""",
)

UPDATED_LATEST_PREDICTIONS = build_query(
    MERGED,
    f"""latest AS (
        SELECT *, {feature_columns("trade_date, row_id")} FROM merged WHERE trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY security_name, series
                                   ORDER BY trade_date DESC, row_id DESC) = 1
    )""",
    forest_scoring_ctes("latest"),
    """SELECT security_name, series, trade_date, vol_moving_avg, adj_close_rolling_med, prediction
    FROM scored""",
)

ACTIVE_MODEL_RESPONSES = (
    f"SELECT request_id, model_id, prediction FROM ({ACTIVE_MODEL_PREDICTIONS})"
)

HOURLY_TRAFFIC = build_query(
    REQUESTS,
    "logged AS (SELECT DISTINCT * FROM parsed)",
    forest_scoring_ctes("logged"),
    """SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
           count(*) FILTER (route = 'health') AS n_health,
           count(*) FILTER (route = 'predict' AND error IS NULL) AS n_scored,
           count(error) AS n_rejected,
           avg(prediction) AS mean_prediction, max(prediction) AS max_prediction
    FROM scored GROUP BY ALL""",
)
