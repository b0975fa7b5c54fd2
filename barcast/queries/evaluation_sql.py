"""DuckDB SQL equivalents of the queries in ``barcast.queries.evaluation``."""

from __future__ import annotations

from barcast.queries.inputs_sql import (
    EXAMPLES,
    FEATURES,
    MODELS,
    SCORED_EXAMPLES,
    build_query,
    forest_scoring_ctes,
)

MAE = "avg(abs(prediction - label)) AS mae"
MSE = "avg((prediction - label) ^ 2) AS mse"
_MOVING_AVG_MAE = "avg(abs(vol_moving_avg - label)) AS moving_avg_mae"

MODEL_STATUSES = build_query(
    MODELS,
    """trees AS (
        SELECT model_id, tree_no,
               sum(if(feature_no = 0, gain * n_samples, 0)) / sum(gain * n_samples) AS share
        FROM forest_nodes GROUP BY ALL HAVING sum(gain * n_samples) <> 0
    )""",
    """SELECT model_id, declared_trees, n_trees, n_nodes, status,
           avg(share) FILTER (status = 'ok') AS volume_importance,
           avg(1 - share) FILTER (status = 'ok') AS price_importance
    FROM models LEFT JOIN trees USING (model_id) GROUP BY ALL""",
)

EXAMPLE_PREDICTIONS = build_query(
    SCORED_EXAMPLES, "SELECT bar_id, label, prediction FROM scored"
)

BAR_PREDICTIONS = build_query(
    FEATURES,
    forest_scoring_ctes("features"),
    """SELECT bar_id, security_name, series, trade_date, volume,
           vol_moving_avg, adj_close_rolling_med, prediction
    FROM scored""",
)

LATEST_PREDICTIONS = build_query(
    FEATURES,
    """latest AS (
        SELECT * FROM features WHERE trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY security_name, series
                                   ORDER BY trade_date DESC, bar_id DESC) = 1
    )""",
    forest_scoring_ctes("latest"),
    """SELECT security_name, series, trade_date, bar_id,
           vol_moving_avg, adj_close_rolling_med, prediction
    FROM scored""",
)

MEAN_ABSOLUTE_ERROR = build_query(SCORED_EXAMPLES, f"SELECT {MAE} FROM scored")

MEAN_SQUARED_ERROR = build_query(SCORED_EXAMPLES, f"SELECT {MSE} FROM scored")

MODEL_ERRORS = build_query(
    EXAMPLES,
    MODELS,
    forest_scoring_ctes(
        "examples", "(SELECT model_id FROM models WHERE status = 'ok')"
    ),
    f"""SELECT model_id, count(*) AS n_examples, {MAE}, {MSE}, {_MOVING_AVG_MAE},
           avg((vol_moving_avg - label) ^ 2) AS moving_avg_mse
    FROM scored GROUP BY ALL""",
)

INSTRUMENT_ERRORS = build_query(
    SCORED_EXAMPLES,
    f"""SELECT security_name, series, year(trade_date)::INT AS trade_year, count(*) AS n_examples,
           avg(label) AS mean_volume, avg(prediction) AS mean_prediction,
           {MAE}, {MSE}, {_MOVING_AVG_MAE}
    FROM scored GROUP BY ALL""",
)

CALIBRATION_BANDS = build_query(
    SCORED_EXAMPLES,
    """banded AS (
        SELECT *, 1 + 10 * (rank() OVER (ORDER BY prediction) - 1) // count(*) OVER () AS band
        FROM scored
    )""",
    """SELECT band::INT AS band, count(*) AS n_examples, min(prediction) AS min_prediction,
           max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
           avg(label) AS mean_volume
    FROM banded GROUP BY ALL""",
)
