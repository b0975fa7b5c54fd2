"""DuckDB SQL equivalents of the deterministic queries in ``barcast.queries.training``."""

from __future__ import annotations

from barcast.queries.inputs_sql import (
    EXAMPLES,
    FEATURES,
    REQUESTS,
    SCORED_EXAMPLES,
    STARTUP_ID,
    build_query,
)

_INPUT_COLUMNS = "bar_id, vol_moving_avg, adj_close_rolling_med"
_FEATURE_VECTOR = "[vol_moving_avg, adj_close_rolling_med] AS features"

TRAINING_COLUMNS = build_query(
    FEATURES, f"SELECT {_INPUT_COLUMNS}, trade_date, volume FROM features"
)

SESSION_STARTS = (
    "SELECT bar_id, trade_date, trade_date::TIMESTAMP AS trade_time FROM price_bars"
)

COMPLETE_ROWS = build_query(
    EXAMPLES, f"SELECT {_INPUT_COLUMNS}, trade_date, volume FROM examples"
)

LABELLED_ROWS = build_query(EXAMPLES, f"SELECT {_INPUT_COLUMNS}, label FROM examples")

REQUEST_VECTORS = build_query(
    REQUESTS, f"SELECT request_id, {_FEATURE_VECTOR} FROM valid"
)

TRAINING_SET = build_query(
    EXAMPLES,
    f"SELECT bar_id, trade_date::TIMESTAMP AS trade_time, {_FEATURE_VECTOR}, label FROM examples",
)

LINEAR_BASELINES = build_query(
    EXAMPLES,
    """points AS (
        SELECT security_name, series, vol_moving_avg AS v, adj_close_rolling_med AS p, label AS y
        FROM examples
    )""",
    """fits AS (
        SELECT security_name, series,
               if(count(*) >= 30 AND min(v) < max(v) AND min(p) < max(p) AND min(y) < max(y)
                      AND corr(v, p) ^ 2 <= 0.999,
                  var_pop(v) * var_pop(p) - covar_pop(v, p) ^ 2, NULL) AS determinant,
               (covar_pop(v, y) * var_pop(p) - covar_pop(p, y) * covar_pop(v, p)) / determinant
                   AS volume_weight,
               (covar_pop(p, y) * var_pop(v) - covar_pop(v, y) * covar_pop(v, p)) / determinant
                   AS price_weight,
               avg(y) - volume_weight * avg(v) - price_weight * avg(p) AS intercept
        FROM points GROUP BY security_name, series
    )""",
    """SELECT security_name, series, count(*) AS n_examples, intercept, volume_weight, price_weight,
           avg(abs(intercept + volume_weight * v + price_weight * p - y)) AS mae
    FROM points JOIN fits USING (security_name, series) GROUP BY ALL""",
)

REFRESHED_LEAVES = build_query(
    SCORED_EXAMPLES,
    """reached AS (
        SELECT tree_no, node_no, label
        FROM examples JOIN leaves USING (vol_moving_avg, adj_close_rolling_med)
    )""",
    f"""SELECT tree_no, node_no, count(label) AS n_examples, node_value AS old_value,
           coalesce(avg(label), node_value) AS new_value
    FROM forest_nodes LEFT JOIN reached USING (tree_no, node_no)
    WHERE model_id = {STARTUP_ID} AND feature_no = -1
    GROUP BY tree_no, node_no, node_value""",
)
