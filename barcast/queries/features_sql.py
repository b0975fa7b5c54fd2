"""DuckDB SQL equivalents of the queries in ``barcast.queries.features``."""

from __future__ import annotations

from barcast import schemas
from barcast.queries.inputs_sql import (
    EXAMPLES,
    FEATURES,
    MERGED,
    feature_columns,
    build_query,
    rolling_sql,
)

_BAR_KEY_COLUMNS = "bar_id, security_name, series, trade_date"
_SESSIONS = """sessions AS (
    SELECT *, count(*) OVER day AS n_bars FROM price_bars WHERE trade_date IS NOT NULL
    WINDOW day AS (PARTITION BY security_name, series, trade_date)
    QUALIFY bar_id = max(bar_id) OVER day
)"""

FEATURES_TABLE = build_query(FEATURES, "SELECT * FROM features")

MOVING_AVERAGES = build_query(
    FEATURES, f"SELECT {_BAR_KEY_COLUMNS}, volume, vol_moving_avg FROM features"
)

ROLLING_MEDIANS = build_query(
    FEATURES,
    f"SELECT {_BAR_KEY_COLUMNS}, adj_close, adj_close_rolling_med FROM features",
)

OCTOBER_FEATURES = build_query(
    FEATURES,
    f"""SELECT {_BAR_KEY_COLUMNS}, vol_moving_avg, adj_close_rolling_med FROM features
    WHERE trade_date BETWEEN '2024-10-01' AND '2024-10-31'""",
)

UPDATED_FEATURES = build_query(
    MERGED, f"SELECT *, {feature_columns('trade_date, row_id')} FROM merged"
)

_FEATURES_DIFFER = " OR ".join(
    f"""(have.{c} IS NULL) <> (want.{c} IS NULL)
    OR abs(have.{c} - want.{c}) > 1e-9 * greatest(1, abs(have.{c}), abs(want.{c}))"""
    for c in ("vol_moving_avg", "adj_close_rolling_med")
)

FEATURE_DISCREPANCIES = build_query(
    FEATURES,
    MERGED,
    "have AS (SELECT 'bar' AS origin, bar_id AS row_id, * FROM features)",
    f"want AS (SELECT *, {feature_columns('trade_date, row_id')} FROM merged)",
    f"""SELECT origin, row_id, security_name, series,
           coalesce(want.trade_date, have.trade_date) AS trade_date,
           CASE WHEN have.symbol IS NULL THEN 'missing' WHEN want.symbol IS NULL THEN 'left_over'
                WHEN {_FEATURES_DIFFER} THEN 'stale' END AS finding,
           have.vol_moving_avg AS stored_avg, want.vol_moving_avg AS expected_avg,
           have.adj_close_rolling_med AS stored_med, want.adj_close_rolling_med AS expected_med
    FROM have FULL JOIN want USING (origin, row_id, security_name, series)
    WHERE finding IS NOT NULL""",
)

POINT_IN_TIME_FEATURES = build_query(
    "days AS (SELECT DISTINCT received_at::DATE AS known_on FROM bar_updates)",
    """winners AS (
        SELECT known_on, security_name, series, trade_date, update_id AS row_id, adj_close, volume
        FROM days JOIN bar_updates ON received_at::DATE <= known_on WHERE trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY known_on, security_name, series, trade_date
                                   ORDER BY received_at DESC, update_id DESC) = 1
    )""",
    """known AS (
        FROM winners UNION ALL
        SELECT known_on, security_name, series, trade_date, bar_id, adj_close, volume
        FROM (FROM days, price_bars WHERE trade_date IS NOT NULL)
        ANTI JOIN winners USING (known_on, security_name, series, trade_date)
    )""",
    """SELECT known_on, security_name, series, max(trade_date) AS trade_date,
           if(count_if(isfinite(volume)) = 30, avg(volume), NULL) AS vol_moving_avg,
           if(count_if(isfinite(adj_close)) = 30, median(adj_close), NULL) AS adj_close_rolling_med
    FROM (FROM known QUALIFY row_number() OVER (PARTITION BY known_on, security_name, series
                                                ORDER BY trade_date DESC, row_id DESC) <= 30)
    GROUP BY known_on, security_name, series""",
)

_WINDOW_COLUMNS = ", ".join(
    f"{rolling_sql('avg', 'volume', 'trade_date, bar_id', window_size)} AS vol_avg_{window_size}, "
    f"{rolling_sql('median', 'adj_close', 'trade_date, bar_id', window_size)} AS adj_med_{window_size}"
    for window_size in (5, 63, 252)
)

MULTI_WINDOW_FEATURES = f"SELECT bar_id, {_WINDOW_COLUMNS} FROM price_bars"

CALENDAR_FEATURES = """
    SELECT security_name, series, trade_date, count(*) OVER days AS n_bars,
           avg(if(isfinite(volume), volume, NULL)) OVER days AS vol_moving_avg,
           median(if(isfinite(adj_close), adj_close, NULL)) OVER days AS adj_close_rolling_med
    FROM price_bars WHERE trade_date IS NOT NULL
    WINDOW days AS (PARTITION BY security_name, series ORDER BY trade_date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY security_name, series, trade_date)"""

SESSION_FEATURES = build_query(
    _SESSIONS,
    f"""SELECT security_name, series, trade_date, bar_id, n_bars, adj_close, volume,
           {feature_columns("trade_date")}
    FROM sessions""",
)

SYMBOL_VOLUMES = build_query(
    _SESSIONS,
    """pooled AS (
        SELECT security_name, symbol, trade_date, count(*) AS n_series,
               sum(volume) FILTER (isfinite(volume)) AS total_volume
        FROM sessions GROUP BY ALL
    )""",
    f"""SELECT *, {rolling_sql("avg", "total_volume", "trade_date", key="symbol")} AS vol_moving_avg
    FROM pooled""",
)

UNUSUAL_VOLUMES = build_query(
    FEATURES,
    """rated AS (
        SELECT *, volume / vol_moving_avg AS ratio FROM features WHERE vol_moving_avg > 0
        QUALIFY row_number() OVER (PARTITION BY security_name, series, trade_date
                                   ORDER BY ratio DESC, bar_id) = 1
    )""",
    """SELECT trade_date,
           row_number() OVER (PARTITION BY trade_date ORDER BY ratio DESC, bar_id)::INT AS place,
           bar_id, security_name, series, volume, vol_moving_avg, ratio
    FROM rated QUALIFY place <= 10""",
)

COVERAGE = build_query(
    FEATURES,
    """classed AS (
        SELECT *, CASE WHEN trade_date IS NULL THEN 'undated'
                       WHEN row_number() OVER (PARTITION BY security_name, series
                                               ORDER BY trade_date NULLS LAST, bar_id) < 30
                       THEN 'warm_up'
                       WHEN vol_moving_avg IS NULL OR adj_close_rolling_med IS NULL THEN 'blanked'
                       ELSE 'example' END AS kind
        FROM features
    )""",
    """SELECT security_name, series, count(*) AS n_bars,
           count(*) FILTER (kind = 'undated') AS n_undated,
           count(*) FILTER (kind = 'warm_up') AS n_warm_up,
           count(*) FILTER (kind = 'blanked') AS n_blanked,
           count(*) FILTER (kind = 'example') AS n_examples,
           min(trade_date) FILTER (kind = 'example') AS first_example_date,
           max(trade_date) FILTER (kind = 'example') AS last_example_date
    FROM classed GROUP BY ALL""",
)

COLUMN_PROFILES = build_query(
    FEATURES,
    f"""cells AS (
        SELECT *, if(isfinite(cell), cell, NULL) AS finite
        FROM features UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN ({", ".join(schemas.NUMERIC_COLUMNS + schemas.FEATURE_COLUMNS)}))
    )""",
    """SELECT security_name, column_name,
           count(*) FILTER (cell IS NULL OR isnan(cell)) AS n_missing,
           count(*) FILTER (isinf(cell)) AS n_infinite, count(finite) AS n_finite,
           min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
    FROM cells GROUP BY ALL""",
)

CORRELATIONS = build_query(
    EXAMPLES,
    """ranked AS (
        SELECT *,
               rank() OVER (PARTITION BY feature_name ORDER BY x)
                   + (count(*) OVER (PARTITION BY feature_name, x) - 1) / 2 AS x_rank,
               rank() OVER (PARTITION BY feature_name ORDER BY label)
                   + (count(*) OVER (PARTITION BY feature_name, label) - 1) / 2 AS label_rank
        FROM examples UNPIVOT (x FOR feature_name IN (vol_moving_avg, adj_close_rolling_med))
    )""",
    """SELECT feature_name, count(*) AS n_examples,
           corr(x, label) AS pearson, corr(x_rank, label_rank) AS spearman
    FROM ranked GROUP BY ALL""",
)
