"""DuckDB SQL equivalents of the queries in ``barcast.queries.prices``."""

from __future__ import annotations

from barcast.queries.inputs_sql import BAR_COLUMNS, FEATURES, MERGED, build_query
from barcast.schemas import NUMERIC_COLUMNS, PRICE_COLUMNS

_NAN_TO_NULL = ", ".join(f"if(isnan({c}), NULL, {c}) AS {c}" for c in NUMERIC_COLUMNS)
_MERGED_COLUMNS = f"trade_date, {_NAN_TO_NULL}, symbol, security_name"

ALL_BARS = "SELECT * FROM price_bars"

FIRST_BARS = """
    SELECT row_number() OVER (ORDER BY bar_id)::INT AS row_no, *
    FROM price_bars ORDER BY bar_id LIMIT 10"""

EXPORTED_BARS = f"SELECT * REPLACE ({_NAN_TO_NULL}) FROM price_bars"

EXPORTED_FEATURES = build_query(
    FEATURES, f"SELECT * REPLACE ({_NAN_TO_NULL}) FROM features"
)

INSTRUMENT_SPANS = """
    SELECT security_name, series, symbol, count(*) AS n_bars,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM price_bars GROUP BY ALL"""

MERGED_FEATURES_EXPORT = build_query(
    FEATURES,
    f"SELECT {_MERGED_COLUMNS}, vol_moving_avg, adj_close_rolling_med FROM features",
)

MERGED_PRICES_EXPORT = f"SELECT {_MERGED_COLUMNS} FROM price_bars"

UPDATED_PRICES = build_query(MERGED, "SELECT * FROM merged")

RULE_VIOLATIONS = build_query(
    f"""checks AS (
        SELECT bar_id, security_name, series, trade_date,
               trade_date IS NULL AS undated,
               {" OR ".join(f"{c} IS NULL OR isnan({c})" for c in NUMERIC_COLUMNS)} AS missing_value,
               {" OR ".join(f"isinf({c})" for c in NUMERIC_COLUMNS)} AS infinite_value,
               {" OR ".join(f"isfinite({c}) AND {c} <= 0" for c in PRICE_COLUMNS)} AS non_positive_price,
               isfinite(volume) AND volume < 0 AS negative_volume,
               isfinite(high_price) AND isfinite(low_price) AND high_price < low_price
                   AS high_below_low,
               row_number() OVER (PARTITION BY {BAR_COLUMNS} ORDER BY bar_id) > 1 AS duplicate
        FROM price_bars
    )""",
    """SELECT bar_id, rule_name, security_name, series, trade_date
    FROM checks UNPIVOT (is_broken FOR rule_name IN (
        undated, missing_value, infinite_value, non_positive_price, negative_volume,
        high_below_low, duplicate))
    WHERE is_broken""",
)

SESSION_GAPS = build_query(
    """sessions AS (
        SELECT DISTINCT security_name, series, trade_date,
               dense_rank() OVER (ORDER BY trade_date) AS session_no
        FROM price_bars WHERE trade_date IS NOT NULL
    )""",
    """SELECT security_name, series, trade_date AS date_before,
           lead(trade_date) OVER history AS date_after,
           lead(session_no) OVER history - session_no - 1 AS n_missing
    FROM sessions WINDOW history AS (PARTITION BY security_name, series ORDER BY trade_date)
    QUALIFY n_missing > 0""",
)
