"""DuckDB common table expressions (CTEs) and helpers shared by the other SQL modules."""

from __future__ import annotations

from barcast.functions.csv_text import NULL_VALUES
from barcast.schemas import BAR_VALUES_SCHEMA, NUMERIC_COLUMNS, RAW_COLUMNS

BAR_COLUMNS = ", ".join(BAR_VALUES_SCHEMA.names)
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_VALUES)
DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}| *[+-]?(?i:inf|infinity) *"
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
STARTUP_ID = "(SELECT min(model_id) FROM forest_nodes)"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one SQL statement."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def rolling_sql(
    agg_func: str,
    column: str,
    order_by: str,
    window_size: int = 30,
    key: str = "series",
) -> str:
    """Build a rolling aggregate expression over full windows of finite values.

    The result is NULL for any other window, or when the first ``order_by`` column is NULL.
    """
    first_order_column = order_by.split(",")[0]
    window_spec = (
        f"OVER (PARTITION BY security_name, {key}, {first_order_column} IS NULL ORDER BY {order_by} "
        f"ROWS {window_size - 1} PRECEDING)"
    )
    finite_value = f"if(isfinite({column}), {column}, NULL)"
    return (
        f"CASE WHEN {first_order_column} IS NOT NULL AND count({finite_value}) {window_spec} = {window_size} "
        f"THEN {agg_func}({finite_value}) {window_spec} END"
    )


def feature_columns(order_by: str) -> str:
    """Build both feature expressions, partitioned by instrument and sorted by ``order_by``."""
    return (
        f"{rolling_sql('avg', 'volume', order_by)} AS vol_moving_avg, "
        f"{rolling_sql('median', 'adj_close', order_by)} AS adj_close_rolling_med"
    )


def raw_line_ctes(table: str) -> str:
    """Build the CTEs that parse and validate the raw CSV lines in ``table``.

    Provides ``<table>_headers``, ``<table>_fields``, ``<table>_texts`` and ``<table>_typed``.
    """
    text_columns = ", ".join(
        f"fields[list_position(header, '{name}')] AS {column}"
        for name, column in RAW_COLUMNS.items()
    )
    numeric_casts = ", ".join(
        f"if(regexp_full_match(t.{c}, '{NUMBER_PATTERN}'), try_cast(trim(t.{c}) AS DOUBLE), NULL) AS {c}"
        for c in NUMERIC_COLUMNS
    )
    invalid_number_cases = " ".join(
        f"WHEN t.{c} NOT IN ({NULL_MARKERS_SQL}) AND NOT regexp_full_match(t.{c}, '{NUMBER_PATTERN}') THEN '{name}'"
        for name, c in RAW_COLUMNS.items()
        if c in NUMERIC_COLUMNS
    )
    return f"""
    {table}_split AS (
        SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no,
               [trim(field, '"') FOR field IN
                regexp_extract_all(cleaned || ',', '("[^"]*"|[^,]*),', 1)] AS fields
        FROM (SELECT *, rtrim(ltrim(line_text, chr(65279)), chr(13)) AS cleaned FROM {table})
        WHERE folder IN ('stocks', 'etfs') AND file_name LIKE '%.csv' AND trim(cleaned) <> ''
    ),
    {table}_headers AS (
        SELECT folder, file_name, fields AS header,
               list_has_all(fields, {list(RAW_COLUMNS)}) AS is_complete,
               if(folder = 'etfs', 'ETFs', 'stocks') AS security_name,
               split_part(file_name, '.', 1) AS symbol, file_name[:-5] AS series
        FROM {table}_split WHERE line_no = 1
    ),
    {table}_fields AS (
        SELECT * FROM {table}_split JOIN {table}_headers USING (folder, file_name) WHERE line_no > 1
    ),
    {table}_texts AS (SELECT *, {text_columns} FROM {table}_fields),
    {table}_typed AS (
        SELECT line_id, folder, file_name, line_text, security_name, symbol, series,
               if(regexp_full_match(t.trade_date, '{ISO_DATE_PATTERN}'),
                  try_cast(t.trade_date AS DATE), NULL) AS trade_date,
               {numeric_casts},
               CASE {invalid_number_cases} END AS bad_number,
               CASE WHEN NOT is_complete THEN 'bad_header'
                    WHEN len(fields) > len(header) THEN 'too_many_fields'
                    WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason
        FROM {table}_texts AS t
    )"""


def forest_scoring_ctes(source: str, model_ids_sql: str = STARTUP_ID) -> str:
    """Build the CTEs that score ``source`` with the selected models.

    ``leaves`` has one row per model, tree and distinct feature pair. ``scored`` joins each
    model's predictions to the source rows.
    """
    return f"""
    walk AS (
        SELECT vol_moving_avg, adj_close_rolling_med, root.*,
               0::DOUBLE AS volume_credit, 0::DOUBLE AS price_credit
        FROM (SELECT DISTINCT vol_moving_avg, adj_close_rolling_med, 0 AS node_no FROM {source}
              WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL) AS pair
        JOIN forest_nodes AS root ON root.node_no = pair.node_no AND root.model_id IN {model_ids_sql}
        UNION ALL
        SELECT vol_moving_avg, adj_close_rolling_med, child.*,
               volume_credit + if(walk.feature_no = 0, child.node_value - walk.node_value, 0),
               price_credit + if(walk.feature_no = 1, child.node_value - walk.node_value, 0)
        FROM walk JOIN forest_nodes AS child
          ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no
         AND child.node_no = if(
                if(walk.feature_no = 0, vol_moving_avg, adj_close_rolling_med) <= walk.threshold,
                walk.left_no, walk.right_no)
    ),
    leaves AS (SELECT * FROM walk WHERE feature_no = -1),
    scored AS (
        SELECT * FROM {source}
        LEFT JOIN (SELECT model_id, vol_moving_avg, adj_close_rolling_med,
                          avg(node_value ORDER BY tree_no) AS prediction
                   FROM leaves GROUP BY ALL) USING (vol_moving_avg, adj_close_rolling_med)
    )"""


def _url_decode(expr: str) -> str:
    """Build an expression that decodes a form-encoded string.

    To tolerate malformed escapes, every percent sign is escaped first, then valid escape
    sequences are restored.
    """
    escaped = f"replace(replace({expr}, '+', ' '), '%', '%25')"
    return (
        rf"url_decode(regexp_replace({escaped}, '%25([0-9A-Fa-f]{{2}})', '%\1', 'g'))"
    )


def _parameter_error(expr: str) -> str:
    return f"""CASE WHEN {expr} IS NULL THEN 'missing'
        WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite(try_cast({expr} AS DOUBLE))
        THEN NULL
        WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}| *[+-]?(?i:nan) *') THEN 'not_finite'
        ELSE 'not_a_number' END"""


FEATURES = (
    f"features AS (SELECT *, {feature_columns('trade_date, bar_id')} FROM price_bars)"
)

EXAMPLES = f"""{FEATURES},
    examples AS (
        SELECT *, volume AS label FROM features
        WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL
    )"""

SCORED_EXAMPLES = f"{EXAMPLES}, {forest_scoring_ctes('examples')}"

MERGED = f"""
    winners AS (
        SELECT * FROM bar_updates WHERE trade_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY security_name, series, trade_date
                                   ORDER BY received_at DESC, update_id DESC) = 1
    ),
    merged AS (
        SELECT 'bar' AS origin, bar_id AS row_id, {BAR_COLUMNS}
        FROM price_bars ANTI JOIN winners USING (security_name, series, trade_date)
        UNION ALL
        SELECT 'update', update_id, {BAR_COLUMNS} FROM winners
    )"""

_PARAMETER_NAME = _url_decode("split_part(pair, '=', 1)")
_PARAMETER_VALUE = _url_decode("regexp_extract(pair, '=(.*)', 1)")

REQUESTS = f"""
    queries AS (
        SELECT request_id, received_at,
               CASE regexp_replace(split_part(url, '?', 1), '^[A-Za-z]+://[^/]*', '')
                    WHEN '/predict' THEN 'predict' WHEN '/loadNewModel' THEN 'reload'
                    WHEN '/' THEN 'health' WHEN '/health' THEN 'health' ELSE 'other' END AS route,
               string_split(regexp_extract(url, '[?](.*)', 1), '&') AS pairs
        FROM api_requests
    ),
    parameters AS (
        SELECT request_id, received_at, route,
               texts[list_position(names, 'vol_moving_avg')] AS volume_text,
               texts[list_position(names, 'adj_close_rolling_med')] AS price_text,
               texts[list_position(names, 'modelPath')] AS path_text
        FROM (SELECT *, [{_PARAMETER_NAME} FOR pair IN pairs] AS names, [{_PARAMETER_VALUE} FOR pair IN pairs] AS texts
              FROM queries)
    ),
    parsed AS (
        SELECT request_id, received_at, route,
               if(route = 'predict' AND volume_fault IS NULL,
                  try_cast(volume_text AS DOUBLE), NULL) AS vol_moving_avg,
               if(route = 'predict' AND price_fault IS NULL,
                  try_cast(price_text AS DOUBLE), NULL) AS adj_close_rolling_med,
               if(route = 'predict', coalesce(volume_fault, price_fault), NULL) AS error,
               if(route = 'reload', nullif(path_text, ''), NULL) AS model_path
        FROM (SELECT *, {_parameter_error("volume_text")} AS volume_fault,
                        {_parameter_error("price_text")} AS price_fault
              FROM parameters)
    ),
    calls AS (SELECT * FROM parsed WHERE route = 'predict'),
    valid AS (SELECT DISTINCT * FROM calls WHERE error IS NULL)"""

MODELS = """
    models AS (
        SELECT model_id, model_path,
               try_cast(if(json_valid(metadata_json), metadata_json, NULL) ->> 'numTrees' AS INT)
                   AS declared_trees,
               count(DISTINCT tree_no)::INT AS n_trees, count(node_no) AS n_nodes,
               CASE WHEN declared_trees IS NULL THEN 'bad_metadata'
                    WHEN n_trees = 0 THEN 'no_trees'
                    WHEN n_trees <> declared_trees THEN 'wrong_tree_count' ELSE 'ok' END AS status
        FROM saved_models LEFT JOIN forest_nodes USING (model_id)
        GROUP BY model_id, model_path, metadata_json
    )"""
