"""DuckDB SQL equivalents of the queries in ``barcast.queries.ingest``."""

from __future__ import annotations

from barcast.queries.inputs_sql import (
    BAR_COLUMNS,
    ISO_DATE_PATTERN,
    MERGED,
    NULL_MARKERS_SQL,
    NUMBER_PATTERN,
    feature_columns,
    raw_line_ctes,
    build_query,
)
from barcast.schemas import NUMERIC_COLUMNS

_LOADED = raw_line_ctes("price_lines")
_RESENT = raw_line_ctes("resent_lines")
_NUMERIC_COLUMNS_SQL = ", ".join(NUMERIC_COLUMNS)
_FILE_FEATURES = f"""{BAR_COLUMNS},
    row_number() OVER (PARTITION BY security_name, series ORDER BY line_id) AS row_no,
    {feature_columns("line_id")}"""

ARCHIVE_FEATURES = build_query(
    _LOADED, f"SELECT {_FILE_FEATURES} FROM price_lines_typed WHERE reason IS NULL"
)

ARCHIVE_PRICES = build_query(
    _LOADED, f"SELECT {BAR_COLUMNS} FROM price_lines_typed WHERE reason IS NULL"
)

RELOADED_FEATURES = build_query(
    _LOADED,
    _RESENT,
    """in_force AS (
        SELECT *, 1 AS delivery FROM price_lines_typed
        ANTI JOIN (FROM resent_lines_headers WHERE is_complete) USING (folder, file_name)
        UNION ALL
        SELECT *, 2 FROM resent_lines_typed
    )""",
    f"SELECT {_FILE_FEATURES}, delivery FROM in_force WHERE reason IS NULL",
)

_NUMBERED_BAR_COLUMNS = f"""row_number() OVER (PARTITION BY security_name, series ORDER BY line_id) AS row_id,
    {BAR_COLUMNS}"""
_CORRECTED = f"""corrected AS (
    FROM (SELECT 'archive' AS origin, {_NUMBERED_BAR_COLUMNS} FROM price_lines_typed WHERE reason IS NULL)
    ANTI JOIN winners USING (security_name, series, trade_date)
    UNION ALL
    SELECT 'update', update_id, {BAR_COLUMNS} FROM winners
)"""

CORRECTED_ARCHIVE = build_query(_LOADED, MERGED, _CORRECTED, "SELECT * FROM corrected")

MAINTAINED_FEATURES = build_query(
    _LOADED,
    _RESENT,
    MERGED,
    _CORRECTED,
    f"""in_force AS (
        FROM corrected
        ANTI JOIN (FROM resent_lines_headers WHERE is_complete) USING (security_name, series)
        UNION ALL
        SELECT 'resent', {_NUMBERED_BAR_COLUMNS} FROM resent_lines_typed WHERE reason IS NULL
    )""",
    f"SELECT *, {feature_columns('trade_date, row_id')} FROM in_force",
)

REJECTED_LINES = build_query(
    _LOADED,
    """SELECT line_id, folder, file_name, line_text, reason,
              if(reason = 'bad_number', bad_number, NULL) AS bad_column
    FROM price_lines_typed WHERE reason IS NOT NULL""",
)

FILE_AUDIT = build_query(
    _LOADED,
    """judged AS (
        SELECT *, reason IS NULL AS is_accepted, if(is_accepted, trade_date, NULL) AS accepted_date
        FROM price_lines_typed
    )""",
    """ordered AS (
        SELECT *, lag(accepted_date IGNORE NULLS)
                      OVER (PARTITION BY folder, file_name ORDER BY line_id) AS previous
        FROM judged
    )""",
    """SELECT folder, file_name,
           CASE WHEN folder NOT IN ('stocks', 'etfs') OR file_name NOT LIKE '%.csv' THEN 'ignored'
                WHEN is_complete IS NOT TRUE THEN 'bad_header'
                WHEN count(line_id) = 0 THEN 'empty' ELSE 'loaded' END AS status,
           n_lines,
           count(*) FILTER (is_accepted) AS n_accepted,
           count(reason) AS n_rejected,
           count(*) FILTER (is_accepted AND trade_date IS NULL) AS n_undated,
           min(accepted_date) AS first_date, max(accepted_date) AS last_date,
           count(accepted_date) - count(DISTINCT accepted_date) AS n_repeated_dates,
           count(*) FILTER (accepted_date < previous) AS n_out_of_order
    FROM (SELECT folder, file_name, count(*) AS n_lines FROM price_lines GROUP BY ALL)
    LEFT JOIN price_lines_headers USING (folder, file_name)
    LEFT JOIN ordered USING (folder, file_name)
    GROUP BY folder, file_name, is_complete, n_lines""",
)

FILE_SCHEMAS = build_query(
    _LOADED,
    """header_fields AS (
        SELECT folder, file_name, unnest(header) AS column_name,
               generate_subscripts(header, 1)::INT AS column_no
        FROM price_lines_headers
    )""",
    f"""cells AS (
        SELECT header_fields.*, line_id,
               if(fields[column_no] IN ({NULL_MARKERS_SQL}), NULL, fields[column_no]) AS cell
        FROM header_fields LEFT JOIN price_lines_fields USING (folder, file_name)
    )""",
    f"""SELECT folder, file_name, column_no, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]+ *')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'double'
                WHEN bool_and(regexp_full_match(cell, '{ISO_DATE_PATTERN}'))
                 AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
                ELSE 'string' END AS inferred_type,
           count(cell) AS n_values, count(line_id) - count(cell) AS n_missing
    FROM cells GROUP BY folder, file_name, column_no, column_name""",
)

_LAST_PER_DATE = """WHERE reason IS NULL AND trade_date IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY folder, file_name, trade_date)"""
_CHANGED_COLUMNS = ", ".join(
    f"if(o.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in NUMERIC_COLUMNS
)

DELIVERY_CHANGES = build_query(
    _LOADED,
    _RESENT,
    f"""o AS (
        SELECT * FROM price_lines_typed
        SEMI JOIN (FROM resent_lines_headers WHERE is_complete) USING (folder, file_name)
        {_LAST_PER_DATE}
    )""",
    f"n AS (SELECT * FROM resent_lines_typed {_LAST_PER_DATE})",
    f"""SELECT security_name, series, trade_date,
           CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           if(change_type = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
           o.adj_close AS old_adj_close, n.adj_close AS new_adj_close,
           o.volume AS old_volume, n.volume AS new_volume
    FROM o FULL JOIN n USING (security_name, series, trade_date)
    WHERE changed_columns IS DISTINCT FROM ''""",
)

RAW_FIELDS = build_query(
    _LOADED,
    f"SELECT security_name, file_name, trade_date, {_NUMERIC_COLUMNS_SQL} FROM price_lines_texts",
)

TYPED_LINES = build_query(
    _LOADED,
    f"SELECT line_id, trade_date, {_NUMERIC_COLUMNS_SQL}, reason FROM price_lines_typed",
)

FILE_SYMBOLS = """
    SELECT DISTINCT folder, file_name, split_part(file_name, '.', 1) AS symbol,
           file_name[:-5] AS series
    FROM price_lines WHERE folder IN ('stocks', 'etfs') AND file_name LIKE '%.csv'"""

LINE_ASSET_CLASSES = """
    SELECT line_id, folder, file_name,
           CASE folder WHEN 'stocks' THEN 'stocks' WHEN 'etfs' THEN 'ETFs' END AS security_name
    FROM price_lines"""

BOTH_DELIVERIES = build_query(
    _LOADED,
    _RESENT,
    f"""SELECT 1 AS delivery, {BAR_COLUMNS} FROM price_lines_typed WHERE reason IS NULL
    UNION ALL
    SELECT 2, {BAR_COLUMNS} FROM resent_lines_typed WHERE reason IS NULL""",
)

FILE_PREVIEWS = """
    SELECT folder, file_name,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id)::INT AS line_no,
           line_text
    FROM price_lines QUALIFY line_no <= 10"""
