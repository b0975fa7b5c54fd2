"""Shared assertion helpers and test data builders."""

import contextlib
import io
import math
import re
from datetime import date, datetime, timedelta

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from barcast import schemas
from barcast.settings import BLOCK_ROWS, BROADCAST_BYTES
from barcast.sources.dataset import TABLES, table_path
from barcast.sources.local import create_local_dataframe
from barcast.sources.raw_files import archive_folders

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
FIRST_DAY = date(2020, 1, 1)
NOON = datetime(2025, 3, 3, 12)

# Force small inputs through the large-data code paths: key splitting and salted joins.
LARGE_DATA_CONF = {
    BLOCK_ROWS: "40",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets, with a relative ``tolerance`` for doubles."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == expected_schema
    ), f"{df.dtypes} instead of {expected_schema}"
    assert_same_rows(actual, expected)


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def day(day_no):
    return None if day_no is None else FIRST_DAY + timedelta(days=day_no)


def bar(
    bar_id,
    day_no,
    volume=1.0,
    adj_close=1.0,
    series="A",
    security_name="stocks",
    **overrides,
):
    return {
        "bar_id": bar_id,
        "security_name": security_name,
        "symbol": series.split(".")[0],
        "series": series,
        "trade_date": day(day_no),
        **dict.fromkeys(schemas.PRICE_COLUMNS, 1.0),
        "adj_close": adj_close,
        "volume": volume,
        **overrides,
    }


def update(update_id, minute, day_no, **values):
    metadata = {"update_id": update_id, "received_at": NOON + timedelta(minutes=minute)}
    return bar(None, day_no, **values) | metadata


def make_request(request_id, minute, target):
    url = None if target is None else f"http://scoring.example:8000{target}"
    return {
        "request_id": request_id,
        "received_at": NOON + timedelta(minutes=minute),
        "url": url,
    }


def make_predict_url(volume, price):
    return f"/predict?vol_moving_avg={volume}&adj_close_rolling_med={price}"


def bars_table(spark, rows):
    return create_local_dataframe(spark, rows, schemas.BARS_SCHEMA)


def updates_table(spark, rows):
    return create_local_dataframe(spark, rows, schemas.UPDATES_SCHEMA)


def requests_table(spark, rows):
    return create_local_dataframe(spark, rows, schemas.REQUESTS_SCHEMA)


def catalog_tables(spark, models):
    """Build ``saved_models`` and ``forest_nodes`` from ``{path: (metadata, forest or None)}``."""
    model_rows, node_rows = [], []
    for model_id, (path, (metadata, forest)) in enumerate(models.items(), 1):
        model_rows.append(
            {"model_id": model_id, "model_path": path, "metadata_json": metadata}
        )
        if forest is not None:
            node_rows += forest.nodes.assign(model_id=model_id).to_dict("records")
    return (
        create_local_dataframe(spark, model_rows, schemas.SAVED_MODELS_SCHEMA),
        create_local_dataframe(spark, node_rows, schemas.FOREST_NODES_SCHEMA),
    )


def write_archive(root, files):
    """Write ``{"folder/name": [lines]}`` under ``root`` and return the asset class folders."""
    for folder in schemas.ASSET_CLASSES:
        (root / folder).mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (root / path).parent.mkdir(exist_ok=True)
        (root / path).write_bytes("\n".join(lines).encode())
    return archive_folders(str(root))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected
