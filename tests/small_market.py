"""Generate a small synthetic dataset with edge cases and a baseline volume per instrument."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barcast.schemas import LINES_SCHEMA, RAW_COLUMNS
from barcast.sources.dataset import TABLES, table_path
from tests.brute_force import EDGE_CASE_VALUES, random_forest
from tests.support import (
    FIRST_DAY,
    HEADER,
    NOON,
    bar,
    make_predict_url,
    make_request,
    update,
)

NAMES = ("NA", "007", "B", "B.A", "b", "Q, P")
LAST_DAY_NO = (date(2024, 12, 31) - FIRST_DAY).days


def write_small_market(data_dir):
    rng = random.Random(0)
    bars, lines, updates = [], [], []
    for folder_name, asset_class in (("stocks", "stocks"), ("etfs", "ETFs")):
        for rank, series in enumerate(NAMES):
            instrument_key = {"series": series, "security_name": asset_class}
            history = _generate_price_history(
                rng, len(bars), 1000.0 * 3**rank, instrument_key
            )
            bars += history
            csv_lines = [HEADER, *map(_to_csv_line, history), "", "2024-01-02,junk"]
            lines += [(folder_name, f"{series}.csv", text) for text in csv_lines]
            for day_no in (LAST_DAY_NO + 1, LAST_DAY_NO - 90, None):
                updates += [
                    update(len(updates), rng.randrange(9), day_no, **instrument_key)
                ] * 2

    urls = [
        make_predict_url(1000 * 3 ** rng.uniform(0, 5), rng.uniform(9, 11))
        for _ in range(200)
    ]
    urls += [None, "/health", "/predict", make_predict_url("nan", "%")]
    tables = {
        "price_bars": rng.sample(bars, len(bars)),
        "price_lines": [
            dict(zip(LINES_SCHEMA.names, (n, *line))) for n, line in enumerate(lines)
        ],
        "resent_lines": [],
        "bar_updates": updates,
        "api_requests": [make_request(n, n, url) for n, url in enumerate(urls)] * 2,
        "saved_models": [
            {"model_id": 1, "model_path": "first", "saved_at": NOON - timedelta(90)}
        ],
        "forest_nodes": random_forest(0, n_trees=5)
        .nodes.assign(model_id=1)
        .to_dict("records"),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def _generate_price_history(rng, first_id, base_volume, instrument_key):
    day_nos = [None, *sorted(LAST_DAY_NO - rng.randrange(600) for _ in range(400))]
    bars = [
        bar(
            bar_id,
            day_no,
            base_volume * rng.randrange(6, 11),
            rng.randrange(36, 45) / 4,
            **instrument_key,
        )
        for bar_id, day_no in enumerate(day_nos, first_id)
    ]
    for column in ("volume", "adj_close", "open_price"):
        rng.choice(bars)[column] = rng.choice(EDGE_CASE_VALUES)
    return bars


def _to_csv_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in RAW_COLUMNS.values()
    )
