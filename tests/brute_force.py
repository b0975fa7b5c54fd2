"""Brute-force Python reference implementations used to verify the Spark jobs."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pandas as pd

from barcast.models.forest import Forest
from tests.support import NOON, bar

EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -5.0)


def is_finite(value):
    return value is not None and math.isfinite(value)


def compute_rolling(agg_func, values, window):
    """Aggregate each rolling window, returning None if it is incomplete or not all finite."""
    frames = (values[max(0, end - window) : end] for end in range(1, len(values) + 1))
    return [
        (
            float(agg_func(frame))
            if len(frame) == window and all(map(is_finite, frame))
            else None
        )
        for frame in frames
    ]


def group_by_instrument(bars):
    """Group bars by instrument, sorted by trade date and bar ID, skipping null dates."""
    grouped = defaultdict(list)
    for row in sorted((b for b in bars if b["trade_date"]), key=_bar_sort_key):
        grouped[row["security_name"], row["series"]].append(row)
    return grouped


def features(bars, window):
    """Add the volume moving average and the adjusted close rolling median to each bar."""
    defaults = {"vol_moving_avg": None, "adj_close_rolling_med": None}
    result = [row | defaults for row in bars if not row["trade_date"]]
    for history in group_by_instrument(bars).values():
        means = compute_rolling(
            statistics.fmean, [row["volume"] for row in history], window
        )
        medians = compute_rolling(
            statistics.median, [row["adj_close"] for row in history], window
        )
        result += [
            row | dict(zip(defaults, stats))
            for row, *stats in zip(history, means, medians)
        ]
    return result


def upsert_bars(bars, updates):
    """Upsert the latest update per instrument and date, using ``update_id`` as ``bar_id``."""
    sorted_updates = sorted(
        updates, key=lambda row: (row["received_at"], row["update_id"])
    )
    latest_updates = {
        _instrument_date_key(row): row for row in sorted_updates if row["trade_date"]
    }
    unchanged_bars = [
        row for row in bars if _instrument_date_key(row) not in latest_updates
    ]
    return unchanged_bars + [
        row | {"bar_id": row["update_id"]} for row in latest_updates.values()
    ]


def select_columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def random_bars(seed, count, n_days, odd_share=0.02):
    """Generate unsorted bars with edge-case values, duplicate dates and ~50% skew to one ETF."""
    rng = random.Random(seed)
    instruments = [("ETFs", "HOT")] * 4 + [
        ("stocks", name) for name in ("HOT", "hot", "B", "B.A")
    ]

    def maybe_corrupt(value):
        return rng.choice(EDGE_CASE_VALUES) if rng.random() < odd_share else value

    rows = []
    for bar_id in rng.sample(range(1, 10 * count), count):
        security_name, series = rng.choice(instruments)
        day_no = None if rng.random() < odd_share else rng.randrange(n_days)
        volume = maybe_corrupt(rng.randrange(1, 500) * 100.0)
        price = maybe_corrupt(rng.randrange(1, 400) / 4)
        rows.append(bar(bar_id, day_no, volume, price, series, security_name))
    return rows


def random_updates(seed, count, n_days):
    """Generate updates for ``random_bars``, including duplicates, corrections and null dates."""
    rng = random.Random(seed)
    bars = random_bars(seed, count, n_days, odd_share=0.05)
    updates = [
        row
        | {
            "update_id": 100_000 + i,
            "received_at": NOON + timedelta(hours=rng.randrange(3)),
        }
        for i, row in enumerate(bars + [row | {"volume": 7.0} for row in bars[::3]])
    ]
    return rng.sample(updates + updates[::4], len(updates) + len(updates[::4]))


def random_forest(seed, n_trees=3, depth=3, threshold_sampler=None):
    """Build full trees with shuffled node numbers and splits drawn by ``threshold_sampler``."""
    rng = random.Random(seed)
    sample_threshold = threshold_sampler or (
        lambda rng, feature: rng.randrange(1, 10) * (10.0 if feature else 5000.0)
    )
    nodes = []
    for tree_no in range(n_trees):
        n_nodes = 2 ** (depth + 1) - 1
        node_ids = [0, *rng.sample(range(1, n_nodes), n_nodes - 1)]
        for i, node_no in enumerate(node_ids):
            node = {
                "feature_no": -1,
                "threshold": 0.0,
                "left_no": -1,
                "right_no": -1,
                "gain": 0.0,
            }
            if 2 * i + 1 < n_nodes:
                feature = rng.randrange(2)
                children = {
                    "left_no": node_ids[2 * i + 1],
                    "right_no": node_ids[2 * i + 2],
                }
                node = {
                    "feature_no": feature,
                    "threshold": sample_threshold(rng, feature),
                    "gain": 1.0,
                }
                node |= children
            node_stats = {
                "node_value": rng.uniform(0, 5e4),
                "impurity": 1.0,
                "n_samples": 10,
            }
            nodes.append({"tree_no": tree_no, "node_no": node_no} | node | node_stats)
    return Forest(pd.DataFrame(nodes))


def make_leaf_finder(forest):
    """Return a function that maps a feature pair to its leaf in each tree."""
    nodes = {(node.tree_no, node.node_no): node for node in forest.nodes.itertuples()}
    roots = [node for node in nodes.values() if node.node_no == 0]

    def find_leaves(*feature_values):
        leaves = []
        for node in roots:
            while node.feature_no != -1:
                goes_left = feature_values[node.feature_no] <= node.threshold
                node = nodes[node.tree_no, node.left_no if goes_left else node.right_no]
            leaves.append(node)
        return leaves

    return find_leaves


def make_predictor(forest):
    """Return a function mapping a feature pair to its prediction (None unless both are finite)."""
    find_leaves = make_leaf_finder(forest)

    def predict(*feature_values):
        if all(map(is_finite, feature_values)):
            return statistics.fmean(
                leaf.node_value for leaf in find_leaves(*feature_values)
            )
        return None

    return predict


def _bar_sort_key(row):
    return row["trade_date"], row["bar_id"]


def _instrument_date_key(row):
    return row["security_name"], row["series"], row["trade_date"]
