"""Check reports against hand-calculated expected values on small inputs."""

import math
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql.functions import col

from barcast.functions.times import start_of_day
from barcast.models.catalog import validate_models
from barcast.models.forest import Forest
from barcast.models.scoring import with_explanation, with_prediction
from barcast.models.store import save_model
from barcast.operators import evaluation, features, profiles, quality, traffic
from barcast.operators.examples import training_set
from barcast.operators.reconciliation import find_discrepancies
from barcast.operators.requests import get_valid_requests
from barcast.operators.updates import to_stored_schema
from barcast.plans.scoring import rescore
from barcast.schemas import (
    BARS_SCHEMA,
    FEATURE_VALUES_SCHEMA,
    FEATURE_COLUMNS,
    NODES_SCHEMA,
    build_schema,
)
from barcast.sources.local import create_local_dataframe
from tests.support import (
    NOON,
    assert_same_rows,
    bar,
    bars_table,
    catalog_tables,
    day,
    make_predict_url,
    make_request,
    requests_table,
    collect_rows,
)


def split(tree_no, node_no, feature_no, threshold, left_no, value, gain, samples):
    return (
        tree_no,
        node_no,
        feature_no,
        threshold,
        left_no,
        left_no + 1,
        value,
        0.0,
        gain,
        samples,
    )


def make_leaf(tree_no, node_no, value):
    return tree_no, node_no, -1, 0.0, -1, -1, value, 0.0, 0.0, 1


def make_forest(*nodes):
    return Forest(pd.DataFrame(nodes, columns=NODES_SCHEMA.names))


# Predicts 15 when volume <= 10 and price <= 5, 25 when only price is above its threshold,
# 30 when only volume is, and 60 when both are.
FOREST = make_forest(
    split(0, 0, 0, 10.0, 1, 30.0, gain=3.0, samples=10),
    make_leaf(0, 1, 10.0),
    split(0, 2, 1, 5.0, 3, 50.0, gain=2.0, samples=5),
    make_leaf(0, 3, 40.0),
    make_leaf(0, 4, 80.0),
    split(1, 0, 1, 5.0, 1, 26.0, gain=1.0, samples=10),
    make_leaf(1, 1, 20.0),
    make_leaf(1, 2, 40.0),
)
CONSTANT_FOREST = make_forest(make_leaf(0, 0, 20.0))


def example(day_no, moving_avg, rolling_median, label, **overrides):
    return bar(day_no, day_no, label, **overrides) | dict(
        zip(FEATURE_COLUMNS, (moving_avg, rolling_median))
    )


def features_table(spark, rows):
    return create_local_dataframe(
        spark, rows, build_schema(BARS_SCHEMA, FEATURE_VALUES_SCHEMA)
    )


def examples_table(spark, rows):
    return features_table(spark, rows).withColumnRenamed("volume", "label")


def test_session_features_use_last_bar_even_with_null_value(spark):
    bars = [
        bar(1, 0, 10.0, 1.0),
        bar(3, 1, 30.0, 4.0),
        bar(2, 1, 99.0, 99.0),
        bar(4, None),
    ]
    bars += [bar(5, 2, 50.0, 5.0), bar(6, 2, None, 8.0)]
    result_df = features.session_features(bars_table(spark, bars), 2)
    assert_same_rows(
        result_df.select("bar_id", "n_bars", *FEATURE_COLUMNS),
        [(1, 1, None, None), (3, 2, 20.0, 2.5), (6, 2, None, 6.0)],
    )


def test_finite_volumes_are_summed_across_share_classes(spark):
    volumes = [("B.A", 0, 99.0), ("B.A", 0, 1.0), ("B.B", 0, 2.0), ("B.A", 1, 7.0)]
    volumes += [("B.B", 1, math.inf), ("B.A", 2, math.nan), ("b", 1, 5.0)]
    bars = [
        bar(n, day_no, volume, series=name)
        for n, (name, day_no, volume) in enumerate(volumes)
    ]
    assert_same_rows(
        features.symbol_volume_average(bars_table(spark, bars), 2).drop(
            "security_name"
        ),
        [
            ("B", day(0), 2, 3.0, None),
            ("B", day(1), 2, 7.0, 5.0),
            ("B", day(2), 1, None, None),
            ("b", day(1), 1, 5.0, None),
        ],
    )


def test_one_missing_value_nulls_features_for_full_window(spark):
    bars = [bar(n, n, None if n == 40 else 1.0) for n in range(75)] + [bar(99, None)]
    assert_same_rows(
        quality.compute_feature_coverage(
            bars_table(spark, [*bars, bar(100, 0, series="NEW")])
        ),
        [
            ("stocks", "A", 76, 1, 29, 30, 16, day(29), day(74)),
            ("stocks", "NEW", 1, 0, 1, 0, 0, None, None),
        ],
    )


def test_profile_statistics_use_only_finite_values(spark):
    volumes = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0, None, math.nan, -math.inf]
    rows = [example(n, None, 1.0, volume) for n, volume in enumerate(volumes)]
    profile_df = profiles.profile_numeric_columns(features_table(spark, rows))
    stats_by_column = {row[1]: row[2:] for row in collect_rows(profile_df)}
    assert stats_by_column["volume"] == pytest.approx((2, 1, 8, 2, 9, 5, 2))
    assert stats_by_column["vol_moving_avg"] == (11, 0, 0, None, None, None, None)


def test_rank_correlation_uses_average_rank_for_ties(spark):
    pairs = [(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (7.0, 4.0)]
    rows = [
        example(n, moving_avg, 5.0, label)
        for n, (moving_avg, label) in enumerate(pairs)
    ]
    # Deviations from the mean are (-2, -1, -1, 4) for the feature, (-1.5, 0, 0, 1.5) for its ranks,
    # and (-1.5, 0.5, -0.5, 1.5) for both the label and its ranks.
    assert_same_rows(
        profiles.compute_feature_correlations(examples_table(spark, rows)),
        [
            (FEATURE_COLUMNS[0], 4, 9 / math.sqrt(22 * 5), math.sqrt(0.9)),
            (FEATURE_COLUMNS[1], 4, None, None),
        ],
    )


def test_tied_predictions_use_calibration_bin_of_lowest_rank(spark):
    points = [(10.0, 5.0, 8.0)] + [(10.0, 6.0, 20.0)] * 3 + [(11.0, 5.0, 1.0)] * 14
    rows = [
        example(n, *point) for n, point in enumerate(points + [(11.0, 6.0, 7.0)] * 2)
    ]
    assert_same_rows(
        evaluation.calibration(with_prediction(examples_table(spark, rows), FOREST)),
        [
            (1, 4, 15.0, 25.0, 22.5, 17.0),
            (3, 14, *[30.0] * 3, 1.0),
            (10, 2, *[60.0] * 3, 7.0),
        ],
    )


def test_input_drift_assigns_boundary_values_to_lower_bin(spark):
    examples_df = examples_table(
        spark, [example(n, float(n), 5.0, 1.0) for n in range(1, 11)]
    )
    requests = [
        make_request(n, 0, make_predict_url(1 if n < 3 else 1.5, 5)) for n in range(5)
    ]
    result_df = traffic.compute_input_drift(
        get_valid_requests(requests_table(spark, requests * 2)), examples_df
    )

    def psi(*bins):
        return sum(n_bins * (p - q) * math.log(p / q) for n_bins, p, q in bins)

    assert_same_rows(
        result_df,
        [
            (
                NOON.date(),
                FEATURE_COLUMNS[0],
                5,
                psi((1, 0.35, 0.1), (1, 0.25, 0.1), (8, 0.05, 0.1)),
            ),
            (
                NOON.date(),
                FEATURE_COLUMNS[1],
                5,
                psi((1, 0.55, 0.7), (9, 0.05, 1 / 30)),
            ),
        ],
    )


def test_errors_per_year_and_per_model(spark):
    rows = [example(0, 10.0, 5.0, 12.0), example(365, 20.0, 9.0, 65.0)]
    examples_df = examples_table(spark, [*rows, example(366, 4.0, 6.0, 25.0)])
    assert_same_rows(
        evaluation.errors_by_instrument(with_prediction(examples_df, FOREST)).drop(
            "security_name"
        ),
        [
            ("A", 2020, 2, 38.5, 37.5, 4.0, 17.0, 23.5),
            ("A", 2021, 1, 25.0, 25.0, 0.0, 0.0, 21.0),
        ],
    )
    assert_same_rows(
        evaluation.compare_models(examples_df, {1: FOREST, 2: CONSTANT_FOREST}),
        [
            (1, 3, 8 / 3, 34 / 3, 68 / 3, 2470 / 3),
            (2, 3, 58 / 3, 2114 / 3, 68 / 3, 2470 / 3),
        ],
    )


def test_rescore_scores_each_valid_request_once_with_both_models(spark, tmp_path):
    old_path, new_path, output = (
        str(tmp_path / name) for name in ("old", "new", "out")
    )
    save_model(spark, FOREST, old_path)
    save_model(spark, CONSTANT_FOREST, new_path)
    requests = [make_request(1, 0, make_predict_url(11, 5))] * 2 + [
        make_request(2, 0, make_predict_url("x", 5))
    ]
    assert collect_rows(
        rescore(requests_table(spark, requests), old_path, new_path, output)
    ) == [(1, 11, 5, 30, 20)]


def test_training_set_keeps_row_missing_only_open_price(spark):
    rows = [example(1, 2.0, 3.0, 4.0, open_price=None), example(2, math.nan, 3.0, 4.0)]
    rows += [
        example(3, 2.0, None, 4.0),
        example(4, 2.0, 3.0, None),
        example(None, 2.0, 3.0, 4.0),
    ]
    assert collect_rows(training_set(features_table(spark, rows))) == [
        (1, datetime(2020, 1, 2), [2.0, 3.0], 4.0)
    ]


def test_start_of_day_returns_midnight_or_null_for_invalid_input(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    rows = [
        {"text": "2018-11-04", "day": date(2018, 11, 4)},
        {"text": "2023-02-29"},
        {"text": "?"},
    ]
    df = create_local_dataframe(spark, rows, "text string, day date")
    result_df = df.select(
        start_of_day(col("text")).alias("a"), start_of_day(col("day")).alias("b")
    )
    assert collect_rows(result_df) == [
        (datetime(2018, 11, 4),) * 2,
        (None, None),
        (None, None),
    ]


def test_feature_importances_are_normalized_per_tree_then_averaged(spark):
    models = {"a": ('{"numTrees":2}', FOREST), "b": ('{"numTrees":1}', CONSTANT_FOREST)}
    # The first tree's sample-weighted gains are 30 and 10; the second tree splits only on price.
    assert_same_rows(
        validate_models(*catalog_tables(spark, models)),
        [(1, 2, 2, 8, "ok", 0.375, 0.625), (2, 1, 1, 1, "ok", None, None)],
    )


def test_explanation_attributes_each_contribution_to_split_feature(spark):
    examples_df = examples_table(
        spark, [example(0, 11.0, 5.0, 0.0), example(1, 10.0, 6.0, 0.0)]
    )
    result_df = with_explanation(examples_df, FOREST)
    assert_same_rows(
        result_df.select("base_value", "volume_effect", "price_effect", "prediction"),
        [(28.0, 10.0, -8.0, 30.0), (28.0, -10.0, 7.0, 25.0)],
    )


def test_reconciliation_tolerates_only_feature_rounding_errors(spark):
    def make_stored_df(*rows):
        return to_stored_schema(
            features_table(spark, [example(n, *row) for n, row in enumerate(rows)])
        )

    matching_rows = [(None, math.nan, math.nan), (math.inf, 0.0, None)]
    stored_df = make_stored_df(
        *matching_rows,
        (1e12, 0.0, 1.0),
        (1.0, 1.0, 1.0),
        (1.0, 1.0, None),
        (1.0, math.inf, 1.0)
    )
    expected_df = make_stored_df(
        *matching_rows,
        (1e12 + 9, 1e-10, 1.0),
        (1.0, None, 1.0),
        (1.0, 1.0, math.nan),
        (1.0, 1.0, 1.0)
    )
    result_df = find_discrepancies(stored_df, expected_df).select("row_id", "finding")
    assert_same_rows(result_df, [(3, "stale"), (4, "stale"), (5, "stale")])
