"""Test forest scoring, persistence, validation and editing against a reference tree traversal."""

import math
import random
import shutil
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressionModel

from barcast.functions.errors import mae, mse
from barcast.models import editing, registry, store
from barcast.models.catalog import Catalog, load_startup_forest, validate_models
from barcast.models.fitting import ForestSettings, fit_forest, extract_forest
from barcast.models.forest import Forest, ModelError
from barcast.models.scoring import MAX_LOOKUP_CELLS, with_explanation, with_prediction
from barcast.operators import evaluation
from barcast.operators.examples import assemble_features
from barcast.schemas import FEATURE_COLUMNS
from barcast.sources.local import create_local_dataframe
from tests.brute_force import (
    EDGE_CASE_VALUES,
    make_leaf_finder,
    make_predictor,
    random_forest,
)
from tests.support import assert_same_rows, catalog_tables, collect_rows

COLUMNS = (*FEATURE_COLUMNS, "label")


def examples_table(spark, rows):
    schema = ", ".join(f"{name} double" for name in COLUMNS)
    return create_local_dataframe(
        spark, [dict(zip(COLUMNS, row)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    pairs = [(rng.randrange(21) * 2500.0, rng.randrange(21) * 5.0) for _ in range(120)]
    return [
        (volume, price, volume * rng.uniform(0.5, 1.5) + 90 * price)
        for volume, price in pairs
    ]


@pytest.fixture(scope="module")
def fitted(spark, rows):
    return fit_forest(examples_table(spark, rows))


@pytest.mark.parametrize("depth", [0, 1, 5])
def test_lookup_matches_traversal_at_threshold_boundaries(spark, depth):
    thresholds = [-1e308, -5e-324, -0.0, 0.0, 0.1, 7.0, math.inf, -math.inf]
    forest = random_forest(depth, 4, depth, lambda rng, _: rng.choice(thresholds))
    boundaries = [
        math.nextafter(t, toward)
        for t in thresholds
        for toward in (-math.inf, t, math.inf)
    ]
    points = [
        (x, y) for x in (*boundaries, *EDGE_CASE_VALUES) for y in (*boundaries, None)
    ]
    scored_df = with_prediction(examples_table(spark, points), forest).select(
        "prediction"
    )
    predict = make_predictor(forest)
    assert [value for (value,) in collect_rows(scored_df)] == pytest.approx(
        [predict(*p) for p in points]
    )


def test_scoring_falls_back_to_traversal_above_lookup_limit(spark, rows):
    forest = random_forest(
        0, 12, 6, lambda rng, feature: rng.uniform(0, 100 if feature else 5e4)
    )
    assert forest.grid.size > MAX_LOOKUP_CELLS
    points = [row[:2] for row in rows] + [(value, 1.0) for value in EDGE_CASE_VALUES]
    predict = make_predictor(forest)
    scored_df = with_prediction(examples_table(spark, points), forest).drop("label")
    assert_same_rows(scored_df, [(*point, predict(*point)) for point in points])


def test_base_value_and_feature_contributions_sum_to_prediction(spark, rows):
    forest = random_forest(1)
    find_leaves = make_leaf_finder(forest)
    for row in with_explanation(examples_table(spark, rows), forest).collect():
        values = [leaf.node_value for leaf in find_leaves(*row[:2])]
        assert (row.tree_low, row.tree_high) == (min(values), max(values))
        assert row.base_value + row.volume_effect + row.price_effect == pytest.approx(
            fmean(values)
        )


def test_saved_forest_matches_mllib_predictions_and_metrics(
    spark, tmp_path, rows, fitted
):
    path = str(tmp_path / "model")
    store.save_model(spark, fitted, path)
    examples_df = examples_table(spark, rows)
    actual_df = with_prediction(examples_df, store.load_model(spark, path))
    mllib_df = RandomForestRegressionModel.load(path).transform(
        assemble_features(examples_df)
    )
    assert_same_rows(actual_df, mllib_df.drop("features"), tolerance=1e-12)
    expected = [
        RegressionEvaluator(metricName=name).evaluate(mllib_df)
        for name in ("mae", "mse")
    ]
    assert list(actual_df.agg(mae(), mse()).first()) == pytest.approx(expected)


def test_fit_recovers_step_function_exactly(spark):
    step_rows = [(x, y, 100 * x + 10 * y) for x in (0.0, 1.0) for y in (0.0, 1.0)]
    model = fit_forest(
        examples_table(spark, step_rows * 50), ForestSettings(features_per_node=2)
    )
    scored_df = with_prediction(
        examples_table(spark, step_rows), extract_forest(spark, model)
    )
    assert_same_rows(scored_df.drop("label"), step_rows)


def test_truncated_forest_matches_shallow_forest(spark, rows, fitted):
    shallow = extract_forest(
        spark, fit_forest(examples_table(spark, rows), ForestSettings(max_depth=3))
    )
    points = np.array(rows)[:, :2]
    truncated = extract_forest(spark, fitted).cut_at(3)
    assert truncated.predict(points) == pytest.approx(shallow.predict(points))


def test_save_model_is_atomic_and_requires_explicit_overwrite(
    spark, tmp_path, stop_before_rename
):
    path = str(tmp_path / "0/model")
    stop_before_rename("0/model")
    with pytest.raises(OSError, match="on purpose"):
        store.save_model(spark, random_forest(1), path)
    with pytest.raises(ModelError):
        store.load_model(spark, path)

    store.save_model(spark, random_forest(1), path)
    with pytest.raises(FileExistsError):
        store.save_model(spark, random_forest(2), path)
    store.save_model(spark, random_forest(2), path, overwrite=True)
    assert store.load_model(spark, path).nodes.equals(random_forest(2).nodes)


def test_corrupt_models_are_rejected_and_never_served(spark, tmp_path, fitted):
    registry_path = str(tmp_path / "registry")
    valid_model_path = tmp_path / "whole"
    fitted.save(str(valid_model_path))
    registry.promote(spark, registry_path, str(valid_model_path))

    # Deliberately corrupt models: a metadata-only copy and a truncated node table.
    shutil.copytree(valid_model_path / "metadata", tmp_path / "no trees/metadata")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut/nodes.json").write_text('{"tree_no": [0')
    for name in ("no trees", "cut", "absent"):
        with pytest.raises(ModelError):
            registry.promote(spark, registry_path, str(tmp_path / name))
    assert registry.served_model_path(spark, registry_path).endswith("whole")

    nodes = random_forest(1).nodes
    for invalid_nodes in (nodes[1:], nodes[:-1], nodes[:0], nodes.assign(feature_no=2)):
        with pytest.raises(ModelError):
            Forest(invalid_nodes)


def test_declared_tree_count_requires_valid_json_and_integer_value(spark):
    # Synthetic metadata, most of it deliberately malformed.
    tree_counts = {
        '{"numTrees":3}': 3,
        ' {"numTrees":3.0} ': 3,
        '{"numTrees":2,"a":{}}': 2,
    }
    tree_counts |= dict.fromkeys(
        ['{"numTrees":3,"u', '{"numTrees":3}x', '{"numTrees":3},1', "", None]
    )
    tree_counts |= dict.fromkeys(
        ['{"numTrees":"3"}', '{"numTrees":3.5}', '{"a":{"numTrees":3}}', "3"]
    )
    models = {
        str(n): (metadata, random_forest(n, depth=0))
        for n, metadata in enumerate(tree_counts)
    }
    report = (
        validate_models(*catalog_tables(spark, models)).orderBy("model_id").collect()
    )
    assert [row.declared_trees for row in report] == list(tree_counts.values())
    assert [row.status for row in report[1:4]] == [
        "ok",
        "wrong_tree_count",
        "bad_metadata",
    ]
    assert {row.volume_importance for row in report} == {None}


def test_large_unbinned_forest_supports_editing_and_permutation_importance(spark, rows):
    forest = random_forest(
        5, 100, 7, lambda rng, feature: rng.uniform(0, 100 if feature else 5e4)
    )
    assert forest.grid.size > 10**7
    examples_df, (*columns, labels) = examples_table(spark, rows), np.array(rows).T
    points = np.column_stack(columns)

    _, report = editing.refresh_leaves(forest, examples_df)
    assert report["n_examples"].sum() == 100 * len(rows)
    assert report["n_examples"] @ report["new_value"] == pytest.approx(
        100 * labels.sum()
    )
    last_step = editing.rank_trees(forest, examples_df)[99]
    assert last_step["mse"] == pytest.approx(
        np.mean((forest.predict(points) - labels) ** 2)
    )
    permuted_points = np.column_stack(
        [np.repeat(columns[0], len(rows)), np.tile(columns[1], len(rows))]
    )
    expected = np.abs(
        forest.predict(permuted_points) - np.tile(labels, len(rows))
    ).mean()
    shuffled_mae = (
        evaluation.permutation_importance(examples_df, forest).first().shuffled_mae
    )
    assert shuffled_mae == pytest.approx(expected)


def test_catalog_collects_only_requested_model(spark, monkeypatch):
    forests = [random_forest(seed) for seed in range(3)]
    monkeypatch.setattr(store, "MAX_NODES", len(forests[0].nodes))
    models = {str(n): ('{"numTrees":3}', forest) for n, forest in enumerate(forests)}
    models_df, nodes_df = catalog_tables(spark, models)
    assert list(load_startup_forest(nodes_df).nodes["node_value"]) == list(
        forests[0].nodes["node_value"]
    )
    assert list(
        Catalog(models_df, nodes_df).forests(models_df.filter("model_id = 2"))
    ) == [2]


def test_refresh_leaves_uses_mean_label_or_falls_back_to_old_value(spark, rows):
    forest = random_forest(2)
    refreshed, report = editing.refresh_leaves(forest, examples_table(spark, rows))
    find_leaves = make_leaf_finder(forest)
    for leaf in report.itertuples():
        labels = [
            y
            for *point, y in rows
            if leaf.Index in {node.Index for node in find_leaves(*point)}
        ]
        assert leaf.n_examples == len(labels)
        assert leaf.new_value == pytest.approx(fmean(labels or [leaf.old_value]))
        assert refreshed.nodes["node_value"][leaf.Index] == leaf.new_value
    assert forest.nodes.equals(random_forest(2).nodes)


def test_greedy_tree_selection_matches_brute_force(spark, rows):
    forest = random_forest(3, n_trees=7)
    find_leaves = make_leaf_finder(forest)

    def compute_mse(trees):
        return fmean(
            (fmean(find_leaves(*p)[t].node_value for t in trees) - y) ** 2
            for *p, y in rows
        )

    selected = []
    steps = editing.rank_trees(forest, examples_table(spark, rows))
    for step in steps:
        selected.append(
            min(
                set(range(7)) - set(selected),
                key=lambda tree: compute_mse([*selected, tree]),
            )
        )
        assert (step["tree_no"], step["mse"]) == (
            selected[-1],
            pytest.approx(compute_mse(selected)),
        )
    best_trees = editing.keep_best_trees(forest, steps).tree_nos
    assert len(steps) == 7
    assert compute_mse(best_trees) == pytest.approx(min(step["mse"] for step in steps))


def test_permutation_importance_averages_error_over_all_row_pairs(spark, rows):
    forest = random_forest(4)
    predict = make_predictor(forest)
    base_mae = fmean(abs(predict(v, p) - y) for v, p, y in rows)
    volume_mae = fmean(
        abs(predict(other[0], p) - y) for _, p, y in rows for other in rows
    )
    price_mae = fmean(
        abs(predict(v, other[1]) - y) for v, _, y in rows for other in rows
    )
    assert_same_rows(
        evaluation.permutation_importance(examples_table(spark, rows), forest),
        [
            (FEATURE_COLUMNS[0], len(rows), base_mae, volume_mae),
            (FEATURE_COLUMNS[1], len(rows), base_mae, price_mae),
        ],
    )
