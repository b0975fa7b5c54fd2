"""Sampling, approximation and training tests: exact counts, error bounds and holdout accuracy."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barcast.functions.errors import mse
from barcast.models import registry, store
from barcast.models.fitting import ForestSettings, NoExamplesError
from barcast.models.forest import Forest
from barcast.models.scoring import with_prediction
from barcast.operators.baselines import fit_instrument_baselines
from barcast.operators.examples import (
    cut_off_date,
    prepare_examples,
    next_bar_examples,
    with_train_test_split,
)
from barcast.operators.features import with_features
from barcast.plans import end_to_end, model_selection
from barcast.plans.training import train_volume_model
from barcast.queries import (
    evaluation,
    inputs,
    inputs_sql,
    serving,
    serving_sql,
    training,
)
from barcast.queries.ingest_sql import ARCHIVE_FEATURES
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY
from barcast.sources.scratch import materialize
from tests import brute_force
from tests.small_market import write_small_market
from tests.support import assert_same_rows, bar, bars_table, day, run_sql

INPUTS = list(FEATURE_COLUMNS)


@pytest.fixture(scope="module", params=["small market", "full tables"])
def data_dir(request, data_dir, tmp_path_factory):
    if request.param == "small market":
        return write_small_market(tmp_path_factory.mktemp("market"))
    return data_dir


@pytest.fixture(scope="module")
def examples(data_dir):
    """Return all examples with the startup model's predictions, computed in DuckDB."""
    select_sql = (
        "SELECT *, year(trade_date) AS trade_year FROM scored ORDER BY trade_date"
    )
    return run_sql(
        inputs_sql.build_query(inputs_sql.SCORED_EXAMPLES, select_sql), data_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return materialize(inputs.features(spark, data_dir))


@pytest.fixture(scope="module")
def earlier_and_later(examples):
    is_train = (
        examples.trade_date <= examples.trade_date[math.ceil(len(examples) * 4 / 5) - 1]
    )
    return examples[is_train], examples[~is_train]


def is_about_a_fifth(count, total, tolerance_factor=2.0):
    return abs(count - total / 5) <= tolerance_factor * math.sqrt(total)


def is_near_quantile(value, values, quantile, tolerance):
    is_equal = np.isclose(values, value, rtol=1e-12, atol=0)
    min_rank = ((values < value) & ~is_equal).mean()
    return (
        is_equal.any()
        and min_rank <= quantile + tolerance
        and min_rank + is_equal.mean() >= quantile - tolerance
    )


def test_split_is_uniform_and_independent_of_partitioning(
    spark, data_dir, features, examples
):
    split_df = training.train_test_split(spark, data_dir)
    repartitioned_df = with_train_test_split(prepare_examples(features.repartition(3)))
    assert_same_rows(
        split_df.select("bar_id", "side"), repartitioned_df.select("bar_id", "side")
    )

    assignments = examples.merge(
        split_df.select("bar_id", "side").toPandas(), validate="1:1"
    )
    assert len(assignments) == len(examples) == split_df.count()
    for keys in (list(INSTRUMENT_KEY), "trade_year", "model_id"):
        for _, group in assignments.groupby(keys):
            assert is_about_a_fifth((group.side == "test").sum(), len(group), 2.5)


def test_trained_model_outperforms_mean_baseline(spark, data_dir, examples):
    (report,) = training.train_volume_model(spark, data_dir).collect()
    assert report.n_examples == report.n_train + report.n_test == len(examples)
    assert is_about_a_fifth(report.n_test, len(examples))
    labels = examples.label
    assert report.baseline_mae == pytest.approx((labels - labels.mean()).abs().mean())
    assert report.mae**2 <= report.mse
    assert report.mae < 0.6 * report.baseline_mae


def test_trains_one_model_per_asset_class(spark, data_dir, examples):
    reports = training.train_per_asset_class(spark, data_dir).collect()
    assert {report.security_name for report in reports} == {"stocks", "ETFs"}
    for report in reports:
        labels = examples.label[examples.security_name == report.security_name]
        assert report.n_examples == len(labels)
        assert is_about_a_fifth(report.n_test, len(labels))
        assert report.baseline_mae == pytest.approx(
            (labels - labels.mean()).abs().mean()
        )
        assert report.mae < 0.65 * report.baseline_mae


def test_holdout_predictions_outperform_mean_baseline(spark, data_dir, examples):
    scored = training.predict_holdout(spark, data_dir).toPandas()
    train = scored[scored.side == "train"]
    test = scored[scored.side == "test"]
    assert sorted(scored.bar_id) == sorted(examples.bar_id)
    assert scored.prediction.between(train.label.min(), train.label.max()).all()
    assert ((test.prediction - test.label) ** 2).mean() < 0.75 * test.label.var(ddof=0)


def test_exported_trees_are_well_formed_and_fit_examples(spark, data_dir, examples):
    nodes = training.fit_forest(spark, data_dir).toPandas()
    forest = Forest(nodes.assign(impurity=0.0, gain=0.0, n_samples=0))
    feature_matrix = examples[INPUTS].to_numpy()
    assert list(forest.tree_nos) == list(range(20))
    assert len(forest.cut_at(5).nodes) == len(nodes)
    assert (
        nodes[nodes.feature_no >= 0].groupby("feature_no").threshold.nunique().max()
        <= 31
    )
    leaves = forest.nodes[forest.nodes.feature_no == -1]
    assert set(np.unique(forest.leaves(feature_matrix))) == set(leaves.index)
    assert set(zip(leaves.threshold, leaves.left_no, leaves.right_no)) == {(0, -1, -1)}
    errors = forest.predict(feature_matrix) - examples.label
    assert (errors**2).mean() < 0.6 * examples.label.var(ddof=0)


@pytest.mark.usefixtures("as_if_large")
def test_each_bar_is_paired_with_next_bar(spark):
    bars = brute_force.random_bars(2, 600, n_days=50, odd_share=0.05)
    expected = [
        (
            row["bar_id"],
            *(row[name] for name in FEATURE_COLUMNS),
            next_row["trade_date"],
            next_row["volume"],
        )
        for history in brute_force.group_by_instrument(
            brute_force.features(bars, 4)
        ).values()
        for row, next_row in zip(history, history[1:])
        if all(
            map(
                brute_force.is_finite,
                [next_row["volume"], *(row[name] for name in FEATURE_COLUMNS)],
            )
        )
    ]
    assert_same_rows(next_bar_examples(bars_table(spark, bars), 4), expected)


def test_forecast_is_evaluated_only_after_cutoff_date(spark, data_dir):
    select_sql = """SELECT bar_id, lead(trade_date) OVER bars AS date, lead(volume) OVER bars AS label
        FROM features WHERE trade_date IS NOT NULL
        WINDOW bars AS (PARTITION BY security_name, series ORDER BY trade_date, bar_id)
        QUALIFY isfinite(label + vol_moving_avg + adj_close_rolling_med) ORDER BY date"""
    pairs = run_sql(
        inputs_sql.build_query(inputs_sql.FEATURES, select_sql), data_dir
    ).to_pandas()
    is_test = pairs.date > pairs.date[math.ceil(len(pairs) * 4 / 5) - 1]
    result = training.forecast_next_volume(spark, data_dir).toPandas()
    assert sorted(result.bar_id) == sorted(pairs.bar_id[is_test])
    baseline_mae = (result.label - pairs.label[~is_test].mean()).abs().mean()
    assert (result.label - result.prediction).abs().mean() < 0.7 * baseline_mae


def test_cutoff_is_first_date_reaching_train_fraction(spark):
    assert cut_off_date(bars_table(spark, [bar(n, n) for n in range(5)])) == day(3)
    assert cut_off_date(bars_table(spark, [bar(n, n) for n in range(6)])) == day(4)


def test_tuning_saves_model_with_best_hyperparameters(
    spark, tmp_path, features, examples
):
    path = str(tmp_path / "model")
    trials = model_selection.tune_forest(features, path).toPandas()
    trials_by_params = trials.groupby(["max_depth", "features_per_node"])
    assert len(trials) == 12
    assert (
        set(trials_by_params.n_test.sum()) == set(trials.n_examples) == {len(examples)}
    )
    assert (trials.n_test / len(examples)).between(0.30, 0.37).all()
    best_params = trials_by_params.mse.mean().idxmin()
    assert trials[trials.is_best].equals(trials_by_params.get_group(best_params))
    assert trials_by_params.mse.mean().min() < 0.7 * examples.label.var(ddof=0)
    saved_model = store.load_model(spark, path)
    assert len(saved_model.cut_at(best_params[0] - 1).nodes) < len(
        saved_model.cut_at(best_params[0]).nodes
    )
    assert len(saved_model.cut_at(best_params[0]).nodes) == len(saved_model.nodes)


def test_backtest_trains_on_earlier_quarters_only(spark, data_dir, examples):
    quarters = training.walk_forward_backtest(spark, data_dir).toPandas()
    assert [str(start) for start in quarters.quarter_start] == [
        f"2024-{month:02d}-01" for month in (1, 4, 7, 10)
    ]
    for quarter in quarters.itertuples():
        train = examples[examples.trade_date < quarter.quarter_start]
        test = examples[len(train) : len(train) + quarter.n_test]
        assert quarter.n_train == len(train)
        assert quarter.mean_mae == pytest.approx(
            (test.label - train.label.mean()).abs().mean()
        )
        moving_avg_errors = (test.label - test.vol_moving_avg).abs()
        assert quarter.moving_avg_mae == pytest.approx(moving_avg_errors.mean())
    assert quarters.mae.sum() < 0.7 * quarters.mean_mae.sum()


def test_boosting_reduces_train_mse_monotonically_and_saves_best_stage(
    spark, tmp_path, features, earlier_and_later
):
    path = str(tmp_path / "model")
    stages = model_selection.boost_volume_model(features, path).toPandas()
    train, valid = earlier_and_later
    assert list(stages.round_no) == list(range(21))
    assert set(zip(stages.n_train, stages.n_valid)) == {(len(train), len(valid))}
    assert stages.train_mse[0] == pytest.approx(train.label.var(ddof=0))
    assert stages.train_mse.is_monotonic_decreasing
    assert stages.train_mse[20] < 0.6 * stages.train_mse[0]

    (best_stage,) = stages[stages.is_best].itertuples()
    assert best_stage.round_no == stages.valid_mse.idxmin()
    saved_model = store.load_model(spark, path)
    for split, reported_mse in (
        (train, best_stage.train_mse),
        (valid, best_stage.valid_mse),
    ):
        errors = saved_model.predict(split[INPUTS].to_numpy()) - split.label
        assert (errors**2).mean() == pytest.approx(reported_mse)


def test_only_a_better_model_is_promoted(spark, tmp_path, features, earlier_and_later):
    registry_path = str(tmp_path / "registry")
    weak_model_path = str(tmp_path / "poor")
    store.save_model(spark, brute_force.random_forest(1), weak_model_path)
    registry.promote(spark, registry_path, weak_model_path)
    train, test = earlier_and_later

    first_run = model_selection.retrain_and_promote(
        features, registry_path, str(tmp_path / "first")
    ).first()
    assert tuple(first_run)[:3] == (train.trade_date.max(), len(train), len(test))
    assert first_run.mean_mse == pytest.approx(
        ((test.label - train.label.mean()) ** 2).mean()
    )
    assert first_run.promoted and first_run.new_mse < first_run.mean_mse

    second_run = model_selection.retrain_and_promote(
        features, registry_path, str(tmp_path / "second"), ForestSettings(max_depth=1)
    ).first()
    assert second_run.served_mse == pytest.approx(first_run.new_mse)
    assert not second_run.promoted
    assert registry.served_model_path(spark, registry_path).endswith("first")


def test_pruned_and_refreshed_models_are_saved_separately(
    spark, tmp_path, data_dir, features, examples
):
    def compute_mse(model_path):
        predictions = store.load_model(spark, model_path).predict(
            examples[INPUTS].to_numpy()
        )
        return ((predictions - examples.label) ** 2).mean()

    original_path = inputs.startup_model_path(spark, data_dir)
    pruned_path = str(tmp_path / "pruned")
    refreshed_path = str(tmp_path / "refreshed")
    steps = model_selection.select_forest_trees(
        features, original_path, pruned_path
    ).toPandas()
    model_selection.refresh_leaf_values(features, original_path, refreshed_path)
    assert compute_mse(original_path) == pytest.approx(
        ((examples.prediction - examples.label) ** 2).mean()
    )
    assert compute_mse(original_path) == pytest.approx(steps.mse.iloc[-1])
    assert compute_mse(pruned_path) == pytest.approx(steps.mse.min())
    assert compute_mse(refreshed_path) < compute_mse(original_path)
    assert (
        training.select_forest_trees(spark, data_dir)
        .toPandas()
        .tree_no.equals(steps.tree_no)
    )


def test_saved_trees_are_well_formed_and_trained_on_bootstrap_samples(
    spark, data_dir, examples
):
    trees = training.save_model(spark, data_dir).collect()
    assert sorted(tree.tree_no for tree in trees) == list(range(20))
    for _, n_nodes, n_volume_splits, n_price_splits, n_samples in trees:
        assert n_nodes == 2 * (n_volume_splits + n_price_splits) + 1
        assert n_samples == pytest.approx(
            len(examples), abs=5 * math.sqrt(len(examples))
        )


def test_permutation_importance_matches_explicit_permutation(spark, data_dir, examples):
    forest = inputs.load_startup_model(spark, data_dir)
    rng = np.random.default_rng(0)
    repeated = examples.loc[examples.index.repeat(5)]
    for row in evaluation.permutation_importance(spark, data_dir).collect():
        name = row.feature_name
        shuffled = repeated.assign(**{name: rng.permutation(repeated[name])})
        errors = forest.predict(shuffled[INPUTS].to_numpy()) - shuffled.label
        assert row.mae == pytest.approx(
            (examples.prediction - examples.label).abs().mean()
        )
        assert row.shuffled_mae == pytest.approx(errors.abs().mean(), rel=0.02)


def test_predictions_round_trip_through_json_responses(spark, data_dir):
    rows = serving.format_responses(spark, data_dir).collect()
    assert rows
    assert all(
        json.loads(row.response) == {"predictions": [[row.prediction]]} for row in rows
    )


def test_training_handles_single_session_of_constant_bars(spark, tmp_path):
    constant_df = with_features(bars_table(spark, [bar(n, 0, 5.0) for n in range(60)]))
    stages = model_selection.boost_volume_model(
        constant_df, str(tmp_path / "boosted"), n_trees=2
    )
    assert set(stages.select("n_valid", "train_mse", "valid_mse").collect()) == {
        (0, 0, None)
    }
    forest = store.load_model(spark, str(tmp_path / "boosted"))
    assert (
        with_prediction(prepare_examples(constant_df), forest).agg(mse()).first()[0]
        == 0
    )

    constant_df.where("bar_id < 29").write.parquet(str(tmp_path / "warming up"))
    with pytest.raises(NoExamplesError):
        train_volume_model(spark, str(tmp_path / "warming up"), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_linear_baselines_recover_coefficients_and_skip_degenerate_fits(spark):
    v = col("id") * 10.0
    p = col("id") * col("id") % 17 + 0.0
    cases = {
        "plane": (40, p, 3 + 2 * v - 5 * p),
        "short": (29, p, v),
        "flat label": (40, p, lit(0.1)),
        "flat price": (40, lit(0.1), v),
        "collinear": (40, v / 3, p),
    }
    df = spark.createDataFrame([], "security_name string, series string")
    for name, (count, price, label) in cases.items():
        columns = dict(
            zip(
                (*INSTRUMENT_KEY, *FEATURE_COLUMNS),
                (lit("stocks"), lit(name), v, price),
            )
        )
        df = df.unionByName(
            spark.range(count).withColumns(columns | {"label": label}), True
        )
    fits = {
        row.series: tuple(row)[3:] for row in fit_instrument_baselines(df).collect()
    }
    assert fits.pop("plane") == pytest.approx((3, 2, -5, 0), abs=1e-9)
    assert set(fits.values()) == {(None,) * 4}


def test_split_candidates_are_within_quantile_tolerance(spark, data_dir, examples):
    candidates = training.approx_split_candidates(spark, data_dir).collect()
    assert len(candidates) == 62
    for name, cut_no, n_examples, value in candidates:
        assert n_examples == len(examples)
        assert is_near_quantile(value, examples[name], cut_no / 32, 0.002)


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir, examples):
    errors = (examples.prediction - examples.label).abs()
    groups = errors.groupby([examples.security_name, examples.trade_year])
    report = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(report) == groups.ngroups
    for row in report:
        group = groups.get_group(row[:2])
        assert (row.n_examples, row.max_error) == (
            len(group),
            pytest.approx(group.max()),
        )
        for percentile in (50, 90, 99):
            assert is_near_quantile(
                row[f"p{percentile}_error"], group, percentile / 100, 0.002
            )


def test_end_to_end_pipeline_produces_plausible_predictions(spark, data_dir):
    result_df = serving.raw_files_to_responses(spark, data_dir)
    compared_columns = ["request_id", *FEATURE_COLUMNS, "error"]
    expected = run_sql(serving_sql.SCORED_REQUESTS, data_dir)
    assert_same_rows(
        result_df.select(compared_columns), expected.select(compared_columns)
    )

    features = run_sql(ARCHIVE_FEATURES, data_dir).to_pandas()
    labels = features.dropna(subset=[*FEATURE_COLUMNS, "trade_date"]).volume
    responses = result_df.toPandas()
    assert set(responses.n_examples) == {len(labels)}
    assert (responses.prediction.isna() == responses.error.notna()).all()
    predictions = (
        responses[responses.error.isna()].sort_values("vol_moving_avg").prediction
    )
    quartile_size = len(predictions) // 4
    assert predictions.between(labels.min(), labels.max()).all()
    assert (
        predictions.tail(quartile_size).mean()
        > 3 * predictions.head(quartile_size).mean()
    )


def test_restarted_run_skips_completed_stages(
    spark, small_dir, tmp_path, stop_before_rename
):
    log_df = inputs.load_request_log(spark, small_dir)
    output = tmp_path / "run"
    stop_before_rename("run/responses")
    with pytest.raises(OSError, match="on purpose"):
        end_to_end.raw_files_to_responses(
            inputs.restore_raw_folders(spark, small_dir), log_df, str(output)
        )

    responses_df = end_to_end.raw_files_to_responses(
        {"stocks": "no longer there"}, log_df, str(output)
    )
    assert responses_df.count() > 0
    assert not (output / "_replaced").exists()
    assert {"mae", "mse"} <= store.load_metrics(spark, str(output / "model")).keys()
