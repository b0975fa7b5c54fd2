"""Test that model fitting limits the number of examples per task without dropping any."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, lit, spark_partition_id

from barcast.models import registry, store
from barcast.models.fitting import fit_forest
from barcast.operators.examples import prepare_examples
from barcast.operators.features import with_features
from barcast.plans import model_selection, training
from barcast.sources.scratch import materialize
from tests.brute_force import random_forest
from tests.support import bar, bars_table

N_EXAMPLES = 400
LIMIT = 20


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        bar(n, n, volume=n % 97 * 1.0, adj_close=n % 53 * 1.0)
        for n in range(N_EXAMPLES + 29)
    ]
    return bars_table(spark, rows)


@pytest.fixture(scope="module")
def features(bars):
    return materialize(with_features(bars).coalesce(1))


@pytest.fixture
def fits(configure, monkeypatch):
    """Record the row count of each input partition for every MLlib ``fit`` call."""
    configure("spark.barcast.fitRows", LIMIT)
    original_fit = RandomForestRegressor.fit
    partition_sizes = []

    def fit_spy(regressor, df):
        partition_sizes.append(
            [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
        )
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    return partition_sizes


def assert_fits_within_limit(fits, expected_totals):
    assert sorted(map(sum, fits)) == sorted(expected_totals)
    assert max(map(max, fits)) <= LIMIT


def test_identical_examples_are_distributed_across_partitions(spark, fits):
    constants = {
        "vol_moving_avg": lit(1.0),
        "adj_close_rolling_med": lit(2.0),
        "label": lit(3.0),
    }
    fit_forest(spark.range(N_EXAMPLES, numPartitions=1).withColumns(constants))
    assert_fits_within_limit(fits, [N_EXAMPLES])


def test_skips_repartition_when_within_limit(features, fits, configure):
    configure("spark.barcast.fitRows", N_EXAMPLES)
    fit_forest(prepare_examples(features))
    assert fits == [[N_EXAMPLES]]


def test_final_model_fit_limits_partition_size(tmp_path, features, fits):
    training.fit_final_model(features, str(tmp_path / "model"))
    assert_fits_within_limit(fits, [N_EXAMPLES])


def test_cross_validation_and_refit_limit_partition_size(tmp_path, features, fits):
    folds = model_selection.tune_forest(
        features, str(tmp_path / "model"), depths=[2], features_per_node=[1], n_folds=2
    )
    assert_fits_within_limit(
        fits, [N_EXAMPLES, *(N_EXAMPLES - fold.n_test for fold in folds.collect())]
    )


def test_walk_forward_backtest_limits_partition_size(features, fits):
    quarters = model_selection.walk_forward_backtest(features, n_quarters=2).collect()
    assert len(quarters) == 2
    assert_fits_within_limit(fits, [quarter.n_train for quarter in quarters])


def test_partition_size_limit_holds_with_aggressive_file_coalescing(
    tmp_path, features, fits, configure
):
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.files.maxPartitionNum", 1)
    nodes = training.fit_final_model(features, str(tmp_path / "model"))
    assert nodes.select("tree_no").distinct().count() == 20
    assert_fits_within_limit(fits, [N_EXAMPLES])


def test_holdout_fits_only_train_split_and_limits_partition_size(
    tmp_path, features, fits
):
    predictions = training.predict_holdout(features, str(tmp_path / "model"))
    assert predictions.dropna().count() == N_EXAMPLES
    assert_fits_within_limit(fits, [predictions.filter(col("side") == "train").count()])


def test_challenger_fit_limits_partition_size(spark, tmp_path, features, fits):
    registry_path, champion_path, challenger_path = (
        str(tmp_path / name) for name in ("registry", "old", "new")
    )
    store.save_model(spark, random_forest(1), champion_path)
    registry.promote(spark, registry_path, champion_path)
    report = model_selection.retrain_and_promote(
        features, registry_path, challenger_path
    ).first()
    assert_fits_within_limit(fits, [report.n_train])


def test_forecast_fit_limits_partition_size(tmp_path, bars, fits):
    holdout = training.train_forecast_model(bars, str(tmp_path / "model"))
    assert_fits_within_limit(fits, [N_EXAMPLES - 1 - holdout.count()])
