"""Test rolling windows against known values and brute force, including when skewed keys are split."""

import math
import statistics
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from barcast.operators import features
from barcast.operators.blocks import IS_COPY, Blocks, with_previous
from barcast.operators.calendar_windows import calendar_day_features
from barcast.operators.ranks import QuantileBuckets
from barcast.operators.rolling import RollingStatistic, rolling
from barcast.schemas import FEATURE_COLUMNS, INSTRUMENT_KEY
from barcast.settings import BLOCK_ROWS
from barcast.sources.local import create_local_dataframe
from tests import brute_force
from tests.brute_force import select_columns, random_bars
from tests.support import assert_same_rows, bar, bars_table, collect_rows


def make_increasing_bars(count, first_id=0, **bar_kwargs):
    """Return bars two days apart, where bar i has volume 100 * i and adjusted close i ** 2."""
    return [
        bar(first_id + i, 2 * i, 100.0 * i, float(i * i), **bar_kwargs)
        for i in range(1, count + 1)
    ]


def features_by_id(spark, bars):
    rows = collect_rows(
        features.with_features(bars_table(spark, bars)).select(
            "bar_id", *FEATURE_COLUMNS
        )
    )
    return {bar_id: tuple(values) for bar_id, *values in rows}


def test_windows_are_row_based_and_require_thirty_rows(spark):
    actual = features_by_id(spark, [bar(99, None), *reversed(make_increasing_bars(35))])
    assert {actual[bar_id] for bar_id in [99, *range(1, 30)]} == {(None, None)}
    assert [actual[30], actual[31], actual[35]] == [
        (1550, 240.5),
        (1650, 272.5),
        (2050, 420.5),
    ]


@pytest.mark.parametrize("gap", [None, math.nan, math.inf, -math.inf])
def test_invalid_value_nulls_only_affected_feature_for_thirty_bars(spark, gap):
    bars = make_increasing_bars(70)
    bars[34]["volume"] = gap
    actual = features_by_id(spark, bars)
    assert [i for i in sorted(actual) if actual[i][0]] == [
        *range(30, 35),
        *range(65, 71),
    ]
    assert [i for i in sorted(actual) if actual[i][1]] == list(range(30, 71))


def test_windows_are_partitioned_by_case_sensitive_instrument_key(spark):
    bars = (
        make_increasing_bars(20, series="BRK.A")
        + make_increasing_bars(20, 100, series="BRK.B")
        + make_increasing_bars(20, 200, series="brk.a")
        + make_increasing_bars(20, 300, series="BRK.A", security_name="ETFs")
    )
    assert set(features_by_id(spark, bars).values()) == {(None, None)}


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(
        st.integers(-9, 9).map(float) | st.sampled_from(brute_force.EDGE_CASE_VALUES)
    ),
    window=st.integers(1, 6),
    block_rows=st.sampled_from([2, 7, 1000]),
)
def test_rolling_matches_brute_force_for_any_window_and_block_size(
    spark, configure, values, window, block_rows
):
    configure(BLOCK_ROWS, block_rows)
    rows = [{"key": 1, "at": i, "value": value} for i, value in enumerate(values, 1)]
    outputs = {
        name: RollingStatistic(name, "value", window) for name in ("mean", "median")
    }
    df = create_local_dataframe(spark, rows, "key int, at bigint, value double")
    result_df = rolling(df, outputs, ["key"], ["at"], row_number="row_no")
    means = brute_force.compute_rolling(statistics.fmean, values, window)
    medians = brute_force.compute_rolling(statistics.median, values, window)
    expected = [(i, i, *stats) for i, stats in enumerate(zip(means, medians), 1)]
    assert_same_rows(result_df.select("at", "row_no", "mean", "median"), expected)


@pytest.mark.parametrize("window", [30, 65, 100])
def test_features_match_brute_force_with_split_keys_and_small_arrow_batches(
    spark, configure, window
):
    configure(BLOCK_ROWS, 300)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    bars = random_bars(window, 3000, n_days=5, odd_share=0.004)
    result_df = features.with_features(bars_table(spark, bars), window).select(
        "bar_id", *FEATURE_COLUMNS
    )
    assert_same_rows(
        result_df,
        select_columns(brute_force.features(bars, window), "bar_id", *FEATURE_COLUMNS),
    )


def test_skewed_key_on_single_day_is_split_into_balanced_blocks(spark, configure):
    configure(BLOCK_ROWS, 5000)
    row_id = col("id")
    skewed_df = spark.range(300_000).select(
        when(row_id % 3 == 0, -1).otherwise(row_id % 1000).alias("key"),
        lit(0).alias("day"),
        xxhash64(row_id).alias("sparse_id"),
    )
    blocks = Blocks(skewed_df, ["key"], ["day", "sparse_id"], lookback=29)
    max_block_size = (
        blocks.rows.groupBy(*blocks.partition).count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < 8000
    assert blocks.rows.filter(col(IS_COPY)).count() < 20_000
    assert blocks.finish(blocks.rows).count() == 300_000


@pytest.mark.usefixtures("as_if_large")
def test_lag_crosses_block_boundaries(spark):
    df = spark.range(500).select((col("id") % 2).alias("key"), "id")
    result_df = with_previous(df, ["key"], ["id"], "id", "previous").select(
        "id", "previous"
    )
    assert_same_rows(result_df, [(i, i - 2 if i > 1 else None) for i in range(500)])


def test_rejects_empty_window_and_unknown_statistic():
    with pytest.raises(ValueError, match="at least one row"):
        RollingStatistic("mean", "volume", 0)
    with pytest.raises(ValueError, match="unknown statistic"):
        RollingStatistic("mode", "volume", 3)


def test_latest_features_come_from_last_bar_even_when_null(spark):
    bars = random_bars(3, 300, n_days=40, odd_share=0.2)
    histories = brute_force.group_by_instrument(brute_force.features(bars, 5))
    latest_rows = [history[-1] for history in histories.values()]
    result_df = features.latest_features(bars_table(spark, bars), 5).select(
        "bar_id", *FEATURE_COLUMNS
    )
    assert any(row["vol_moving_avg"] is None for row in latest_rows)
    assert_same_rows(result_df, select_columns(latest_rows, "bar_id", *FEATURE_COLUMNS))


@pytest.mark.parametrize("block_rows", [60, 1_000_000])
def test_calendar_windows_match_brute_force(spark, configure, block_rows):
    configure(BLOCK_ROWS, block_rows)
    bars = random_bars(5, 900, n_days=400, odd_share=0.1)
    bars += [bar(10_000 + i, 200, 1.0, 7.0 + i % 2, "HOT", "ETFs") for i in range(400)]
    bars += [bar(20_000 + i, -20_000, None, math.nan, "HOT", "ETFs") for i in range(70)]
    expected = []
    for instrument, history in brute_force.group_by_instrument(bars).items():
        for date in {row["trade_date"] for row in history}:
            window = [
                row
                for row in history
                if date - timedelta(29) <= row["trade_date"] <= date
            ]
            volumes, prices = (
                [row[name] for row in window if brute_force.is_finite(row[name])]
                for name in ("volume", "adj_close")
            )
            mean = statistics.fmean(volumes) if volumes else None
            median = statistics.median(prices) if prices else None
            expected.append((*instrument, date, len(window), mean, median))
    assert_same_rows(calendar_day_features(bars_table(spark, bars)), expected)


def test_unusual_volume_keeps_one_bar_per_instrument_and_breaks_ties_by_load_order(
    spark,
):
    bars = [bar(n, 0, 10.0, series=name) for n, name in enumerate("ABC")]
    bars += [bar(5, 1, 30.0, series="B"), bar(6, 1, 30.0), bar(7, 1, 90.0)]
    bars += [bar(8, 1, 10.0, series="C")]
    result_df = features.unusual_volume(bars_table(spark, bars), top=2, window=2)
    assert_same_rows(
        result_df.select("place", "bar_id", *INSTRUMENT_KEY, "ratio"),
        [(1, 5, "stocks", "B", 1.5), (2, 6, "stocks", "A", 1.5)],
    )


def test_ranks_and_order_statistics_are_exact_on_skewed_data(spark):
    values = (
        [0.0, -0.0] * 400 + [float(i * i % 701 - 300) for i in range(1500)] + [5e-324]
    )
    rows = [{"id": i, "x": value} for i, value in enumerate(values)]
    buckets = QuantileBuckets(
        create_local_dataframe(spark, rows, "id int, x double"), ["x"]
    )
    sorted_values = sorted(values)

    ranks = [
        (i, sorted_values.index(x) + (values.count(x) + 1) / 2)
        for i, x in enumerate(values)
    ]
    assert_same_rows(buckets.with_mean_ranks("id").select("id", "x_rank"), ranks)

    positions = [1, 2, 2, 333, 1000, 1777, len(values)]
    expected_values = [sorted_values[position - 1] for position in positions]
    actual = [(row.value, row.at_most) for row in buckets.values_at(positions)["x"]]
    assert actual == [(x, sum(value <= x for value in values)) for x in expected_values]
