"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from barcast.operators.features import with_features
from barcast.operators.ingest import classify_lines, get_rejected_lines
from barcast.operators.joins import join_lookup
from barcast.queries import evaluation, ingest, inputs, serving
from barcast.settings import BLOCK_ROWS, BROADCAST_BYTES
from barcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    bar,
    bars_table,
    get_query_plan,
    count_shuffles,
)

# The JVM does not JIT-compile methods above this bytecode size, so they run much slower.
JIT_LIMIT = 8000


def get_max_method_size(df):
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")))
    )


@pytest.mark.parametrize("block_rows", [100, 1_000_000])
def test_features_use_single_shuffle_and_sort_each_window_frame_once(
    spark, small_dir, configure, block_rows
):
    configure(BLOCK_ROWS, block_rows)
    plan = get_query_plan(inputs.examples(spark, small_dir))
    assert (
        count_shuffles(plan) == plan.count("- Window ") == plan.count("sort_array") == 1
    )
    assert "open_price" not in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_instrument_filter_is_pushed_down_to_scan(spark, small_dir, configure):
    configure(BLOCK_ROWS, 100)
    assert "EqualTo(series,NA)" in get_query_plan(
        inputs.features(spark, small_dir).filter("series = 'NA'")
    )


@pytest.mark.parametrize("query", [serving.format_responses, ingest.cast_prices])
def test_scoring_and_parsing_stay_under_jit_limit_without_shuffle(
    spark, small_dir, configure, query
):
    configure("spark.sql.adaptive.enabled", False)
    result_df = query(spark, small_dir)
    assert count_shuffles(get_query_plan(result_df)) == 0
    assert "Python" not in get_query_plan(result_df)
    assert get_max_method_size(result_df) < JIT_LIMIT


def test_rejected_lines_query_skips_well_formed_lines_before_parsing(spark, small_dir):
    plan = get_query_plan(
        get_rejected_lines(classify_lines(inputs.lines(spark, small_dir)))
    )
    assert "{6}" in plan.rpartition("Generate")[2]


def test_block_search_stays_under_jit_limit_with_many_blocks(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure(BLOCK_ROWS, 2)
    single_bar_df = bars_table(spark, [bar(0, 0)])
    bars_df = materialize(
        single_bar_df.withColumn("bar_id", explode(sequence(lit(1), lit(10**5))))
    )
    assert get_max_method_size(with_features(bars_df, window=2)) < JIT_LIMIT


def test_latest_bars_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_query_plan(evaluation.predict_latest_volume(spark, small_dir))
    assert count_shuffles(plan) == 1
    assert "30, Partial" in plan.split("Exchange ")[1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_broadcasts_small_lookup_and_salts_large_lookup(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 20, col("id") % 50)
    skewed_df = spark.range(900).withColumn("key", join_key)
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert (
        count_shuffles(get_query_plan(join_lookup(skewed_df, lookup_df, ["key"], how)))
        == 0
    )

    configure(BROADCAST_BYTES, 100)
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert re.search(r"SortMergeJoin \[key#\w+, _salt", get_query_plan(salted_df))
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))
