"""Test that upserts, refreshes and backfills write incrementally and match a full rebuild."""

import math
import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from barcast.operators import quality
from barcast.operators.features import with_features
from barcast.operators.point_in_time import compute_point_in_time_features
from barcast.operators.updates import to_stored_schema, with_year
from barcast.plans import etl, maintenance
from barcast.plans.training import train_volume_model
from barcast.schemas import FEATURE_COLUMNS, SESSION_KEY, SchemaError
from barcast.sources.tables import build_pruning_filter, read_table, write_table
from tests import brute_force
from tests.brute_force import select_columns, random_bars, random_updates
from tests.support import (
    HEADER,
    NOON,
    assert_same_rows,
    bar,
    bars_table,
    day,
    get_query_plan,
    collect_rows,
    update,
    updates_table,
    write_archive,
)


def snapshot_files(folder):
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def test_upsert_keeps_latest_update_per_session_regardless_of_batch_order(spark, table):
    bars = [bar(1, 0), bar(2, 0), bar(3, 1), bar(4, 1), bar(5, None)]
    maintenance.import_bars(bars_table(spark, bars), table)
    first_batch = [
        update(2, 9, 0, volume=None),
        update(1, 9, 0),
        update(8, 1, 0),
        update(6, 1, None),
    ] * 2
    second_batch = [
        update(9, 5, 0, volume=9.0),
        update(3, 0, 7, volume=3.0),
        update(6, 1, None),
    ]
    for messages in (first_batch, second_batch, first_batch):
        merged = maintenance.upsert_prices(updates_table(spark, messages), table)
    assert_same_rows(
        merged.select("origin", "row_id", "volume"),
        [
            ("update", 2, None),
            ("update", 3, 3.0),
            *(("bar", n, 1.0) for n in (3, 4, 5)),
        ],
    )
    undated = read_table(spark, f"{table}_undated")
    assert collect_rows(undated.select("update_id", "reason")) == [(6, "undated")]


@pytest.mark.parametrize(
    ("stopped_before", "volume"),
    [
        ("table.exchange", 1.0),
        ("table/bar_", 5.0),
        ("exchange/bar_", 5.0),
        ("_replaced", 5.0),
    ],
)
def test_interrupted_upsert_leaves_table_consistent_and_can_be_retried(
    spark, table, stop_before_rename, stopped_before, volume
):
    maintenance.import_bars(bars_table(spark, [bar(1, 0), bar(2, 1)]), table)
    updates = updates_table(spark, [update(1, 0, 1, volume=5.0)])
    stop_before_rename(stopped_before)
    with pytest.raises(OSError, match="on purpose"):
        maintenance.upsert_prices(updates, table)
    assert_same_rows(spark.read.parquet(table).select("volume"), [(1.0,), (volume,)])
    assert_same_rows(
        maintenance.upsert_prices(updates, table).select("volume"), [(1.0,), (5.0,)]
    )


def test_upsert_rejects_invalid_update_schema(spark, table):
    with pytest.raises(SchemaError, match="received_at is missing"):
        maintenance.upsert_prices(updates_table(spark, []).drop("received_at"), table)


@pytest.mark.parametrize(("window", "n_days"), [(1, 90), (4, 60), (6, 2000)])
def test_refresh_after_failure_is_idempotent_and_matches_rebuild(
    spark, table, stop_before_rename, window, n_days
):
    bars = random_bars(window, 400, n_days)
    messages = random_updates(7, 25, n_days)
    etl.build_features(to_stored_schema(bars_table(spark, bars)), table, window)
    updates = updates_table(spark, messages)

    stop_before_rename("table.exchange")
    with pytest.raises(OSError, match="on purpose"):
        maintenance.refresh_features(updates, table, window=window)
    original_rows = select_columns(
        brute_force.features(bars, window), "bar_id", *FEATURE_COLUMNS
    )
    assert_same_rows(
        read_table(spark, table).select("row_id", *FEATURE_COLUMNS), original_rows
    )

    rebuilt = brute_force.features(brute_force.upsert_bars(bars, messages), window)
    for _ in range(2):
        refreshed = maintenance.refresh_features(updates, table)
        assert_same_rows(
            refreshed.select("row_id", *FEATURE_COLUMNS),
            select_columns(rebuilt, "bar_id", *FEATURE_COLUMNS),
        )


def test_refresh_rewrites_only_affected_windows(spark, table):
    features = with_features(
        bars_table(spark, [bar(n, n, float(n)) for n in range(400)])
    )
    avg_with_sentinel = when(col("bar_id") == 350, -1.0).otherwise(
        col("vol_moving_avg")
    )
    maintenance.import_bars(
        features.withColumn("vol_moving_avg", avg_with_sentinel), table
    )
    refreshed = maintenance.refresh_features(
        updates_table(spark, [update(1, 0, 100)]), table
    )

    columns = ["trade_date", *FEATURE_COLUMNS]
    changed = (
        refreshed.select(*columns)
        .subtract(features.select(*columns))
        .select("trade_date")
    )
    assert_same_rows(changed, [(day(n),) for n in (*range(100, 130), 350)])
    assert refreshed.filter("row_id = 350").first().vol_moving_avg == -1


def test_refresh_prunes_unaffected_year_partitions(spark, table, configure):
    bars = [bar(n, n, float(n)) for n in range(5 * 365)]
    etl.build_features(to_stored_schema(bars_table(spark, bars)), table)
    message = update(9999, 0, 3 * 365 - 5)
    # Intentionally corrupt the files that should be pruned, so the job fails if it reads them.
    pruned_files = {
        f: f.read_bytes() for f in Path(table).glob("bar_year=202[14]/*.parquet")
    }
    for file, content in pruned_files.items():
        file.write_bytes(bytes(len(content)))
    snapshot = snapshot_files(f"{table}/bar_year=2020")
    maintenance.refresh_features(updates_table(spark, [message]), table)

    assert (
        len(pruned_files) == 2 and snapshot_files(f"{table}/bar_year=2020") == snapshot
    )
    for file, content in pruned_files.items():
        file.write_bytes(content)
    rebuilt = brute_force.features(brute_force.upsert_bars(bars, [message]), 30)
    stored = spark.read.parquet(table)
    assert_same_rows(
        stored.select("row_id", *FEATURE_COLUMNS),
        select_columns(rebuilt, "bar_id", *FEATURE_COLUMNS),
    )

    configure("spark.sql.maxMetadataStringLength", 1000)
    keys = with_year(updates_table(spark, [message]))
    plan = get_query_plan(
        stored.filter(build_pruning_filter(keys, ["bar_year", "series"]))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2022.*PushedFilters: \[[^]]*series,A", plan
    )


def test_failed_validation_leaves_files_unchanged(spark, tmp_path):
    bars = bars_table(spark, [bar(1, 0)])
    bars_path, prices_path, features_path = (
        str(tmp_path / name) for name in ("plain", "prices", "features")
    )
    write_table(bars, bars_path)
    etl.run_archive_etl(
        spark, write_archive(tmp_path, {"stocks/A.csv": [HEADER]}), str(tmp_path)
    )
    etl.build_features(to_stored_schema(bars), f"{features_path} by date", 5)
    updates = updates_table(spark, [update(1, 0, 0), update(2, 0, None)])
    snapshot = snapshot_files(tmp_path)
    error_cases = {
        "origin is missing": partial(maintenance.upsert_prices, updates, bars_path),
        "could not keep vol_moving_avg": partial(
            maintenance.upsert_prices, updates, features_path
        ),
        "vol_moving_avg is missing": partial(
            maintenance.refresh_features, updates, prices_path
        ),
        "file order": partial(maintenance.refresh_features, updates, features_path),
        "follow file": partial(
            maintenance.backfill_features, bars, features_path, day(0), day(1)
        ),
        "5 bars, not 6": partial(
            maintenance.refresh_features, updates, f"{features_path} by date", window=6
        ),
    }
    for error_pattern, job in error_cases.items():
        with pytest.raises(SchemaError, match=error_pattern):
            job()
    assert snapshot_files(tmp_path) == snapshot


def test_each_job_accepts_upstream_output(spark, tmp_path):
    def make_history(scale):
        return [
            HEADER,
            *(f"{day(9 * n)},1,1,1,1,{n % 7},{scale * n}" for n in range(60, 0, -1)),
        ]

    def assert_tables_in_sync(n_rows):
        assert (
            spark.read.parquet(prices_path).count()
            == spark.read.parquet(features_path).count()
            == n_rows
        )
        assert maintenance.reconcile_features(
            spark, prices_path, features_path, 3
        ).isEmpty()

    output = str(tmp_path / "out")
    prices_path = f"{output}/prices"
    features_path = f"{output}/features"
    files = {"stocks/_A.csv": make_history(1), "etfs/N:B.csv": make_history(2)}
    etl.run_archive_etl(
        spark, write_archive(tmp_path / "1", files), output, 3, by_date=True
    )
    messages = [update(1, 0, 90, series="_A"), update(2, 0, 91, series="_A")]
    messages += [update(3, 0, 5, series="N:B", security_name="ETFs")]

    maintenance.upsert_prices(updates_table(spark, messages), prices_path)
    findings = (
        maintenance.reconcile_features(spark, prices_path, features_path, 3)
        .groupBy("finding")
        .count()
    )
    assert_same_rows(findings, [("missing", 3), ("left_over", 1), ("stale", 3)])
    maintenance.refresh_features(updates_table(spark, messages), features_path)
    assert_tables_in_sync(122)

    resent = write_archive(tmp_path / "2", {"stocks/_A.csv": make_history(5)[:41]})
    etl.reload_resent_files(spark, resent, output, 2)
    maintenance.backfill_features(
        spark.read.parquet(prices_path), features_path, day(300), day(400)
    )
    assert_tables_in_sync(101)
    assert (
        train_volume_model(spark, features_path, f"{output}/model").first().n_examples
        == 97
    )


def test_backfill_looks_back_across_gaps_and_overwrites_only_its_date_range(
    spark, table
):
    bars = random_bars(1, 300, n_days=100)
    bars += [bar(9000 + n, n - 5000, series="IDLE") for n in range(9)]
    bars += [bar(9999, 55, series="IDLE")]
    stale = [bar(-1, 49), bar(-2, 50), bar(-3, 60), bar(-4, 61), bar(-5, None)]
    etl.build_features(bars_table(spark, stale), table, 5)

    result = maintenance.backfill_features(
        bars_table(spark, bars), table, day(50), day(60), 5
    )
    dates = {day(n) for n in range(50, 61)}
    expected = [
        row for row in brute_force.features(bars, 5) if row["trade_date"] in dates
    ]
    assert_same_rows(
        result.select("bar_id", *FEATURE_COLUMNS),
        select_columns(expected, "bar_id", *FEATURE_COLUMNS),
    )
    assert result.filter("bar_id = 9999").first().vol_moving_avg == 1
    retained_ids = read_table(spark, table).filter("bar_id < 0").select("bar_id")
    assert_same_rows(retained_ids, [(-1,), (-4,), (-5,)])


def test_point_in_time_features_match_daily_rebuild(spark):
    bars = random_bars(8, 200, n_days=12)
    messages = random_updates(9, 40, n_days=25) + [update(7, 0, 3, series="NEW")]
    messages = [
        m | {"received_at": NOON + timedelta(m["update_id"] % 7 * 0.7)}
        for m in messages
    ]
    expected = []
    for as_of_date in {message["received_at"].date() for message in messages}:
        received = [m for m in messages if m["received_at"].date() <= as_of_date]
        rebuilt = brute_force.features(brute_force.upsert_bars(bars, received), 4)
        latest = [
            rows[-1] for rows in brute_force.group_by_instrument(rebuilt).values()
        ]
        expected += [
            (as_of_date, *row)
            for row in select_columns(latest, *SESSION_KEY, *FEATURE_COLUMNS)
        ]
    actual = compute_point_in_time_features(
        bars_table(spark, bars), updates_table(spark, messages), 4
    )
    assert_same_rows(actual, expected)
    assert compute_point_in_time_features(
        bars_table(spark, bars), updates_table(spark, [])
    ).isEmpty()


def test_each_rule_violation_is_reported_once(spark):
    bars = [
        bar(1, 0),
        bar(3, None, math.nan),
        bar(2, None, math.nan),
        bar(4, None, None),
        bar(5, 1, -math.inf, high_price=-math.inf),
        bar(6, 2, -1.0, 0.0, low_price=2.0, open_price=-1.0),
        bar(7, 3, 0.0, low_price=math.nan),
    ]
    actual = collect_rows(
        quality.find_rule_violations(bars_table(spark, bars)).select(
            "bar_id", "rule_name"
        )
    )
    expected = {
        2: "undated missing_value",
        3: "undated missing_value duplicate",
        4: "undated missing_value",
        5: "infinite_value",
        6: "non_positive_price negative_volume high_below_low",
        7: "missing_value",
    }
    assert_same_rows(
        actual, [(n, rule) for n, rules in expected.items() for rule in rules.split()]
    )


def test_gaps_count_trading_sessions_not_calendar_days(spark):
    market_bars = [bar(n, 10 * n, series="M") for n in range(7)]
    sparse_bars = [
        bar(10 + n, day_no) for n, day_no in enumerate([10, 10, 40, 50, None])
    ]
    gaps = quality.find_session_gaps(bars_table(spark, market_bars + sparse_bars))
    assert collect_rows(gaps) == [("stocks", "A", day(10), day(40), 2)]
