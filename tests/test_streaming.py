"""Streaming jobs match batch results regardless of arrival order or mid-batch failures."""

import re
import time
from collections import defaultdict
from datetime import datetime
from functools import partial
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from barcast.models import registry
from barcast.models.store import save_model
from barcast.operators.features import with_features
from barcast.plans.maintenance import import_bars, upsert_prices
from barcast.queries import streams
from barcast.schemas import FEATURE_COLUMNS, SESSION_KEY
from barcast.sources.tables import read_table, write_table
from barcast.streaming import features, prices, retraining, serving
from barcast.streaming.feeds import TriggerConfig
from tests import brute_force
from tests.brute_force import (
    select_columns,
    make_predictor,
    random_bars,
    random_forest,
    random_updates,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    bar,
    bars_table,
    catalog_tables,
    day,
    make_predict_url,
    make_request,
    requests_table,
    collect_rows,
    update,
    updates_table,
    write_archive,
)

FOREST = random_forest(1)


@pytest.fixture
def feed(tmp_path):
    return str(tmp_path / "feed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def model(spark, tmp_path):
    save_model(spark, FOREST, str(tmp_path / "model"))
    return str(tmp_path / "model")


@pytest.fixture
def run(feed, stop_before_rename):
    """Return a helper that appends each batch to the feed and runs the streaming job.

    The last batch fails once at each of ``failure_points`` before it runs to completion.
    """

    def run_batches(start_query, batches, failure_points=()):
        for batch_no, batch_df in enumerate(batches, 1):
            batch_df.coalesce(1).write.mode("append").parquet(feed)
            for failure_point in failure_points if batch_no == len(batches) else ():
                stop_before_rename(failure_point)
                with pytest.raises(StreamingQueryException) as exc_info:
                    start_query().awaitTermination()
                errors = re.findall(r"^\w+Error: .*", str(exc_info.value), re.MULTILINE)
                assert errors[-1] == "OSError: stopped on purpose"
            start_query().awaitTermination()

    return run_batches


def test_each_landing_file_is_loaded_once(spark, tmp_path, output, stop_before_rename):
    folders = write_archive(tmp_path, {"stocks/A+B.csv": [HEADER, ",1", ",1", ",junk"]})
    prices.ingest_files(spark, folders, output).awaitTermination()
    new_files = {"etfs/A B.csv": ["Open,Date,High,Low,Close,Adj Close,Volume", "2"]}
    new_files |= {
        "etfs/C.csv.tmp": [HEADER, ",3"],
        "etfs/parts/00000-_D.csv": [HEADER, ",4"],
    }
    write_archive(tmp_path, new_files | {"etfs/old/E.csv": [HEADER, ",5"]})

    stop_before_rename("prices/bar_year")
    with pytest.raises(StreamingQueryException, match="on purpose"):
        prices.ingest_files(spark, folders, output).awaitTermination()
    prices.ingest_files(spark, folders, output).awaitTermination()
    loaded_df = spark.read.parquet(f"{output}/prices").select("series", "open_price")
    assert_same_rows(loaded_df, [("A+B", 1.0), ("A+B", 1.0), ("A B", 2.0), ("_D", 4.0)])
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_text")
    ) == [(",junk",)]


def test_multipart_file_is_fully_loaded_when_first_part_arrives(
    spark, tmp_path, output
):
    parts = {"etfs/parts/00001-A+B.csv": [",2"], "stocks/parts/00001-A+B.csv": [",9"]}
    for files in (
        parts,
        {"etfs/A B.csv": [HEADER, ",1"], "etfs/parts/00002-A+B.csv": [",3"]},
    ):
        prices.ingest_files(
            spark, write_archive(tmp_path, files), output
        ).awaitTermination()
    loaded_df = spark.read.parquet(f"{output}/prices").select("series", "open_price")
    assert_same_rows(loaded_df, [("A B", 1.0), ("A B", 2.0), ("A B", 3.0)])


def test_upsert_between_ingestions_is_preserved_without_data_loss(
    spark, tmp_path, output
):
    history = [HEADER, *(f"{day(n)},1,1,1,1,1,{n}" for n in (1, 2, 2))]
    folders = write_archive(tmp_path, {"stocks/A.csv": history})
    prices.ingest_files(spark, folders, output).awaitTermination()
    updates = [update(1, 0, 1, volume=91.0), update(2, 0, 2, volume=92.0, series="B")]
    upsert_prices(updates_table(spark, updates), f"{output}/prices")
    write_archive(tmp_path, {"stocks/B.csv": history})
    prices.ingest_files(spark, folders, output).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{output}/prices").select("series", "volume"),
        [("A", 91.0), ("A", 2.0), ("A", 2.0), ("B", 1.0), ("B", 92.0)],
    )


def test_running_stream_ingests_hidden_file(spark, tmp_path, output):
    folders = write_archive(
        tmp_path, {"etfs/A.csv": [HEADER, ",1"], "etfs/B.tmp": [HEADER, ",2"]}
    )
    query = prices.ingest_files(
        spark, folders, output, TriggerConfig(interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        (tmp_path / "etfs/B.tmp").rename(tmp_path / "etfs/.B.csv")
        deadline = time.monotonic() + 120
        while (
            spark.read.parquet(f"{output}/prices").count() < 2
            and time.monotonic() < deadline
        ):
            time.sleep(prices.POLL_INTERVAL_SECONDS)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        spark.read.parquet(f"{output}/prices").select("series"), [("A",), (".B",)]
    )


def test_older_update_never_overwrites_newer_update(spark, run, feed, output):
    bars = random_bars(1, 100, n_days=12)
    updates = random_updates(2, 40, n_days=15)
    table_path = f"{output}/prices"
    import_bars(bars_table(spark, bars), table_path)
    batches = [updates_table(spark, updates[k::3]) for k in range(3)]
    run(
        partial(prices.upsert_feed, spark, feed, table_path, output),
        batches,
        ["prices.exchange"],
    )
    expected = select_columns(
        brute_force.upsert_bars(bars, updates), "bar_id", *SESSION_KEY, "volume"
    )
    assert_same_rows(
        read_table(spark, table_path).select("row_id", *SESSION_KEY, "volume"), expected
    )


def test_late_bars_update_features_and_errors(spark, run, feed, output, model):
    bars = random_bars(3, 500, n_days=900) + [
        bar(9000 + n, 2000 + n, series="Z") for n in range(4)
    ]
    null_volume_bar = bar(9999, 2001, None, series="Z")
    batches = [bars[100:], bars[10:100], [*bars[:10], null_volume_bar, bar(9998, None)]]
    run(
        partial(features.monitor_errors, spark, feed, model, output, 4),
        [bars_table(spark, batch) for batch in batches],
        ["features.exchange", "errors.exchange"],
    )

    expected = brute_force.features(sum(batches, []), 4)
    stored_df = read_table(spark, f"{output}/features").select(
        "bar_id", *FEATURE_COLUMNS
    )
    assert_same_rows(stored_df, select_columns(expected, "bar_id", *FEATURE_COLUMNS))

    errors = defaultdict(list)
    predict = make_predictor(FOREST)
    for row in expected:
        if (
            prediction := predict(*(row[name] for name in FEATURE_COLUMNS))
        ) is not None:
            errors[row["security_name"], row["trade_date"]].append(
                abs(prediction - row["volume"])
            )
    metrics = [
        (*key, len(e), fmean(e), fmean(x * x for x in e)) for key, e in errors.items()
    ]
    assert_same_rows(read_table(spark, f"{output}/errors"), metrics)


def test_correcting_multi_bar_session_shifts_older_bars_into_window(
    spark, run, feed, output, model
):
    bars = random_bars(4, 400, n_days=12)
    updates = random_updates(5, 20, n_days=13)
    updates += [
        update(200_000 + n, 0, n, series="HOT", security_name="ETFs") for n in (10, 11)
    ]
    updates += [
        update(300_000, 0, 3, series="NEW"),
        update(300_001, 0, None, series="UNDATED"),
    ]
    run(
        partial(
            features.latest_predictions, bars_table(spark, bars), feed, model, output, 5
        ),
        [updates_table(spark, updates[k::2]) for k in range(2)],
        ["latest.exchange"],
    )
    histories = brute_force.group_by_instrument(
        brute_force.features(brute_force.upsert_bars(bars, updates), 5)
    )
    latest = select_columns(
        [history[-1] for history in histories.values()], *SESSION_KEY, *FEATURE_COLUMNS
    )
    expected = [(*row, make_predictor(FOREST)(*row[-2:])) for row in latest]
    assert_same_rows(read_table(spark, f"{output}/latest"), expected)


def test_restart_does_not_drop_or_duplicate_responses(spark, run, feed, output, model):
    valid = make_request(1, 0, make_predict_url(1, 2))
    invalid = make_request(2, 0, make_predict_url("%", ""))
    start_query = partial(serving.answer_requests, spark, feed, model, output)
    run(
        start_query,
        [
            requests_table(spark, rows)
            for rows in ([valid, make_request(3, 0, None)], [invalid, valid])
        ],
    )
    start_query().awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{output}/responses").select(
            "request_id", "prediction", "error"
        ),
        [(1, make_predictor(FOREST)(1, 2), None)] * 2 + [(2, None, "not_a_number")],
    )


def test_late_reload_of_newly_saved_model_updates_responses(
    spark, tmp_path, run, feed, output
):
    paths = str(tmp_path / "saved_models"), str(tmp_path / "forest_nodes")
    start_query = partial(serving.answer_with_reloads, spark, feed, *paths, output)
    forests = {1: FOREST, 2: random_forest(2)}

    def write_catalog(*model_ids):
        models = {f"m{n}": ('{"numTrees":3}', forests[n]) for n in model_ids}
        for df, path in zip(catalog_tables(spark, models), paths):
            write_table(df, path)

    def make_reload_request(request_id, path):
        return make_request(request_id, request_id, f"/loadNewModel?modelPath={path}")

    requests = [make_request(n, n, make_predict_url(n, n)) for n in (10, 20, 30, 40)]
    write_catalog(1)
    run(start_query, [requests_table(spark, [*requests, make_reload_request(35, "")])])
    write_catalog(1, 2)
    late_requests = [
        make_reload_request(15, "m2"),
        make_reload_request(25, "unknown"),
        requests[0],
        requests[1],
    ]
    run(start_query, [requests_table(spark, late_requests)], ["responses.exchange"])

    active_models = {10: 1, 20: 2, 30: 2, 40: 1}
    assert_same_rows(
        read_table(spark, f"{output}/responses").select(
            "request_id", "model_id", "prediction"
        ),
        [
            (n, model_id, make_predictor(forests[model_id])(n, n))
            for n, model_id in active_models.items()
        ],
    )


def test_hourly_metrics_deduplicate_requests_in_any_time_zone(
    spark, configure, run, feed, output, model
):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_hour = datetime(2025, 3, 9, 2)
    urls = [make_predict_url(1, 2), make_predict_url(1, "x"), "/", None]
    early_requests = [
        make_request(n, 0, url) | {"received_at": dst_gap_hour.replace(minute=59)}
        for n, url in enumerate(urls)
    ]
    later_request = make_request(9, 0, "/health") | {
        "received_at": datetime(2026, 1, 1)
    }
    run(
        partial(serving.monitor_requests, spark, feed, model, output),
        [
            requests_table(spark, rows)
            for rows in ([*early_requests[:2], later_request], early_requests)
        ],
        ["hourly.exchange"],
    )
    prediction = make_predictor(FOREST)(1, 2)
    assert_same_rows(
        read_table(spark, f"{output}/hourly"),
        [
            (dst_gap_hour, 4, 1, 1, 1, prediction, prediction),
            (datetime(2026, 1, 1), 1, 1, 0, 0, None, None),
        ],
    )


def test_request_monitor_counts_late_data_without_state_store(
    spark, run, feed, output, model
):
    queries = []

    def start_query():
        queries.append(serving.monitor_requests(spark, feed, model, output))
        return queries[-1]

    old = make_request(1, 0, "/")
    new = make_request(2, 900 * 24 * 60, "/")
    late = make_request(3, 1, "/")
    run(
        start_query,
        [requests_table(spark, rows) for rows in ([old, old, new], [old, late, new])],
    )
    assert not queries[-1].lastProgress.stateOperators
    assert_same_rows(
        spark.read.parquet(f"{output}/hourly").select("n_requests"), [(2,), (1,)]
    )


def test_retraining_is_skipped_during_feature_warm_up(spark, run, feed, output, model):
    table_path = f"{output}/features"
    registry_path = f"{output}/registry"
    import_bars(
        with_features(bars_table(spark, [bar(n, n, 5.0) for n in range(20)])),
        table_path,
    )
    registry.promote(spark, registry_path, model)
    start_query = partial(
        retraining.retrain_periodically, spark, feed, table_path, registry_path, output
    )
    updates = [update(n, 0, n, volume=5.0) for n in range(20, 60)]

    run(start_query, [updates_table(spark, updates[:2])])
    assert registry.served_model_path(spark, registry_path).endswith(model)
    run(start_query, [updates_table(spark, updates[2:])])
    assert registry.served_model_path(spark, registry_path).endswith("batch-1")


def test_retraining_recovers_from_failure_before_promotion(
    spark, run, feed, output, model
):
    table_path = f"{output}/features"
    registry_path = f"{output}/registry"
    import_bars(
        with_features(bars_table(spark, [bar(n, n, 5.0) for n in range(80)])),
        table_path,
    )
    registry.promote(spark, registry_path, model)
    run(
        partial(
            retraining.retrain_periodically,
            spark,
            feed,
            table_path,
            registry_path,
            output,
            every=2,
        ),
        [updates_table(spark, [update(n, 0, 80 + n, volume=5.0)]) for n in range(2)],
        ["promotions/000002"],
    )
    (report,) = read_table(spark, f"{output}/retrainings").collect()
    assert (report.batch_no, report.n_train + report.n_test, report.promoted) == (
        1,
        53,
        True,
    )
    assert registry.served_model_path(spark, registry_path).endswith("batch-1")


def test_running_scoring_stream_serves_each_promoted_model(spark, small_dir):
    reports = streams.retrain_on_stream(spark, small_dir).orderBy("batch_no").collect()
    expected_model = "startup"
    for report in reports:
        assert report.promoted == (report.new_mse < report.served_mse)
        expected_model = (
            f"batch-{report.batch_no}" if report.promoted else expected_model
        )
        assert report.served_model == expected_model
        assert report.n_answered > 0
    assert len(reports) > 1 and expected_model != "startup"
