"""Test request parsing and scoring. All URLs, including the malformed ones, are synthetic."""

import json
import random
from urllib.parse import parse_qs

import pytest

from barcast.models.forest import ModelError
from barcast.models.store import save_model
from barcast.operators import reloads, traffic
from barcast.operators.requests import parse_requests, get_valid_requests
from barcast.plans import scoring
from barcast.schemas import FEATURE_COLUMNS
from barcast.settings import BLOCK_ROWS
from tests.brute_force import make_predictor, random_forest
from tests.support import (
    assert_same_rows,
    catalog_tables,
    make_predict_url,
    make_request,
    requests_table,
    collect_rows,
)


def make_request_log(spark, targets):
    return requests_table(
        spark, [make_request(n, n, target) for n, target in enumerate(targets)]
    )


def parse_targets(spark, targets, *columns):
    rows = collect_rows(
        parse_requests(make_request_log(spark, targets))
        .orderBy("request_id")
        .select(*columns)
    )
    return dict(zip(targets, rows))


def test_parses_features_and_reports_first_error(spark):
    expected = {
        make_predict_url("2.22", ".5"): (2.22, 0.5, None),
        make_predict_url("+12.%20", "1e%2B3"): (12, 1000, None),
        "/predict?adj_close_rolling_med=5&&vol%5fmoving%5Favg=-1&note=100%": (
            -1,
            5,
            None,
        ),
        "/predict?old_vol_moving_avg=9&vol_moving_avg2=9": (None, None, "missing"),
        "/predict?adj_close_rolling_med=1": (None, 1, "missing"),
        make_predict_url(1, 2)
        + "&vol_moving_avg=3&next=/predict?"
        + "x" * 90_000: (1, 2, None),
        "/predict": (None, None, "missing"),
        "/predict?VOL_MOVING_AVG=1&adj_close_rolling_med=x": (None, None, "missing"),
        "/predict?adj_close_rolling_med=1&vol_moving_avg": (None, 1, "not_a_number"),
        make_predict_url("", "inf"): (None, None, "not_a_number"),
        make_predict_url("1e+3", 1): (None, 1, "not_a_number"),
        make_predict_url("7d", "0x1F"): (None, None, "not_a_number"),
        make_predict_url("1%0A", "%FF%"): (None, None, "not_a_number"),
        make_predict_url("1=2", "٣"): (None, None, "not_a_number"),
        make_predict_url(1, "-Infinity"): (1, None, "not_finite"),
        make_predict_url("%2BnAn", 1): (None, 1, "not_finite"),
        make_predict_url("1e999", 1): (None, 1, "not_finite"),
    }
    assert parse_targets(spark, expected, *FEATURE_COLUMNS, "error") == expected


def test_routes_require_exact_path_match(spark):
    expected = {
        "/": ("health", None),
        "/health?modelPath=a": ("health", None),
        "/loadNewModel?modelPath=a%2Fs%C3%BCd+5%+%zz%4&modelPath=b": (
            "reload",
            "a/süd 5% %zz%4",
        ),
        "/loadNewModel?modelPath=": ("reload", None),
        "/loadNewModel?vol_moving_avg=1": ("reload", None),
    }
    unmatched_targets = [
        None,
        "",
        "?a=/predict",
        "/predict/",
        "/Predict",
        "/v2/predict",
        "/%70redict",
    ]
    expected |= dict.fromkeys(unmatched_targets, ("other", None))
    assert parse_targets(spark, expected, "route", "model_path") == expected
    assert set(parse_targets(spark, expected, *FEATURE_COLUMNS, "error").values()) == {
        (None, None, None)
    }


def test_query_parameter_decoding_matches_urllib(spark):
    rng = random.Random(0)
    tokens = [
        "&modelPath=",
        "&%6dodel%50ath=",
        "modelPath",
        "&",
        "=",
        "+",
        " ",
        "?",
        "#",
        "ü",
        "a",
    ]
    tokens += [
        "%",
        "%2",
        "%2B",
        "%26",
        "%3d",
        "%25",
        "%C3%BC",
        "%+1",
        "%-1",
        "$1",
        "\\",
        "\n",
    ]
    queries = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)}
    expected = {
        f"/loadNewModel?{query}": (
            parse_qs(query, True).get("modelPath", [""])[0] or None,
        )
        for query in queries
    }
    assert parse_targets(spark, expected, "model_path") == expected


def test_scoring_keeps_invalid_requests_and_writes_nothing_on_model_error(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "responses")
    forest = save_model(spark, random_forest(1), model_path)
    log_df = make_request_log(
        spark, [make_predict_url(12345678.5, 9), "/health", make_predict_url("*", "*")]
    )

    responses_df = scoring.score_table(log_df.union(log_df), model_path, output_path)
    valid, _, invalid, _ = responses_df.orderBy("request_id").collect()
    assert valid.prediction == pytest.approx(make_predictor(forest)(12345678.5, 9))
    assert json.loads(valid.response) == {"predictions": [[valid.prediction]]}
    assert (invalid.prediction, invalid.response, invalid.error) == (
        None,
        None,
        "not_a_number",
    )

    with pytest.raises(ModelError):
        scoring.score_table(log_df, str(tmp_path / "absent"), output_path)
    assert spark.read.parquet(output_path).count() == 4


def test_json_export_preserves_input_precision(spark, tmp_path):
    model_path = str(tmp_path / "model")
    save_model(spark, random_forest(1), model_path)
    log_df = requests_table(
        spark, [make_request(2**62 + 1, 0, make_predict_url(0.1 + 0.2, 5e-324))] * 2
    )
    (row,) = scoring.export_json_responses(
        log_df, model_path, str(tmp_path / "json")
    ).collect()
    assert tuple(row)[:3] == (2**62 + 1, 0.1 + 0.2, 5e-324)
    assert json.loads(row.response) == (
        dict(zip(("request_id", *FEATURE_COLUMNS), row))
        | {"predictions": [[row.prediction]]}
    )


@pytest.mark.parametrize(
    ("most_searched", "reload_share"), [(5, 0.15), (1000, 0.15), (1000, 0)]
)
def test_replay_uses_model_active_at_request_time(
    spark, configure, monkeypatch, tmp_path, most_searched, reload_share
):
    configure(BLOCK_ROWS, 5)
    monkeypatch.setattr(reloads, "MAX_SEARCHED_RELOADS", most_searched)
    forests = {model_id: random_forest(model_id) for model_id in (1, 2, 3)}
    models = {
        "first": ("{", forests[1]),
        "second": ('{"numTrees":3}', forests[2]),
        "partial": ('{"numTrees":4}', forests[3]),
        "bare": ('{"numTrees":3}', None),
        "torn": ('{"numTrees":3}', forests[3]),
    }
    outcomes = {
        "": 1,
        "second": 2,
        "first": "bad_metadata",
        "partial": "wrong_tree_count",
    }
    outcomes |= {"bare": "no_trees", "torn": "broken_trees", "Second": "unknown_model"}

    rng = random.Random(0)
    log = []
    expected_responses = []
    expected_rejections = []
    active_model_id = 1
    for minute, request_id in sorted((rng.randrange(40), n) for n in range(300)):
        if rng.random() < reload_share:
            path = rng.choice(list(outcomes))
            log.append(
                make_request(request_id, minute, f"/loadNewModel?modelPath={path}")
            )
            if outcomes[path] in forests:
                active_model_id = outcomes[path]
            else:
                expected_rejections.append((request_id, outcomes[path]))
        else:
            log.append(
                make_request(
                    request_id, minute, make_predict_url(200 * request_id, minute)
                )
            )
            prediction = make_predictor(forests[active_model_id])(
                200 * request_id, minute
            )
            expected_responses.append((request_id, active_model_id, prediction))

    log_df = requests_table(spark, log[::-1] + log[::3])
    models_df, nodes_df = catalog_tables(spark, models)
    nodes_df = nodes_df.filter("NOT (model_id = 5 AND node_no = 3)")
    result_df = scoring.replay_service_log(log_df, models_df, nodes_df, str(tmp_path))
    assert_same_rows(
        result_df.select("request_id", "model_id", "prediction"), expected_responses
    )
    rejected_df = spark.read.parquet(str(tmp_path / "reloads")).filter(
        "refusal IS NOT NULL"
    )
    assert_same_rows(rejected_df.select("request_id", "refusal"), expected_rejections)


def test_frequent_inputs_are_compared_numerically(spark):
    urls = [
        make_predict_url(*pair) for pair in [("-0", "1e1"), (0.0, 10), (1, 1), (1, "")]
    ]
    frequent_df = traffic.find_frequent_inputs(
        get_valid_requests(make_request_log(spark, urls)), min_share=0.5
    )
    assert collect_rows(frequent_df) == [(0, 10, 2, 3)]
