"""Test that a load regex-matches plain lines once and rebalances once, with unchanged output."""

from pyspark.sql.functions import lit

from barcast.functions import csv_text
from barcast.operators import ingest
from barcast.plans import etl
from barcast.schemas import FEATURE_COLUMNS, YEAR_COLUMN
from barcast.sources.raw_files import read_lines
from tests.support import HEADER, assert_same_rows, write_archive

# Synthetic data; the last number is intentionally malformed.
LINES = [
    HEADER,
    *(f"2020-01-02,1,1,1,1,1,{volume}" for volume in ("7.25", "1e2", "7.5d")),
]


def test_only_plain_lines_skip_per_field_validation(spark, tmp_path, monkeypatch):
    lines = read_lines(spark, write_archive(tmp_path, {"stocks/A.csv": LINES}))

    def parse_volumes():
        return ingest.classify_lines(lines).select("volume", "reason")

    assert_same_rows(
        parse_volumes(), [(7.25, None), (100.0, None), (None, "bad_number")]
    )
    monkeypatch.setattr(csv_text, "is_spelled_as", lambda *_: lit(False))
    assert_same_rows(
        parse_volumes(), [(7.25, None), (None, "bad_number"), (None, "bad_number")]
    )


def test_prices_reuse_feature_partitioning(spark, tmp_path, monkeypatch):
    lines = read_lines(spark, write_archive(tmp_path, {"stocks/A.csv": LINES}))
    original_hint, hint_calls = type(lines).hint, []

    def hint_spy(df, *args):
        hint_calls.append(args)
        return original_hint(df, *args)

    monkeypatch.setattr(type(lines), "hint", hint_spy)
    prices, features = etl.publish_archive(
        lines, str(tmp_path / "output"), by_date=True
    )
    assert prices.count() == 2
    assert_same_rows(prices, features.drop(*FEATURE_COLUMNS))
    assert hint_calls.count(("rebalance", YEAR_COLUMN)) == 1
