"""Test that an upsert rewrites large files without shuffling their unchanged rows."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from barcast.schemas import YEAR_COLUMN
from barcast.sources import tables
from tests.support import assert_same_rows

N_ROWS = 80_000


def make_random_rows(spark, start, end, year):
    values = {f"value_{n}": xxhash64("id", lit(n), lit(end)) for n in range(2)}
    return spark.range(start, end).withColumns(values | {YEAR_COLUMN: lit(year)})


@pytest.fixture
def change(spark, tmp_path):
    """Return a function that runs and verifies one upsert touching a large and a small file."""
    path = str(tmp_path / "table")
    existing = make_random_rows(spark, 0, N_ROWS, 2020).union(
        make_random_rows(spark, -5, 0, 2019)
    )
    updates = make_random_rows(spark, N_ROWS - 3, N_ROWS + 2, 2020).union(
        make_random_rows(spark, -6, -4, 2019)
    )
    tables.write_table(existing, path)

    def upsert_and_verify():
        tables.upsert_table(
            updates.select(*reversed(updates.columns)), path, [YEAR_COLUMN, "id"]
        )
        actual = spark.read.parquet(path)
        expected = existing.join(updates, "id", "left_anti").union(updates)
        assert_same_rows(
            actual.exceptAll(expected).union(expected.exceptAll(actual)), []
        )
        assert len(list((tmp_path / f"table/{YEAR_COLUMN}=2019").glob("part-*"))) == 1

    return upsert_and_verify


def test_only_new_rows_and_small_files_are_shuffled(spark, change, monkeypatch):
    dataframe_cls = type(spark.range(0))
    rebalanced_counts = []
    original_hint = dataframe_cls.hint

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            rebalanced_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(dataframe_cls, "hint", hint_spy)
    change()
    assert rebalanced_counts == [7 + 4]


@pytest.mark.usefixtures("as_if_large")
def test_upserts_large_files_when_keys_exceed_broadcast_threshold(change):
    change()
