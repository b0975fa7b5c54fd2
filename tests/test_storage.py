"""Test table writes, upserts and exports, including recovery from interrupted writes."""

import contextlib
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from barcast.operators.updates import to_stored_schema
from barcast.plans.maintenance import import_bars
from barcast.schemas import BARS_SCHEMA, SchemaError
from barcast.sources import scratch, tables
from barcast.sources.paths import SharedPath
from tests.brute_force import select_columns
from tests.support import assert_same_rows, bar, bars_table, collect_rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def keyed_table(spark, keys, text):
    return spark.range(100).filter(col("id").isin(*keys)).withColumn("text", lit(text))


def test_failed_write_preserves_existing_table(spark, path, tmp_path):
    tables.write_table(keyed_table(spark, [1], "old"), path)
    failing_df = spark.range(9).withColumn("text", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        tables.write_table(failing_df, path)
    assert collect_rows(spark.read.parquet(path)) == [(1, "old")]
    assert not list((tmp_path / "_staging").iterdir())


@pytest.mark.parametrize(
    ("stopped_before", "visible"),
    [(".ready", "old"), ("_replaced", "old"), ("0/table", "new")],
)
def test_write_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, stop_before_rename, stopped_before, visible
):
    path = str(tmp_path / "0/table")
    tables.write_table(keyed_table(spark, [1], "old"), path)
    stop_before_rename(stopped_before)
    with pytest.raises(OSError, match="on purpose"):
        tables.write_table(keyed_table(spark, [1], "new"), path)
    assert collect_rows(tables.read_table(spark, path)) == [(1, visible)]

    tables.write_table(keyed_table(spark, [1], "rerun"), path)
    assert collect_rows(spark.read.parquet(path)) == [(1, "rerun")]


def test_overwrite_backs_up_existing_output(spark, path, tmp_path):
    Path(path).mkdir()
    Path(path, "notes.txt").write_text("mine")
    tables.write_table(keyed_table(spark, [1], "new"), path)
    assert [
        note.read_text() for note in tmp_path.glob("_replaced/table-*/notes.txt")
    ] == ["mine"]


def list_parquet_files(path):
    return set(Path(path).rglob("*.parquet"))


def test_upserts_are_immediately_visible_to_parquet_reader(spark, path):
    steps = [
        (keyed_table(spark, [1, 2, 3], "a"), ["id"], None, "1a 2a 3a"),
        (keyed_table(spark, [2, 4], "b"), ["id"], None, "1a 2b 3a 4b"),
        (
            keyed_table(spark, [5], "c"),
            ["id"],
            keyed_table(spark, [3, 4], ""),
            "1a 2b 5c",
        ),
        (keyed_table(spark, [6], "c"), ["text"], None, "1a 2b 6c"),
        (keyed_table(spark, [-1], ""), ["id"], spark.range(50), ""),
    ]
    for updates_df, key_columns, deletes_df, expected in steps:
        tables.upsert_table(updates_df, path, key_columns, deletes_df)
        assert_same_rows(
            spark.read.parquet(path), [(int(n), text) for n, text in expected.split()]
        )


def test_upsert_rewrites_only_files_with_matching_keys(spark, path):
    tables.write_table(
        spark.range(40, numPartitions=4).withColumn("text", lit("a")), path
    )
    original_files = list_parquet_files(path)
    tables.upsert_table(keyed_table(spark, [-1], "b"), path, ["id"])
    assert list_parquet_files(path) == original_files
    tables.upsert_table(keyed_table(spark, [1, 39], "b"), path, ["id"])
    assert (
        len(original_files) == 4 and len(original_files & list_parquet_files(path)) == 2
    )


@pytest.mark.parametrize("n_renames", range(6))
def test_upsert_is_atomic_when_writer_crashes_at_any_rename(
    spark, path, monkeypatch, n_renames
):
    tables.write_table(
        spark.range(4, numPartitions=2).withColumn("text", lit("a")), path
    )
    original_rename = SharedPath.rename
    remaining_renames = iter(range(n_renames))

    def rename_or_crash(self, target):
        if next(remaining_renames, None) is None:
            raise SystemExit
        original_rename(self, target)

    with monkeypatch.context() as patch, contextlib.suppress(SystemExit):
        patch.setattr(SharedPath, "rename", rename_or_crash)
        tables.upsert_table(keyed_table(spark, [0, 3], "b"), path, ["id"])
    assert_same_rows(
        tables.read_table(spark, path), [*enumerate("baab" if n_renames else "aaaa")]
    )


def test_compaction_merges_small_files_and_preserves_rows(
    spark, path, stop_before_rename
):
    bars = [bar(n, day_no) for n, day_no in enumerate([0, 1, 400, None, 2, None])]
    import_bars(bars_table(spark, []), path)
    assert spark.read.parquet(path).isEmpty()
    for batch in (bars[:4], bars[4:]):
        tables.append_rows(to_stored_schema(bars_table(spark, batch)), path)
    original_files = list_parquet_files(path)

    stop_before_rename("bar_year=2020")
    with pytest.raises(OSError, match="on purpose"):
        tables.compact_table(spark, path)
    for df in (spark.read.parquet(path), tables.compact_table(spark, path)):
        assert_same_rows(
            df.select("row_id", "trade_date"),
            select_columns(bars, "bar_id", "trade_date"),
        )
    assert len(list_parquet_files(f"{path}/bar_year=2020")) == 1
    assert list_parquet_files(f"{path}/bar_year=2021") < original_files


def test_upsert_rejects_missing_columns(spark, path):
    tables.write_table(keyed_table(spark, [1], "a"), path)
    with pytest.raises(SchemaError, match="text is missing"):
        tables.upsert_table(spark.range(1), path, ["id"])


def test_append_batch_is_idempotent(spark, path):
    for text, batch_no in [("a", 0), ("again", 0), ("b", 1)]:
        tables.append_batch(keyed_table(spark, [1], text), path, batch_no)
    assert_same_rows(spark.read.parquet(path), [(1, "a", 0), (1, "b", 1)])


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    root = str(SharedPath(spark, scratch.checkpoint_root(spark)))
    with scratch.scratch_scope():
        materialized_df = scratch.materialize(spark.range(3))
        file = SharedPath(spark, materialized_df.inputFiles()[0])
        assert materialized_df.count() == 3
        assert str(file).startswith(root)
    assert not file.parent.exists()
    assert SharedPath(spark, root).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def odd_bars():
    symbols = ["NA", "NULL", "TRUE", "007", "a", "A"]
    symbols += [" pad ", 'q"r, s', "5%20", "#x", "\\", "", "süd"]
    volumes = [math.inf, -math.inf, None, math.nan, 0.1 + 0.2, 1e22, 5e-324]
    return [
        bar(
            i,
            None if i % 5 == 0 else 30 - i,
            volumes[i % 7],
            series=symbols[i % len(symbols)],
        )
        for i in range(40)
    ]


def replace_nan_volumes(bars):
    return [
        row | {"volume": None} if row["volume"] != row["volume"] else row
        for row in bars
    ]
