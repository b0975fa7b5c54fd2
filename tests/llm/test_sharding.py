"""Test shard lookup table balance and stability, and the assignment of rows to shards."""

from collections import Counter

import pytest
import xxhash

from barcast.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, get_query_plan, count_shuffles


def test_slot_counts_are_balanced_and_respect_weights():
    slot_counts = Counter(build_lookup_table(make_shard_names(100))).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1
    assert Counter(build_lookup_table({"big": 3, "small": 1}, 101)) == {
        "big": 76,
        "small": 25,
    }


def test_removing_shard_reassigns_few_other_slots():
    names = make_shard_names(50)
    before = build_lookup_table(names)
    after = build_lookup_table(names[:20] + names[21:])
    assert build_lookup_table(reversed(names)) == before
    n_reassigned = sum(
        old != new for old, new in zip(before, after) if old != names[20]
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (["a"], 9), ({"a": 0}, 7), ("abc", 2)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark, tmp_path):
    ids = [*range(-5, 200), 7, None, None]
    lookup_table = build_lookup_table(["a", "b", "c"], 31)
    sharded_docs = assign_shards(
        documents(spark, [None] * len(ids), ids), ["a", "b", "c"], table_size=31
    )
    hashes = [
        b"*" if doc_id is None else xxhash.xxh64_digest(str(doc_id), 42)
        for doc_id in ids
    ]
    slots = [int.from_bytes(digest, "big", signed=True) % 31 for digest in hashes]
    expected = [(doc_id, slot, lookup_table[slot]) for doc_id, slot in zip(ids, slots)]
    assert_same_rows(sharded_docs.select("doc_id", "slot", "shard"), expected)
    assert count_shuffles(
        get_query_plan(sharded_docs)
    ) == 0 and "Python" not in get_query_plan(sharded_docs)

    write_shards(sharded_docs, str(tmp_path / "shards"))
    stored_docs = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_docs.select("doc_id", "slot", "shard"), expected)
