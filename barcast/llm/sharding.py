"""Shard assignment with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard's name determines a permutation of the slots of a prime-sized lookup table. Shards fill
the table round-robin, each taking the first free slot in its permutation. Slots are therefore
distributed as evenly as possible, and adding or removing a shard reassigns few other slots.
Assigning a row takes one hash and one lookup in the broadcast table, with no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from barcast.sources.publishing import publishing

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def make_shard_names(count: int) -> list[str]:
    """Generate ``count`` shard names; existing names stay stable as the count grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[str] | Mapping[str, int],
    key: Column | str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns it.

    ``shards`` lists names or maps names to integer weights. Keys are hashed as strings, so 7 and
    "7" are equivalent. Equal keys, and therefore duplicate rows, share a shard, as do all null
    keys. No other column is read, empty input gives empty output, and existing ``slot`` and
    ``shard`` columns are replaced.
    """
    slot_owners = build_lookup_table(shards, table_size)
    shard_ids = {name: index for index, name in enumerate(sorted(set(slot_owners)))}
    shard_names = from_json(lit(json.dumps(list(shard_ids))), "array<string>")
    slots = from_json(
        lit(json.dumps([shard_ids[name] for name in slot_owners])), "array<int>"
    )
    lookup = df.sparkSession.range(1, numPartitions=1).select(posexplode(slots))
    lookup = lookup.select(
        col("pos").alias("slot"), shard_names[col("col")].alias("shard")
    )

    key_text = (col(key) if isinstance(key, str) else key).cast("string")
    slot = pmod(xxhash64(key_text), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    joined = with_slot.join(
        broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    )
    return joined.drop(lookup["slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Publish ``assign_shards`` output partitioned by shard, splitting large ones across tasks."""
    with publishing(sharded.sparkSession, path) as staging:
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            str(staging)
        )


def build_lookup_table(
    shards: Iterable[str] | Mapping[str, int], size: int = TABLE_SIZE
) -> list[str]:
    """Return the shard that owns each slot. A shard of weight ``w`` takes ``w`` slots per round."""
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= size <= MAX_TABLE_SIZE or not _is_prime(size):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "give at least one shard, with positive weights that fit in the table"
        )

    preferences = {name: _preferred_slots(name, size) for name in weights}
    fill_order = [name for name in sorted(weights) for _ in range(weights[name])]
    slot_owners: dict[int, str] = {}
    for name in islice(cycle(fill_order), size):
        slot_owners[
            next(slot for slot in preferences[name] if slot not in slot_owners)
        ] = name
    return [slot_owners[slot] for slot in range(size)]


def _preferred_slots(name: str, size: int) -> Iterator[int]:
    """Return the shard's slot permutation; any stride visits every slot since ``size`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
