"""Join a large, possibly skewed table to a lookup table that grows with the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barcast import settings
from barcast.sources.scratch import materialize

# Only the most frequent keys are salted; any other key accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000

_ROW_OVERHEAD_BYTES = 48


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``df``.

    ``lookup`` is scanned first to estimate its size, so it should be materialized. A small lookup is
    broadcast. Otherwise each hot key is salted in proportion to its share of the rows.
    """
    return make_lookup_joiner(lookup, keys, can_broadcast(lookup))(df, how)


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated size of ``lookup`` is within the broadcast threshold."""
    threshold = settings.get_broadcast_threshold(lookup.sparkSession)
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def make_lookup_joiner(
    lookup: DataFrame, keys: Sequence[str], broadcast: bool
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function of ``(df, how)`` that acts like ``join_lookup`` with a preselected strategy."""
    if broadcast:
        return lambda df, how: df.join(F.broadcast(lookup), list(keys), how)
    return lambda df, how: _salted_join(df, lookup, list(keys), how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    n_partitions = settings.get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*keys).agg(count("*").alias("_n"))
    hot_keys = materialize(key_counts.orderBy(desc("_n")).limit(MAX_SALTED_KEYS))
    row_fraction = col("_n") / hot_keys.agg(F.sum("_n")).scalar()
    salt_counts = F.broadcast(
        hot_keys.select(*keys, ceil(row_fraction * 4 * n_partitions).alias("_n_salts"))
    )
    n_salts = coalesce("_n_salts", lit(1))
    # Spark cannot hash map columns, so cast them to strings.
    hash_columns = [
        col(c).cast("string") if "map<" in dtype else c for c, dtype in df.dtypes
    ]
    salted = df.join(salt_counts, keys, "left").select(
        *df.columns, pmod(xxhash64(*hash_columns), n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(salt_counts, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
