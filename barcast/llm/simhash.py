"""Near-duplicate document detection with SimHash.

Texts are read once and reduced to 64-bit fingerprints. Only distinct fingerprints are indexed, so
any number of exact duplicates costs the same as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from barcast.llm.batches import map_text
from barcast.llm.components import connected_components
from barcast.llm.frames import join_results, pack_with_key, row_key, anti_join
from barcast.llm.gray_index import find_spanning_edges
from barcast.llm.shingles import shingle_hashes
from barcast.operators.joins import join_lookup
from barcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Bit counts are summed as uint16, so cap the batch size to avoid overflow.
_HASHES_PER_BATCH = 65_535


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the text's SimHash, the bitwise majority of its shingle hashes; 0 without words."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes_per_text = (
            shingle_hashes(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            np.concatenate(
                [_bitwise_majority(hashes) for hashes in hashes_per_text]
            ).view(np.int64)
        )

    return map_text(compute_fingerprints, "long", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts are never truncated; null and empty texts have
    fingerprint 0 and are grouped like any other. Duplicate rows are preserved. Rows with a null id
    are grouped too, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    component_id = coalesce("keeper.doc_id", "key.doc_id")
    return grouped.select(
        "key.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` group, preserving all columns.

    The row with the minimum id is kept, with nulls sorted last. Ties are broken by row content.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("keeper").isNotNull()
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_docs = anti_join(docs, row_key(), duplicate_keys)
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_groups = join_lookup(
        pack_with_key(docs, row_key()), tied_keys, ["key"], "semi"
    ).groupBy("key")
    deduplicated = tied_groups.agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and canonical key ``keeper`` (null if unique)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(row_key().alias("key"), fingerprint_col))
    edges = find_spanning_edges(
        fingerprints.select(col("fingerprint").alias("code")), max_distance
    )
    with_component = join_results(
        fingerprints, col("fingerprint"), connected_components(edges)
    )

    group_key = coalesce("leader", "fingerprint")
    canonical_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"].alias(
        "keeper"
    )
    groups = with_component.groupBy(group_key.alias("group")).agg(
        canonical_key, count("*").alias("n_rows")
    )
    duplicate_groups = groups.filter(col("n_rows") > 1).select(
        col("group").alias("key"), "keeper"
    )
    return join_results(with_component, group_key, materialize(duplicate_groups))


def _bitwise_majority(hashes: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of the hashes, packed into eight bytes."""
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes))
