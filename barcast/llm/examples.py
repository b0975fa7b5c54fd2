"""Sample bounded training sets for classifiers and compute their term statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from barcast.llm.batches import map_text, sanitize_text, iter_text_slices
from barcast.llm.shingles import shingle_hashes
from barcast.llm.words import SparseTermMatrix
from barcast.sources.scratch import materialize

MAX_CLASSES = 1000

# An example's fingerprints are the smallest hashes of its five-word shingles. It is a
# near-duplicate if at least half of them also occur in examples with a lower id.
_MARKS, _MARK_WORDS = 16, 5
_TERM_COUNT_BATCH_BYTES = 4 << 20


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``limit`` documents, returning ``doc_id``, ``label`` and the full ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. With
    ``per_label`` the sample is stratified, with a quota of ``limit`` documents per label. Sampling
    is hash-based, so it does not depend on partitioning. A duplicate id yields one example, with
    its maximum text and label. Each group of near-duplicates is also reduced to one example so that
    it cannot dominate the sample.
    """
    sampled_ids = _sample_ids(
        labels.select("doc_id", "label").dropna(), limit, per_label
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return _deduplicate_examples(examples).drop("marks")


def compute_term_statistics(
    examples: DataFrame, vectorize: Callable[[pa.Array], SparseTermMatrix]
) -> DataFrame:
    """Compute document frequency ``n_docs`` and value sum ``total`` per ``label`` and ``term``."""

    def aggregate_batch(batch: pa.RecordBatch) -> pa.Table:
        row_indices, term_ids, values, vocabulary = vectorize(batch["text"])
        labels = batch["label"].dictionary_encode()
        entries = pa.table(
            {
                "label": labels.indices.take(row_indices),
                "code": term_ids,
                "value": values,
            }
        )
        groups = entries.group_by(["label", "code"], use_threads=False)
        sums = groups.aggregate([("value", "count"), ("value", "sum")])
        return pa.table(
            {
                "label": labels.dictionary.take(sums["label"]),
                "term": vocabulary.take(sums["code"]),
                "n_docs": sums["value_count"],
                "total": sums["value_sum"].cast(pa.float64()),
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TERM_COUNT_BATCH_BYTES):
                yield from aggregate_batch(batch[row_slice]).to_batches()

    schema = f"label {dict(examples.dtypes)['label']}, term string, n_docs long, total double"
    partial_sums = examples.select("text", "label").mapInArrow(
        compute_partial_sums, schema
    )
    return partial_sums.groupBy("label", "term").agg(
        *(F.sum(c).alias(c) for c in ("n_docs", "total"))
    )


def _sample_ids(labels: DataFrame, limit: int, per_label: bool) -> DataFrame:
    labels = labels.withColumn("stratum", col("label") if per_label else lit(0))
    counts = labels.groupBy("stratum").count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    if not counts:
        return labels.select("doc_id", "label").limit(0)

    stratum_size = create_map(*(lit(value) for row in counts for value in row))[
        col("stratum")
    ]
    sample_rank = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 11)
        / 2**53
        * stratum_size
    )
    sampled = labels.withColumn("place", sample_rank).filter(col("place") < limit)
    deduplicated = sampled.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.min("place").alias("place")
    )
    return (
        deduplicated.orderBy("place", "doc_id").limit(limit * len(counts)).drop("place")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    fingerprinted = materialize(
        examples.withColumn("marks", map_text(_compute_fingerprints, "array<long>"))
    )
    doc_info = struct("doc_id", size("marks").alias("n_marks"))
    fingerprints = fingerprinted.select(
        doc_info.alias("claim"), explode("marks").alias("mark")
    )
    first_seen_counts = (
        fingerprints.groupBy("mark")
        .agg(F.min("claim").alias("claim"))
        .groupBy("claim")
        .count()
    )
    retained_ids = first_seen_counts.filter(
        2 * col("count") > col("claim.n_marks")
    ).select("claim.doc_id")
    return fingerprinted.join(broadcast(materialize(retained_ids)), "doc_id", "semi")


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    hashes = (
        shingle_hashes(text, _MARK_WORDS)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    fingerprints = [
        set(np.sort(doc_hashes.view(np.int64))[:_MARKS].tolist()) or {0}
        for doc_hashes in hashes
    ]
    return pa.array(fingerprints, pa.list_(pa.int64()))
