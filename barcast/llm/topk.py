"""Exact top-k inner product search using distributed histogram selection.

Each task scores its partition of candidates against a block of queries and emits only score
histograms. The merged histograms identify the bin containing each query's k-th score, and each pass
refines that bin until it is one value wide. A final pass keeps the scores at or above that value.
Scores are recomputed in every pass rather than stored, and no vectors are shuffled. A task prunes
the bins below its local k-th score, so nearly all scores cost one inner product and one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    sqrt,
    transform,
    when,
)

from barcast.llm.batches import sizes_to_offsets
from barcast.llm.frames import iter_hash_blocks
from barcast.sources.scratch import materialize, new_folder

QUERIES_PER_BLOCK = 8192
BIN_BITS = 9

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_TILE_QUERIES, _TILE_ROWS = 128, 2048


class _ScoreBounds(NamedTuple):
    """Per query, the k-th score is the ``needed``-th highest in ``low .. low + 2**bits - 1``."""

    low: np.ndarray
    needed: np.ndarray
    bits: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id, ties go to the smaller id, and if there are fewer than ``k``
    candidates all are returned. Rows with a null id, vector or component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Queries are deduplicated, while duplicate
    candidates are ranked separately. Empty input gives empty output. Raises ``ValueError`` if the
    vectors are large enough that a score might overflow.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be positive")
    spark = candidates.sparkSession
    candidates = materialize(_filter_valid_vectors(candidates))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_norm = candidates.agg(sqrt(F.max(squared_norm))).first()[0] or 0.0

    output_dir = new_folder(spark, "matches")
    for table in iter_hash_blocks(
        _filter_valid_vectors(queries), lit(1), queries_per_block
    ):
        vectors = table["vector"].combine_chunks()
        matrix = _to_matrix(vectors, vectors.value_lengths().to_numpy().max())
        # No score exceeds the product of the two norms; the margin covers rounding error.
        bits = int(
            1.001 * max_norm * np.linalg.norm(matrix, axis=1).max() + 1
        ).bit_length()
        if bits > 61:
            raise ValueError(
                "the vectors are too large for their scores to fit in 64 bits"
            )
        exact_dtype = (
            np.float32 if bits <= 24 else np.float64 if bits <= 53 else np.int64
        )
        query_block = spark.sparkContext.broadcast(
            (table["vec_id"].to_numpy(), matrix.astype(exact_dtype))
        )
        bounds = _ScoreBounds(
            np.full(len(vectors), -(1 << bits)), np.full(len(vectors), k), bits + 1
        )
        while bounds.bits:
            bounds = _narrow_bounds(candidates, query_block, bounds, bin_bits)
        _select(candidates, query_block, bounds, k).write.mode("append").parquet(
            output_dir
        )
        query_block.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_dir)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _narrow_bounds(
    candidates: DataFrame, query_block: Broadcast, bounds: _ScoreBounds, bin_bits: int
) -> _ScoreBounds:
    """Narrow each query's bounds to the global histogram bin that contains its k-th score."""
    shift = max(bounds.bits - bin_bits, 0)
    n_bins = 1 << (bounds.bits - shift)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(bounds.low), n_bins), np.int64)
        thresholds = bounds.low.copy()
        for query_slice, slots, _, scores in _iter_candidate_scores(
            thresholds, batches, *query_block.value
        ):
            bins = (scores - bounds.low[slots]) >> shift
            np.add.at(counts.ravel(), (slots * n_bins + bins)[bins < n_bins], 1)
            if len(slots) > _TILE_ROWS:
                min_bins = _find_candidate_bins(
                    counts[query_slice], bounds.needed[query_slice]
                ).argmax(axis=1)
                thresholds[query_slice] = bounds.low[query_slice] + (min_bins << shift)
        slots, bins = np.nonzero(
            (counts > 0) & _find_candidate_bins(counts, bounds.needed)
        )
        yield pa.record_batch({"slot": slots, "bin": bins, "n": counts[slots, bins]})

    partial_counts = candidates.mapInArrow(
        build_histograms, "slot long, bin long, n long"
    )
    totals = partial_counts.groupBy("slot", "bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(bounds.low), n_bins), np.int64)
    counts[totals["slot"].to_numpy(), totals["bin"].to_numpy()] = totals["n"].to_numpy()
    bins = np.argmax((counts > 0) & _find_candidate_bins(counts, bounds.needed), axis=1)
    n_above = counts.sum(axis=1, where=np.arange(n_bins) > bins[:, None])
    return _ScoreBounds(bounds.low + (bins << shift), bounds.needed - n_above, shift)


def _find_candidate_bins(counts: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Flag bins with fewer than ``needed`` scores above; pruned bins stay pruned as counts grow."""
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1) < needed[:, None]


def _select(
    candidates: DataFrame, query_block: Broadcast, bounds: _ScoreBounds, k: int
) -> DataFrame:
    """Rank the matches above the k-th score, plus enough ties to reach ``k``."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slots, ids, scores in _iter_candidate_scores(
            bounds.low, batches, *query_block.value
        ):
            if len(slots):
                is_tie = scores == bounds.low[slots]
                cumulative_ties = sizes_to_offsets(is_tie)
                tie_ranks = (
                    cumulative_ties[:-1]
                    - cumulative_ties[np.searchsorted(slots, slots)]
                )
                columns = [slots, query_block.value[0][slots], ids, scores]
                batch = pa.record_batch(
                    columns, ["slot", "query_id", "vec_id", "score"]
                )
                yield batch.filter(~is_tie | (tie_ranks < bounds.needed[slots]))

    matches = candidates.mapInArrow(
        filter_candidates, "slot long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("slot").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _iter_candidate_scores(
    thresholds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's query slice, and the slots, ids and scores of pairs meeting the threshold.

    A slot is a query's index within its block. Pairs are ordered by slot and candidate id. The
    caller may increase the per-query ``thresholds`` between tiles.
    """
    for batch in batches:
        for row_start in range(0, batch.num_rows, _TILE_ROWS):
            rows = batch.slice(row_start, _TILE_ROWS).sort_by("vec_id")
            ids = rows["vec_id"].to_numpy()
            vectors = _to_matrix(rows["vector"], queries.shape[1]).astype(queries.dtype)
            for query_start in range(0, len(queries), _TILE_QUERIES):
                query_slice = slice(query_start, query_start + _TILE_QUERIES)
                scores = queries[query_slice] @ vectors.T
                indices = np.flatnonzero(
                    scores >= thresholds[query_slice, None].astype(scores.dtype)
                )
                slots = query_start + indices // len(ids)
                match_ids = ids[indices % len(ids)]
                not_self = query_ids[slots] != match_ids
                yield query_slice, slots[not_self], match_ids[not_self], scores.take(
                    indices[not_self]
                ).astype(np.int64)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
