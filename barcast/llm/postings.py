"""Positional inverted index with phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of text, assigns its words
consecutive positions across documents, and stores one row per term with delta-encoded positions.
Frequent terms are therefore spread across segments, indexing needs no shuffle, and each segment is
searched independently. The row for the empty term lists the segment's documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from barcast.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    sanitize_text,
    concat_ranges,
    iter_slices_by_size,
    iter_text_slices,
    to_bytes,
)
from barcast.llm.frames import ROW_KEY_TYPE, row_key
from barcast.llm.words import split_words
from barcast.sources.publishing import publishing
from barcast.sources.scratch import new_folder

SEGMENT_BYTES = 8 << 20
DIRECTORY_TERM = ""
NO_TERM = -1

_INDEX_SCHEMA = f"""segment long, term string, gaps binary,
    documents array<struct<key: {ROW_KEY_TYPE}, n_words: bigint>>"""
_CANDIDATES_PER_BATCH = 1 << 18
_POSITION_MASK = 0xFFFFFFFF


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all words in ``docs`` and write the postings to ``path`` (default: scratch space)."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], segment_bytes):
                yield _build_segment_postings(batch[row_slice], next(segment_ids))

    spark = docs.sparkSession
    path = path or f"{new_folder(spark, 'index')}/postings"
    keyed_docs = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    with publishing(spark, path) as staging:
        keyed_docs.mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(
            str(staging), compression="zstd"
        )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``build_index`` so it can be reused for other queries."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each indexed document's ``segment``, ``row`` within it, ``key`` and ``n_words``."""
    directories = index.filter(col("term") == DIRECTORY_TERM)
    exploded = directories.select(
        "segment", posexplode("documents").alias("row", "document")
    )
    return exploded.select("segment", "row", "document.*")


class Segment:
    """One segment's posting lists for the terms in a vocabulary."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        documents = rows["documents"].combine_chunks().flatten()
        self.first_positions = sizes_to_offsets(documents.field("n_words").to_numpy())
        gaps = rows["gaps"].take(pc.index_in(vocabulary, rows["term"].combine_chunks()))
        data, offsets = to_bytes(gaps.combine_chunks().fill_null(b""))
        self._firsts = offsets[:-1] // 4
        self._sizes = np.diff(offsets) // 4
        prefix_sums = sizes_to_offsets(data.view(np.int32))
        bases = (np.arange(len(vocabulary)) << 32) - prefix_sums[self._firsts]
        # Pack all posting lists into one array sorted by (term, position), ending with a sentinel.
        self._postings = np.r_[prefix_sums[1:] + np.repeat(bases, self._sizes), 1 << 62]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_positions, positions, "right") - 1

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index, start position and inclusive end position of matches in batches.

        Each phrase is a row of term IDs padded with ``NO_TERM``. It matches when its terms occur in
        order within one document, with at most ``slop`` intervening words in total.
        """
        term_freqs = np.where(
            phrases == NO_TERM, np.iinfo(np.int64).max, self._sizes[phrases]
        )
        candidate_ids = np.flatnonzero(term_freqs.min(axis=1) > 0)
        for batch_slice in iter_slices_by_size(
            term_freqs[candidate_ids].min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_ids = candidate_ids[batch_slice]
            indices, starts = self._intersect(
                phrases[phrase_ids], term_freqs[phrase_ids].argsort(axis=1), slop
            )
            ends, is_match = self._follow(phrases[phrase_ids[indices]], starts, slop)
            yield phrase_ids[indices[is_match]], starts[is_match], ends[is_match]

    def _intersect(self, phrases: np.ndarray, offsets: np.ndarray, slop: int) -> tuple:
        """Find candidate starts by intersecting posting lists shifted by ``offsets``, in order."""
        terms = np.take_along_axis(phrases, offsets, axis=1)
        term_freqs = self._sizes[terms[:, 0]]
        phrase_idx = np.repeat(np.arange(len(phrases)), term_freqs)
        positions = (
            self._postings[concat_ranges(self._firsts[terms[:, 0]], term_freqs)]
            & _POSITION_MASK
        )
        starts = (positions - offsets[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx = candidates >> 32
        starts = candidates & _POSITION_MASK
        for step in range(1, phrases.shape[1]):
            term = terms[phrase_idx, step]
            expected = starts + offsets[phrase_idx, step]
            is_match = (term == NO_TERM) | (
                self._next(term, expected) <= expected + slop
            )
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
        return phrase_idx, starts

    def _follow(self, phrases: np.ndarray, starts: np.ndarray, slop: int) -> tuple:
        """Return each candidate's earliest end position and whether it is a valid match."""
        ends = starts
        for terms in phrases.T[1:]:
            ends = np.where(terms == NO_TERM, ends, self._next(terms, ends + 1))
        within_slop = ends - starts < (phrases != NO_TERM).sum(axis=1) + slop
        first_term_matches = self._next(phrases[:, 0], starts) == starts
        return ends, first_term_matches & within_slop & (
            self.row_at(starts) == self.row_at(ends)
        )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an end sentinel."""
        next_postings = self._postings[
            np.searchsorted(self._postings, terms << 32 | positions)
        ]
        return np.minimum(next_postings - (terms << 32), 1 << 31)


def _build_segment_postings(batch: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    positions = (positions & _POSITION_MASK).astype(np.int32)
    term_offsets = sizes_to_offsets(
        np.bincount(words.codes, minlength=len(words.vocabulary))
    )
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]

    n_words = np.bincount(words.rows, minlength=batch.num_rows)
    documents = pa.StructArray.from_arrays([batch["key"], n_words], ["key", "n_words"])
    document_offsets = np.r_[0, np.full(len(term_offsets), batch.num_rows)].astype(
        np.int32
    )
    return pa.record_batch(
        {
            "segment": np.full(len(term_offsets), segment_id),
            "term": pa.concat_arrays([pa.array([DIRECTORY_TERM]), words.vocabulary]),
            "gaps": from_bytes(gaps, np.r_[0, term_offsets * 4], pa.binary()),
            "documents": pa.ListArray.from_arrays(document_offsets, documents),
        }
    )
