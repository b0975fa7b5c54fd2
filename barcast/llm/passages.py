"""Cross-document passage deduplication using content-defined chunking.

Chunk boundaries are the local maxima of a rolling gear hash within ``radius`` bytes on either side.
Boundaries depend only on nearby text, so a passage is chunked the same way at any offset, and an
insertion affects only the adjacent chunks. Local maxima give much more uniform chunk sizes than
testing the hash's low bits, so short passages are rarely missed.

A line feed resets the hash and scores higher than any other byte. A passage of whole lines is
therefore chunked identically from start to end and removed without leaving fragments. In a run of
short lines, the line content determines which line breaks become boundaries. If a passage borders
other short lines, the few lines that share a chunk with them are retained.

Chunks are compared by digest, ignoring leading and trailing line feeds. Only digests and offsets
are shuffled, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    col,
    collect_list,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)

from barcast.llm.batches import sizes_to_offsets, sanitize_text, iter_text_slices
from barcast.llm.frames import join_results, row_key
from barcast.llm.spans import fixed_width_substring, let, replace_spans, to_fixed_width
from barcast.sources.scratch import materialize

# The average chunk size is twice the radius. These defaults almost always detect a duplicate
# 50-word passage, while preserving shared phrases and licence lines.
RADIUS = 20
MIN_PASSAGE_CHARS = 100
MIN_PASSAGE_WORDS = 25

# Assumed bytes per word in text with little whitespace, such as scripts without spaces.
_WORD_BYTES = 10

# One random number per byte value. The hash has 16 bits, so its rolling window is 16 bytes.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(256)], np.uint16
)

# The top two bits of a boundary score rank the preceding byte: whitespace < line feed < padding.
_BLANK = 1 << 14
_LINE_END = 2 << 14
_OUTSIDE = 3 << 14
_LINE_FEED = ord("\n")
_RANKS = np.array(
    [_LINE_END if b == _LINE_FEED else _BLANK * (b <= 32) for b in range(256)], "u2"
)

_CHUNKS_SCHEMA = (
    "doc_id long, text_hash int, start int, end int, digest long, seen boolean"
)


def remove_repeated_passages(
    docs: DataFrame,
    radius: int = RADIUS,
    min_chars: int = MIN_PASSAGE_CHARS,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ID.

    A run of duplicate chunks is removed if it has at least ``min_chars`` characters and
    ``min_words`` words. Adds or overwrites ``removed_spans`` (``start`` and ``end`` as code point
    offsets into the original text) and ``n_removed``.

    All rows are returned, and texts are chunked in full regardless of length. Null and empty texts
    are unchanged. Rows with a null ID are unchanged and excluded from matching. Passages are not
    deduplicated within a text or between rows with the same ID, whether or not the rows are
    identical. Empty input gives empty output.
    """
    with_spans = join_results(
        docs, row_key(), materialize(_find_repeated_spans(docs, radius, min_chars))
    )
    spans = col("removed_spans")
    with_spans = with_spans.withColumn(
        "removed_spans", _filter_spans_by_word_count(spans, min_words)
    )
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return with_spans.withColumns(
        {
            "text": replace_spans(col("text"), spans, lambda _: lit("")),
            "n_removed": n_removed.cast("long"),
        }
    )


def chunk_texts(texts: list[bytes], radius: int = RADIUS) -> dict[str, np.ndarray]:
    """Return each chunk's ``row``, ``start`` and ``end`` code point offsets, and ``digest``."""
    # Pad with enough line feeds that adjacent texts cannot affect each other's boundaries.
    separator = b"\n" * (radius + 1)
    buffer = separator.join([b"", *texts, b""])
    data = np.frombuffer(buffer, np.uint8)
    sizes = np.array([len(text) for text in texts])
    text_starts = sizes_to_offsets(sizes + len(separator))[:-1] + len(separator)

    # Split only between UTF-8 characters, preferring a nearby line break, then a word boundary.
    is_char_start = data & 0xC0 != 0x80
    scores = gear_hash(data) >> 2 | _RANKS.take(data)
    is_line_feed = data == _LINE_FEED
    scores[is_line_feed] = _score_line_breaks(buffer, is_line_feed, radius)
    scores[:-1] *= is_char_start[1:]
    scores[np.r_[0, text_starts + sizes][:, None] + np.arange(len(separator))] = (
        _OUTSIDE
    )
    peaks = _find_local_maxima(scores, radius)
    is_blank_line = is_line_feed[peaks] & (np.diff(peaks, prepend=0) == 1)
    boundaries = _break_ties(
        buffer, peaks[(scores[peaks] < _OUTSIDE) & ~is_blank_line], radius
    )
    starts = np.sort(np.r_[text_starts[sizes > 0], boundaries + 1])

    rows = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(np.r_[starts, len(data)][1:], (text_starts + sizes)[rows])
    continuation_idx = np.flatnonzero(~is_char_start)
    base_offsets = (text_starts - np.searchsorted(continuation_idx, text_starts))[rows]
    return {
        "row": rows,
        "start": (
            starts - np.searchsorted(continuation_idx, starts) - base_offsets
        ).astype(np.int32),
        "end": (ends - np.searchsorted(continuation_idx, ends) - base_offsets).astype(
            np.int32
        ),
        "digest": _hash_chunks(buffer, starts, ends).view(np.int64),
    }


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at each byte, resetting to 0 at line feeds."""
    hashes = GEAR.take(data)
    in_line = data != _LINE_FEED
    for width in (1, 2, 4, 8):
        hashes[width:] += (hashes[:-width] << width) * in_line[width:]
        in_line[width:] &= in_line[:-width]
    return hashes


def _hash_chunks(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    chunks = (
        buffer[start:end].strip(b"\n")
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)


def _score_line_breaks(
    buffer: bytes, is_line_feed: np.ndarray, radius: int
) -> np.ndarray:
    """Score each line feed: highest after a long line, next before one, otherwise by line hash.

    Blank lines count as part of the preceding line.
    """
    ends, next_starts = (
        np.flatnonzero(np.diff(is_line_feed, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    starts = np.r_[0, next_starts[:-1]]
    is_long = next_starts - starts > radius
    scores = np.where(is_long, _OUTSIDE - 1, _OUTSIDE - 2)
    between_short_lines = ~is_long & np.r_[(ends - starts)[1:] < radius, False]
    hashes = _hash_chunks(
        buffer, starts[between_short_lines], ends[between_short_lines]
    )
    scores[between_short_lines] = _LINE_END + hashes % (_OUTSIDE - 2 - _LINE_END)
    return np.repeat(scores, next_starts - ends)


def _find_local_maxima(scores: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of positive scores that are maximal within ``radius`` on either side."""
    rolling_max, width = scores, 1
    while width < radius:
        step = min(width, radius - width)
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        width = width + step
    interior = scores[radius:-radius]
    neighbour_max = np.maximum(rolling_max[: len(interior)], rolling_max[radius + 1 :])
    return np.flatnonzero((interior >= neighbour_max) & (interior > 0)) + radius


def _break_ties(buffer: bytes, peaks: np.ndarray, radius: int) -> np.ndarray:
    """Break ties between equal peaks within ``radius`` by hashing the surrounding text.

    Ties remain only in text that repeats with a short period. In that case every nth peak is kept,
    which yields the same chunks regardless of the starting offset.
    """
    tie_idx = np.flatnonzero(np.diff(peaks) <= radius)
    tied = peaks[np.union1d(tie_idx, tie_idx + 1)]
    scores = np.zeros(len(buffer), np.uint32)
    scores[peaks] = 1
    scores[tied] |= _hash_chunks(buffer, tied - radius, tied + radius + 1).astype(
        np.uint32
    )
    peaks = _find_local_maxima(scores, radius)

    gaps = np.diff(peaks, prepend=-radius)
    indices = np.arange(len(peaks))
    run_offsets = indices - np.maximum.accumulate(np.where(gaps > radius, indices, 0))
    return peaks[run_offsets % (2 * radius // gaps + 1) == 0]


def _filter_spans_by_word_count(spans: Column, min_words: int) -> Column:
    def has_min_words(passage: Column) -> Column:
        is_long = octet_length(passage) >= min_words * _WORD_BYTES
        return is_long | (regexp_count(passage, lit(r"\S+")) >= min_words)

    def filter_spans(source: Column) -> Column:
        return F.filter(
            spans,
            lambda s: let(
                fixed_width_substring(source, s["start"], s["end"]), has_min_words
            ),
        )

    return when(
        spans.isNotNull(), let(to_fixed_width(col("text")), filter_spans)
    ).otherwise(array())


def _find_repeated_spans(docs: DataFrame, radius: int, min_chars: int) -> DataFrame:
    if radius < 1:
        raise ValueError("the radius must be positive")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_chunk_batch(batch, radius) for batch in batches if batch.num_rows)

    keyed_docs = docs.select(
        row_key().alias("key"), sanitize_text().alias("text")
    ).select("key.*", "text")
    chunks = keyed_docs.filter(col("doc_id").isNotNull()).mapInArrow(
        chunk_partition, _CHUNKS_SCHEMA
    )

    # To avoid skew, salt the partition key of chunks already flagged as duplicates in their batch.
    # However common a passage is, only one document per batch uses the unsalted key.
    digest_window = Window.partitionBy("digest", when(col("seen"), col("doc_id")))
    is_duplicate = col("seen") | (col("doc_id") > F.min("doc_id").over(digest_window))
    duplicates = chunks.withColumn("is_repeat", is_duplicate).filter("is_repeat")
    boundaries = duplicates.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    merged_spans = arrays_zip(
        array_except("starts", "ends").alias("start"),
        array_except("ends", "starts").alias("end"),
    )
    long_spans = F.filter(
        merged_spans, lambda span: span["end"] - span["start"] >= min_chars
    )
    spans = boundaries.select(struct("doc_id", "text_hash"), long_spans).toDF(
        "key", "removed_spans"
    )
    return spans.filter(size("removed_spans") > 0)


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Chunk a batch, setting ``seen`` on chunks that also occur in it with a smaller ``doc_id``."""
    chunk_batches = []
    for row_slice in iter_text_slices(batch["text"]):
        chunks = chunk_texts(
            batch["text"][row_slice].cast(pa.binary()).to_pylist(), radius
        )
        keys = batch.select(["doc_id", "text_hash"]).take(
            chunks.pop("row") + row_slice.start
        )
        chunk_batches.append(
            pa.record_batch(dict(zip(keys.column_names, keys.columns)) | chunks)
        )
    chunks = pa.concat_batches(chunk_batches)

    doc_ids = chunks["doc_id"].to_numpy()
    digests = chunks["digest"].dictionary_encode()
    min_doc_ids = np.full(len(digests.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, digests.indices.to_numpy(), doc_ids)
    return chunks.append_column(
        "seen", pa.array(doc_ids > min_doc_ids[digests.indices.to_numpy()])
    )
