"""Apply vectorized functions to text columns in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which also bounds the row count when texts are short.
_ROW_BYTES = 512


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert the text to the valid, non-null UTF-8 that tasks expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``function`` to batch slices in an Arrow UDF; individual texts are never split."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield function(texts[row_slice])

    return arrow_udf(map_slices, return_type)(sanitize_text(text))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``max_bytes`` of text each."""
    return iter_slices_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes
    )


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``max_size``; a larger item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array; the inverse of ``to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
