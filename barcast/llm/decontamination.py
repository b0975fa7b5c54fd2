"""Detect documents that overlap with benchmark items, using a positional index of the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window*
is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter. Only the
posting lists for the items' terms are read, and each window is matched starting from its shortest
posting list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    sort_array,
)

from barcast.llm.batches import sizes_to_offsets, sanitize_text, concat_ranges
from barcast.llm.frames import (
    iter_hash_blocks,
    materialize_and_cleanup,
    row_key,
    anti_join,
)
from barcast.llm.postings import (
    DIRECTORY_TERM,
    NO_TERM,
    Segment,
    build_index,
    indexed_documents,
)
from barcast.llm.words import TermOccurrences, split_words
from barcast.sources.scratch import new_folder

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20

_HITS_SCHEMA = "segment long, row int, item_id string, positions array<int>"


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_positions`` and ``item_ids`` for each indexed row.

    ``items`` has ``item_id`` and ``text`` and is processed in blocks of about ``block_bytes``. With
    ``slop`` 0 a window must match as an exact phrase; otherwise up to ``slop`` intervening words
    are allowed. ``hit_positions`` holds the zero-based positions of the words inside any match, and
    ``item_ids`` holds the distinct ids of the matching items, sorted as strings.

    Texts are never truncated. Null and empty texts have no words, so such documents have no hits
    and such items no windows. An item with a null id produces hits but is omitted from
    ``item_ids``. Duplicate documents and those with a null id each get their own row. Other columns
    are ignored. An empty index returns no rows, and empty ``items`` produces no hits.
    """
    hits = _search_index(index, items, window_words, slop, block_bytes)
    hits_by_doc = hits.groupBy("segment", "row").agg(
        array_distinct(flatten(collect_set("positions"))).alias("positions"),
        collect_set("item_id").alias("items"),
    )
    joined = indexed_documents(index).join(hits_by_doc, ["segment", "row"], "left")
    return joined.select(
        "key.doc_id",
        "n_words",
        sort_array(coalesce("positions", array())).alias("hit_positions"),
        sort_array(coalesce("items", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose own text has any ``find_matches`` hit, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        index = build_index(docs)
        hits = _search_index(index, items, window_words, slop, BLOCK_BYTES)
        return (
            indexed_documents(index)
            .join(hits, ["segment", "row"])
            .select("key")
            .distinct()
        )

    return anti_join(
        docs,
        row_key(),
        materialize_and_cleanup(docs.sparkSession, find_contaminated_keys),
    )


def _search_index(
    index: DataFrame, items: DataFrame, window_words: int, slop: int, block_bytes: int
) -> DataFrame:
    """Compute and materialize the hit positions of each item in each indexed row."""
    if window_words < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and the slop cannot be negative"
        )
    spark = index.sparkSession
    output_dir = new_folder(spark, "hits")
    items = items.select(col("item_id").cast("string"), sanitize_text().alias("text"))
    for block in iter_hash_blocks(
        items.filter(col("text") != ""), octet_length("text"), block_bytes
    ):
        _search_block(index, block, window_words, slop, output_dir)
    return spark.read.schema(_HITS_SCHEMA).parquet(output_dir)


def _search_block(
    index: DataFrame, items: pa.Table, window_words: int, slop: int, output_dir: str
) -> None:
    spark = index.sparkSession
    words = split_words(items["text"].combine_chunks())
    broadcast_queries = spark.sparkContext.broadcast(
        (
            words.vocabulary,
            items["item_id"].combine_chunks(),
            _build_ngrams(words, window_words),
        )
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        vocabulary, item_ids, ngrams = broadcast_queries.value
        segment = Segment(rows, vocabulary)
        hits = np.empty(0, np.int64)
        for ngram_indices, starts, ends in segment.find(ngrams[:, 1:], slop):
            hits = np.union1d(
                hits,
                concat_ranges(
                    ngrams[ngram_indices, 0] << 32 | starts, ends + 1 - starts
                ),
            )
        item_indices = hits >> 32
        positions = hits & 0xFFFFFFFF
        row_indices = segment.row_at(positions)
        group_starts = np.flatnonzero(
            np.diff(item_indices << 32 | row_indices, prepend=-1)
        )
        doc_positions = (positions - segment.first_positions[row_indices]).astype(
            np.int32
        )
        return pa.table(
            {
                "segment": pa.repeat(rows["segment"][0], len(group_starts)),
                "row": row_indices[group_starts].astype(np.int32),
                "item_id": item_ids.take(item_indices[group_starts]),
                "positions": pa.ListArray.from_arrays(
                    np.r_[group_starts, len(hits)], doc_positions
                ),
            }
        )

    terms = pa.concat_arrays([pa.array([DIRECTORY_TERM]), words.vocabulary])
    postings = index.join(
        broadcast(spark.createDataFrame(pa.table({"term": terms}))), "term"
    )
    postings.groupBy("segment").applyInArrow(search_segment, _HITS_SCHEMA).write.mode(
        "append"
    ).parquet(output_dir)
    broadcast_queries.destroy()


def _build_ngrams(words: TermOccurrences, window_words: int) -> np.ndarray:
    """Return one row per distinct n-gram of each item: the item index, then its term ids."""
    sizes = np.bincount(words.rows)
    offsets = sizes_to_offsets(sizes)
    starts = concat_ranges(
        offsets[:-1], np.where(sizes > 0, np.maximum(sizes - window_words + 1, 1), 0)
    )
    item_indices = words.rows[starts]
    positions = starts[:, None] + np.arange(window_words)
    in_bounds = positions < offsets[item_indices + 1, None]
    term_ids = np.where(in_bounds, words.codes[positions * in_bounds], NO_TERM)
    return np.unique(np.column_stack([item_indices, term_ids]), axis=0)
