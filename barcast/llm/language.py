"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its common words. A text is compressed with
every dictionary and assigned the language with the smallest output, unless the margin over the
runner-up is too small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, row_number

from barcast.llm.batches import sanitize_text, iter_text_slices
from barcast.llm.examples import sample_examples, compute_term_statistics
from barcast.llm.words import SparseTermMatrix, split_lowercase_words, normalize_ascii

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2000
DICTIONARY_WORDS = 8000
MIN_MARGIN = 0.02

# Compress long texts in chunks, or matches within the text would outweigh dictionary matches.
_PIECE_BYTES = 2048
# Split long tokens, since scripts without spaces can yield a whole paragraph as one word.
_MAX_WORD_CHARS = 16
# Rank each language's words in this many hash buckets, so that no task has to sort them all.
_SHARES = 64
# Zstandard stores short input uncompressed unless it shrinks; this padding ensures that it does.
_PADDING = b" " * 32
# The built-in fast levels use a minimum match length longer than most words.
_COMPRESSION_PARAMS = {
    "min_match": 4,
    "search_log": 2,
    "window_log": 18,
    "hash_log": 17,
    "chain_log": 16,
}
# Softmax temperature: saving this many bytes makes a language e times as likely.
_TEMPERATURE = 2.0

_LETTER = regex.compile(r"\p{L}")
_RESULT_FIELDS = {
    "language": "string",
    "best_language": "string",
    "score": "double",
    "margin": "double",
}


def fit_dictionaries(
    labelled_docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    n_words: int = DICTIONARY_WORDS,
) -> dict[str, bytes]:
    """Build a dictionary of about ``n_words`` common words for each non-null ``lang``.

    Words are ranked by document frequency in a sample of about ``examples_per_language`` full
    texts. The most frequent words come last, where back-references to them are cheapest.
    """
    labels = labelled_docs.select("doc_id", col("lang").alias("label"))
    examples = sample_examples(
        labelled_docs, labels, examples_per_language, per_label=True
    )
    term_stats = compute_term_statistics(examples, _count_words)
    bucket_window = Window.partitionBy("label", pmod(F.hash("term"), lit(_SHARES)))
    rank = row_number().over(bucket_window.orderBy(desc("n_docs"), "term"))
    ranked = term_stats.withColumn("place", rank)
    top_terms = ranked.filter(col("place") <= math.ceil(n_words / _SHARES)).toArrow()
    sorted_terms = top_terms.sort_by([("n_docs", "ascending"), ("term", "ascending")])
    term_lists = sorted_terms.group_by("label", use_threads=False).aggregate(
        [("term", "list")]
    )
    return {
        row["label"]: " ".join(row["term_list"]).encode()
        for row in term_lists.to_pylist()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``best_language``, its ``score`` and ``margin``, and the accepted ``language``.

    ``margin`` is the fraction of bytes the best dictionary saves over the runner-up. Below
    ``min_margin``, the prediction is rejected and ``language`` is ``und``. ``score`` is the best
    language's softmax probability, based on the compressed sizes. Ties are broken by language name.

    If a text is null or has no letters, or there are no dictionaries, both language columns are
    ``und`` and the score and margin are 0. Texts are never truncated. Each row, including
    duplicates, is scored independently using only its text. Empty input gives empty output, and
    existing columns with these names are overwritten.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], dtype=object)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages[:-1]]
    )

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in dictionaries_bc.value]
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                best_idx, score, margin = _score_dictionaries(
                    texts[row_slice], compressors
                )
                accepted_idx = np.where(margin >= min_margin, best_idx, -1)
                columns = [languages[accepted_idx], languages[best_idx], score, margin]
                yield pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))

    result = arrow_udf(identify, ", ".join(map(" ".join, _RESULT_FIELDS.items())))(
        sanitize_text()
    )
    return docs.withColumns({name: result[name] for name in _RESULT_FIELDS})


def _count_words(texts: pa.Array) -> SparseTermMatrix:
    segmented = pc.replace_substring_regex(texts, rf"\S{{{_MAX_WORD_CHARS}}}", r"\0 ")
    return split_lowercase_words(segmented).counted()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, **_COMPRESSION_PARAMS
    )
    padded = _PADDING + content + b" "
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _score_dictionaries(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple:
    """Return the best dictionary's index (-1 if none), score and margin for each text."""
    best_idx, (score, margin) = np.full(len(texts), -1), np.zeros((2, len(texts)))
    for row, text in enumerate(normalize_ascii(pc.utf8_lower(texts)).to_pylist()):
        if compressors and _LETTER.search(text):
            normalized = b" %b " % b" ".join(text.encode().split())
            starts = range(0, len(normalized), _PIECE_BYTES)
            chunks = [
                normalized[start : start + _PIECE_BYTES] + _PADDING for start in starts
            ]
            sizes = np.array(
                [
                    sum(map(len, map(compressor.compress, chunks)))
                    for compressor in compressors
                ]
            )
            smallest, runner_up = np.sort(np.r_[sizes, np.inf])[:2]
            best_idx[row], margin[row] = sizes.argmin(), 1 - smallest / runner_up
            score[row] = 1 / np.exp((smallest - sizes) / _TEMPERATURE).sum()
    return best_idx, score, margin
