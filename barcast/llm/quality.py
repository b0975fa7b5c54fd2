"""Text quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is a bag of terms: its words, its token shapes (``Aa``, ``a,``, ``A!``) and repetition
markers. Their TF-IDF vectors are projected onto the top singular vectors of the training examples.
The example embeddings are broadcast, and every text is compared with all of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from barcast.llm.batches import from_bytes, map_text, to_bytes
from barcast.llm.examples import sample_examples, compute_term_statistics
from barcast.llm.words import (
    TermOccurrences,
    concat_terms,
    split_lowercase_words,
    split_on_space,
    prefix_terms,
)

MAX_EXAMPLES = 8192
N_TERMS = 768
N_DIMENSIONS = 48
N_NEIGHBOURS = 7

# Similarities within this tolerance are ties, so rounding error never affects neighbour selection.
_TIE_TOLERANCE = 1e-9
_BLOCK_ROWS = 64
_PROSE_PUNCTUATION = ".,;:!?'\"()-"


def _get_char_shape(character: str) -> str:
    if not character.isascii() or character.islower():
        return "a"
    if character.isalnum():
        return "9" if character.isdigit() else "A"
    return character if character.isspace() or character in _PROSE_PUNCTUATION else "#"


_SHAPES = np.array([ord(_get_char_shape(chr(byte))) for byte in range(256)], np.uint8)


class QualityModel(NamedTuple):
    """Vocabulary, IDF weights, LSA components and labelled, L2-normalized example embeddings."""

    vocabulary: pa.Array
    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalize(
            _tf_idf(texts, self.vocabulary, self.idf) @ self.directions
        )

    def scores(self, texts: pa.Array, n_neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        blocks = np.split(
            self.embed(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
        )
        return np.concatenate([self._vote(block, n_neighbours) for block in blocks])

    def _vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth_index = max(len(self.labels) - n_neighbours, 0)
        cutoffs = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(cutoffs - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = similarities[rows, neighbours]
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbours], len(vectors)
        )
        scores = np.full(len(vectors), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_terms: int = N_TERMS,
    n_dimensions: int = N_DIMENSIONS,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with 0/1 ``labels`` (doc_id, label).

    ``max_examples``, ``n_terms`` and ``n_dimensions`` cap the model size regardless of corpus size.
    """
    examples = sample_examples(docs, labels, max_examples)
    vocabulary, idf = _build_vocabulary(examples, n_terms)

    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _tf_idf(texts, vocabulary, idf)], pa.binary()
        )

    vectorized = examples.select(
        map_text(vectorize, "binary").alias("vector"), "label"
    ).toArrow()
    matrix = to_bytes(vectorized["vector"].combine_chunks())[0].view(np.float32)
    blocks = np.array_split(matrix.reshape(vectorized.num_rows, len(idf)), 16)
    # The right singular vectors are the eigenvectors of the Gram matrix.
    eigenvalues, components = np.linalg.eigh(
        sum(block.T.astype(np.float64) @ block for block in blocks)
    )
    components = np.ascontiguousarray(
        components[:, eigenvalues > _TIE_TOLERANCE][:, ::-1][:, :n_dimensions]
    )
    embeddings = _l2_normalize(np.concatenate([block @ components for block in blocks]))
    return QualityModel(
        vocabulary, idf, components, embeddings, vectorized["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Add ``score``: the mean label of the nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. A text with no similar example gets the mean
    of all labels, and a model without examples returns 0.5. Texts are never truncated, and nulls
    are treated as empty. Each row, including duplicates, is scored independently from its text
    alone. Empty input gives empty output, and an existing ``score`` column is replaced.
    """
    if n_neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            QualityModel(*broadcast_model.value).scores(texts, n_neighbours)
        )

    return docs.withColumn("score", map_text(score_batch, "double"))


def extract_quality_terms(texts: pa.Array) -> TermOccurrences:
    words = split_lowercase_words(texts)
    return concat_terms(
        words,
        prefix_terms(_extract_token_shapes(texts), "shape"),
        _extract_repetition_terms(words),
    )


def _extract_token_shapes(texts: pa.Array) -> TermOccurrences:
    """Return the shape of each space-separated token, collapsing runs of one character class."""
    data, offsets = to_bytes(texts)
    shapes = _SHAPES[data]
    is_run_start = np.r_[True, shapes[1:] != shapes[:-1], True]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[: len(shapes)])
    return split_on_space(
        from_bytes(
            shapes[run_starts], np.searchsorted(run_starts, offsets), pa.string()
        )
    )


def _extract_repetition_terms(words: TermOccurrences) -> TermOccurrences:
    """Emit a marker for each consecutive duplicate word and each repeated trigram in a text."""
    rows = words.rows
    codes = words.codes.astype(np.int64)
    word_repeat_rows = rows[1:][(rows[1:] == rows[:-1]) & (codes[1:] == codes[:-1])]
    hashes = (codes[:-2] * 0x9E3779B97F4B + codes[1:-1]) * 0xC2B2AE3D27D5 + codes[2:]
    trigram_keys = np.sort(
        (rows[2:] << 44 | hashes & (1 << 44) - 1)[rows[2:] == rows[:-2]]
    )
    trigram_repeat_rows = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 44
    markers = np.repeat([0, 1], [len(word_repeat_rows), len(trigram_repeat_rows)])
    return prefix_terms(
        TermOccurrences(
            np.r_[word_repeat_rows, trigram_repeat_rows],
            markers,
            pa.array(["word", "triple"]),
        ),
        "again",
    )


def _build_vocabulary(examples: DataFrame, n_terms: int) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent terms in the examples and their inverse document frequencies."""
    counts = compute_term_statistics(
        examples, lambda texts: extract_quality_terms(texts).counted()
    ).groupBy("term")
    totals = counts.agg(F.sum("n_docs").alias("n_docs"), F.sum("total").alias("n_uses"))
    top_terms = totals.orderBy(desc("n_uses"), "term").limit(n_terms).toArrow()
    idf = 1 + np.log(examples.count() / top_terms["n_docs"].to_numpy())
    return top_terms["term"].combine_chunks(), idf


def _tf_idf(texts: pa.Array, vocabulary: pa.Array, idf: np.ndarray) -> np.ndarray:
    terms = extract_quality_terms(texts).among(vocabulary)
    counts = np.bincount(
        terms.rows * len(idf) + terms.codes, minlength=len(texts) * len(idf)
    )
    return _l2_normalize(counts.reshape(len(texts), len(idf)) * idf).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
