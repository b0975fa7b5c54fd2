"""Tokenization of text batches into flat, dictionary-encoded arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.batches import from_bytes, to_bytes

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class SparseTermMatrix(NamedTuple):
    """A sparse COO matrix: text ``rows[i]`` has ``values[i]`` for term ``vocabulary[codes[i]]``."""

    rows: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    vocabulary: pa.Array


class TermOccurrences(NamedTuple):
    """Encoded terms: occurrence ``i`` is term ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def among(self, vocabulary: pa.Array) -> TermOccurrences:
        """Re-encode the occurrences against ``vocabulary``, dropping out-of-vocabulary terms."""
        codes = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )
        in_vocabulary = codes >= 0
        return TermOccurrences(
            self.rows[in_vocabulary], codes[in_vocabulary], vocabulary
        )

    def counted(self) -> SparseTermMatrix:
        """Return the term counts for each text."""
        packed_keys, counts = np.unique(
            self.rows << 32 | self.codes, return_counts=True
        )
        return SparseTermMatrix(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, self.vocabulary
        )


def split_on_space(texts: pa.Array) -> TermOccurrences:
    """Tokenize texts on ASCII whitespace, preserving token order."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    rows = np.repeat(
        np.arange(len(texts)), tokens.value_lengths().fill_null(0).to_numpy()
    )
    return TermOccurrences(rows, encoded.indices.to_numpy(), encoded.dictionary)


def normalize_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace ASCII punctuation and control characters with spaces."""
    data, offsets = to_bytes(texts)
    return from_bytes(data.tobytes().translate(_WORD_BYTES), offsets, pa.string())


def split_words(texts: pa.Array) -> TermOccurrences:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return split_on_space(normalize_ascii(texts))


def split_lowercase_words(texts: pa.Array) -> TermOccurrences:
    """Tokenize like ``split_words``, but with Unicode-aware lowercasing."""
    return split_words(pc.utf8_lower(texts))


def prefix_terms(terms: TermOccurrences, prefix: str) -> TermOccurrences:
    """Rename each term to ``prefix:term`` so that it cannot collide with a plain word."""
    return terms._replace(
        vocabulary=pc.binary_join_element_wise(prefix, terms.vocabulary, ":")
    )


def concat_terms(*parts: TermOccurrences) -> TermOccurrences:
    """Concatenate term occurrences. Their vocabularies must be disjoint."""
    offsets = np.cumsum([0, *(len(part.vocabulary) for part in parts)])
    return TermOccurrences(
        np.concatenate([part.rows for part in parts]),
        np.concatenate([part.codes + offset for part, offset in zip(parts, offsets)]),
        pa.concat_arrays([part.vocabulary for part in parts]),
    )
