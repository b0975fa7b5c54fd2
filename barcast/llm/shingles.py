"""Hashing of word shingles (overlapping word n-grams)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of every space-joined word shingle, including duplicates.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text without words produces none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
