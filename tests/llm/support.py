"""Helpers for building small synthetic corpora from random syllables."""

import random
from itertools import accumulate

from barcast.sources.local import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi tu ren sa po vi da nel".split(),
    "bb": "sch ung ei ber tz ö ach keit ge pf".split(),
    "cc": "ми ра то ле ны вск до за при ть".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "!?", "\x00", "a", "﻿é😀 İß x", "word " * 30_000]


class TextGenerator:
    """Generate text in one synthetic language with a Zipf-like word distribution."""

    def __init__(self, seed, lang="aa"):
        vocab_rng = random.Random(lang)
        syllable_counts = [
            1 + min(rank // 10, vocab_rng.randrange(1, 5)) for rank in range(3000)
        ]
        self.words = [
            "".join(vocab_rng.choices(SYLLABLES[lang], k=n)) for n in syllable_counts
        ]
        self.weights = list(
            accumulate(1 / (rank + 20) for rank in range(len(syllable_counts)))
        )
        self.rng = random.Random(seed)

    def draw(self, n_words):
        return self.rng.choices(self.words, cum_weights=self.weights, k=n_words)

    def __call__(self, n_words):
        return " ".join(self.draw(n_words))


def documents(spark, texts, ids=None, langs=None):
    rows = [
        {
            "doc_id": i if ids is None else ids[i],
            "text": text,
            "lang": langs and langs[i],
            "source": None,
            "n_chars": None if text is None else len(text),
        }
        for i, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def column(df, name):
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id").column(1).to_pylist()


def find_components_brute_force(values, are_adjacent):
    """Return the smallest index in each value's connected component."""
    roots = list(range(len(values)))
    for i, value in enumerate(values):
        roots_to_merge = {
            roots[j] for j in range(i) if are_adjacent(value, values[j])
        } | {i}
        min_root = min(roots_to_merge)
        roots = [min_root if root in roots_to_merge else root for root in roots]
    return roots
