"""Cheap, noisy labeling functions for toxic text. Each voter votes "toxic" or abstains."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.words import (
    TermOccurrences,
    concat_terms,
    split_lowercase_words,
    prefix_terms,
)

# Prefix lengths for stemming: inflected and compound forms of a word tend to share a prefix.
STEM_CHARS = (4, 6)


class TextBatch:
    """A batch of texts with precomputed terms and word counts, shared by all voters."""

    def __init__(self, texts: pa.Array):
        words = split_lowercase_words(texts)
        self.texts = texts
        self.terms = with_stems(words)
        self.n_words = np.bincount(words.rows, minlength=len(texts))


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts whose term matches reach ``min_hits`` and ``min_share`` of the word count."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0005

    def votes(self, batch: TextBatch) -> np.ndarray:
        matches = batch.terms.among(pa.array(self.terms, pa.string()))
        hits = np.bincount(matches.rows, minlength=len(batch.texts))
        return hits >= np.maximum(self.min_hits, self.min_share * batch.n_words)


@dataclass(frozen=True)
class PatternVoter:
    """Flags texts that contain a match for a regular expression (RE2 syntax)."""

    name: str
    pattern: str

    def votes(self, batch: TextBatch) -> np.ndarray:
        return pc.match_substring_regex(batch.texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


Voter = LexiconVoter | PatternVoter

# Common abusive English terms. Other languages and jargon are learned from labeled examples.
SEED_VOTERS = (
    LexiconVoter(
        "names", "cretin dumbass fool idiot idiots imbecile jerk loser moron".split()
    ),
    LexiconVoter(
        "belittling",
        "brainless dumb ignorant pathetic stupid useless worthless".split(),
    ),
    LexiconVoter(
        "disgust", "disgusting filth filthy garbage scum trash vermin vile".split()
    ),
    LexiconVoter(
        "profanity", "asshole bastard bitch bullshit crap fuck fucking shit".split()
    ),
    PatternVoter(
        "attack",
        r"(?i)\byou(?:'re| are)? (?:\w+ ){0,2}(?:idiot|moron|loser|stupid|dumb|ugly|suck)\b",
    ),
    PatternVoter(
        "threat", r"(?i)\bi(?:'ll| will|'m going to) (?:beat|destroy|hurt|kill) you\b"
    ),
    PatternVoter(
        "dismissal", r"(?i)\b(?:drop dead|get lost|go to hell|screw you|shut up)\b"
    ),
    PatternVoter(
        "masking", r"(?i)\b(?:f[*#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t)"
    ),
)


def with_stems(words: TermOccurrences) -> TermOccurrences:
    """Return the word occurrences plus fixed-length prefix stems of sufficiently long words."""
    parts = [words]
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    for size in STEM_CHARS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, size).dictionary_encode()
        eligible = np.flatnonzero(word_lengths >= size)
        codes = stems.indices.to_numpy()[words.codes[eligible]]
        parts.append(
            prefix_terms(
                TermOccurrences(words.rows[eligible], codes, stems.dictionary),
                f"stem{size}",
            )
        )
    return concat_terms(*parts)


def cast_votes(texts: pa.Array, voters: Sequence[Voter]) -> np.ndarray:
    """Return a bitmask for each text, where bit ``i`` is the vote of voter ``i``."""
    batch = TextBatch(texts)
    lexicon = {
        term
        for voter in voters
        if isinstance(voter, LexiconVoter)
        for term in voter.terms
    }
    batch.terms = batch.terms.among(pa.array(sorted(lexicon), pa.string()))
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, voter in enumerate(voters):
        vote_masks |= voter.votes(batch).astype(np.int64) << bit
    return vote_masks
