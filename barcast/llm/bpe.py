"""Byte-level byte-pair encoding (BPE) and decoding with a vocabulary of ranked tokens.

A token sequence equals the result of merging by rank if and only if every adjacent pair is
*compatible*: merging just their bytes reproduces those two tokens. The merges therefore need not be
replayed. One pass of an Aho-Corasick automaton finds the longest token at each position. The
encoder tries it first and backtracks to shorter tokens when a pair is incompatible. Dead-end
positions are never revisited, which keeps the running time linear in the length of a piece.

The automaton operates on strings, so bytes are represented as Latin-1 characters. Texts are
pre-split at boundaries where the default pattern is guaranteed to split, so Python processes each
distinct word of a slice once and vectorized code assembles the token ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Hashable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barcast.llm.batches import (
    from_bytes,
    map_text,
    sizes_to_offsets,
    iter_slices_by_size,
    to_bytes,
)

# The standard pre-tokenization pattern for byte-level BPE: no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. They are treated as neither, so that
# tokenization is stable across versions of the ``regex`` package and matches ``tiktoken``.
NEWER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

MAX_RANK = 1 << 20

_MEMO_ENTRIES = 340_000
_MAX_CACHED_PIECE_CHARS = 64
_IDS_PER_BATCH = 1 << 20
_NONE = -1

# Latin and Cyrillic words, which the default pattern matches as a single piece.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žА-я]+$"
# Lookup tables: whether a byte is an ASCII letter and whether it starts a non-whitespace character.
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a local file with a Base64 token and its rank on each line."""
    fields = Path(path).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` and add the token ranks as ``token_ids``, without special tokens.

    Each match of ``pattern`` is encoded independently: as one token if it is in the vocabulary,
    otherwise by merging the lowest-ranked pair first, leftmost on ties. Texts and pieces are never
    truncated, and null or empty texts produce no ids. Each row, including duplicates, is encoded
    from its text alone. Empty input gives empty output, and an existing ``token_ids`` column is
    overwritten.
    """
    tables = _broadcast_tables(docs, ranks)
    ids = map_text(
        lambda texts: Codec(tables.value).encode(texts, pattern), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes as ``decoded``; null for a null array or null or unknown id."""
    tables = _broadcast_tables(df, ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in iter_slices_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                yield Codec(tables.value).decode(ids[row_slice])

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")("token_ids"))


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single UDF to avoid sending the ids through the JVM in between."""
    tables = _broadcast_tables(docs, ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = Codec(tables.value)
        ids = codec.encode(texts, pattern)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_text(encode_and_decode, "token_ids array<int>, decoded binary")
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def build_tables(ranks: Mapping[bytes, int]) -> dict:
    """Build the ``Codec`` lookup tables as plain objects any Python worker can load and cache."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= r < MAX_RANK for r in ranks.values()
    ):
        raise ValueError(f"ranks must be distinct and from 0 to {MAX_RANK - 1}")

    ids = {token.decode("latin-1"): rank for token, rank in ranks.items() if token}
    # Allocate one extra slot so that indexing with _NONE returns an empty token.
    tokens = [""] * (max(ids.values()) + 2)
    prefix_ids = [_NONE] * len(tokens)
    automaton = ahocorasick.Automaton()
    for token, rank in ids.items():
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        tokens[rank], prefix_ids[rank] = token, next(
            (ids[p] for p in prefixes if p in ids), _NONE
        )
        automaton.add_word(token, (rank, len(token) - 1))
    automaton.make_automaton()
    return {
        "ids": ids,
        "tokens": tokens,
        "token_bytes": pa.array([token.encode("latin-1") for token in tokens]),
        "shorter": prefix_ids,
        "automaton": automaton,
        "known_pairs": {},
        "known_pieces": {},
    }


class Codec:
    """Per-task BPE encoder and decoder. Caches are stored in the tables to persist across tasks."""

    def __init__(self, tables: dict):
        self.ids = tables["ids"]
        self.tokens = tables["tokens"]
        self.token_bytes = tables["token_bytes"]
        self.shorter = tables["shorter"]
        self.automaton = tables["automaton"]
        self.known_pairs = tables["known_pairs"]
        self.known_pieces = tables["known_pieces"]

    def encode(self, texts: pa.Array, pattern: str) -> pa.Array:
        data, offsets = to_bytes(texts)
        is_default_pattern = pattern == SPLIT_PATTERN
        split_offsets = (
            _find_safe_split_offsets(data, offsets) if is_default_pattern else offsets
        )
        dict_encoded = from_bytes(data, split_offsets, pa.string()).dictionary_encode()
        chunks = dict_encoded.dictionary
        is_piece = (
            np.array(pc.match_substring_regex(chunks, _SINGLE_PIECE_PATTERN))
            & is_default_pattern
        )

        get_cached = self.known_pieces.get
        pack = self._pack
        packed = np.empty(len(chunks), object)
        words = np.array(chunks.filter(is_piece))
        packed[is_piece] = [get_cached(word) or pack(word) for word in words]
        packed[~is_piece] = [
            b"".join([get_cached(piece) or pack(piece) for piece in pieces])
            for pieces in _split(chunks.filter(~is_piece), pattern)
        ]
        ids, byte_offsets = to_bytes(
            pa.array(packed, pa.binary()).take(dict_encoded.indices)
        )
        row_offsets = byte_offsets[np.searchsorted(split_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(
            row_offsets.astype(np.int32), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        sentinel_id = len(self.tokens) - 1
        data, byte_offsets = to_bytes(
            self.token_bytes.take(
                np.where(ids < 0, sentinel_id, ids.clip(max=sentinel_id))
            )
        )
        row_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            np.searchsorted(
                row_offsets, np.flatnonzero(np.diff(byte_offsets) == 0), "right"
            )
            - 1
        ] = True
        decoded = from_bytes(data, byte_offsets[row_offsets], pa.binary())
        return decoded.take(pa.array(np.arange(len(id_lists)), mask=is_invalid))

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids for a piece whose bytes are given as a Latin-1 string."""
        if piece in self.ids:
            return [self.ids[piece]]
        longest_match = [_NONE] * (len(piece) + 1)
        for last_index, (token, distance_to_start) in self.automaton.iter(piece):
            longest_match[last_index - distance_to_start] = token

        tokens = self.tokens
        prefix_ids = self.shorter
        get_cached = self.known_pairs.get
        stack, dead_ends = [], set()
        position = 0
        size = len(piece)
        previous = _NONE
        token = longest_match[0]
        while position < size:
            end = position + len(tokens[token])
            is_valid = end not in dead_ends and get_cached(previous * MAX_RANK + token)
            if is_valid or (is_valid is None and self._check_pair(previous, token)):
                stack.append(previous)
                position = end
                previous = token
                token = longest_match[end]
            elif prefix_ids[token] != _NONE:
                token = prefix_ids[token]
            else:
                dead_ends.add(position)
                position = position - len(tokens[previous])
                token = previous
                previous = stack.pop()
        stack.append(previous)
        return stack[1:]

    def _pack(self, piece: str) -> bytes:
        packed = array(
            "i", self.encode_piece(piece.encode().decode("latin-1"))
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            _cache_put(self.known_pieces, piece, packed)
        return packed

    def _check_pair(self, left: int, right: int) -> bool:
        pair = [self.tokens[token] for token in (left, right) if token != _NONE]
        compatible = _merge_by_rank("".join(pair), self.ids.get) == pair
        _cache_put(self.known_pairs, left * MAX_RANK + right, compatible)
        return compatible


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus split points that preserve every ``SPLIT_PATTERN`` match."""
    padded = np.pad(data, 2)
    is_letter = _IS_LETTER.take(padded)
    is_visible = _IS_VISIBLE.take(padded)
    prev2, prev1, current, next1 = (slice(i, i + len(data) + 1) for i in range(4))
    ends_word = is_letter[prev1] & ~is_letter[current] & (padded[current] < 128)
    starts_word = (padded[current] == ord(" ")) & is_visible[next1]
    starts_line = is_visible[prev2] & (padded[prev1] == ord("\n")) & is_visible[current]
    # A trailing space must not be attached to the first word of the next text.
    starts_word[offsets - 1] = False
    is_boundary = ends_word | starts_word | starts_line
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Pre-tokenize each text. Only texts with ``NEWER_CHARACTERS`` need the slower pattern."""
    char_ranges = [
        [chr(int(bound, 16)) for bound in span.split("-")] for span in NEWER_CHARACTERS
    ]
    newer_class = f"[{''.join('-'.join(span) for span in char_ranges)}]"
    pinned_pattern = regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{newer_class}]", pattern)
    patterns = regex.compile(pattern), regex.compile(pinned_pattern, regex.VERSION1)
    for text, has_newer in zip(
        texts.to_pylist(), pc.match_substring_regex(texts, newer_class).to_pylist()
    ):
        yield patterns[has_newer].findall(text, concurrent=False)


def _merge_by_rank(text: str, get_rank: Callable[[str, int], int]) -> list[str]:
    """Apply naive BPE merges in rank order. The input is never longer than two tokens."""
    parts = list(text)
    while ranks := [get_rank(a + b, MAX_RANK) for a, b in zip(parts, parts[1:])]:
        if (min_rank := min(ranks)) == MAX_RANK:
            break
        index = ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _cache_put(cache: dict, key: Hashable, value: object) -> None:
    """Cache a value. When full, evict the newest quarter, since frequent keys appear early."""
    if len(cache) >= _MEMO_ENTRIES:
        for _ in range(len(cache) // 4):
            cache.popitem()
    cache[key] = value


def _broadcast_tables(df: DataFrame, ranks: Mapping[bytes, int]) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(build_tables(ranks))
