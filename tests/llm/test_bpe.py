"""Test that backtracking BPE matches rank-based merging and decodes to the original text."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import bpe
from barcast.llm.dataset import vocabulary
from barcast.sources.local import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, column, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    options = {"pat_str": pattern, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def build_all_pairs_vocab(texts):
    """Build a vocabulary that merges every adjacent byte pair, to expose incorrect splits."""
    pairs = sorted({bytes(pair) for text in texts for pair in pairwise(text.encode())})
    return BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}


def assert_same_tokens(ranks, texts, pattern=bpe.SPLIT_PATTERN):
    actual = bpe.Codec(bpe.build_tables(ranks)).encode(pa.array(texts), pattern)
    expected = map(make_reference_encoder(ranks, pattern), texts)
    assert [
        text for text, a, b in zip(texts, actual.to_pylist(), expected) if a != b
    ] == []


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


@settings(max_examples=200, deadline=None)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    texts=st.lists(st.text("abc", max_size=40), min_size=1, max_size=20),
)
def test_encoding_matches_reference_for_arbitrary_vocabularies(tokens, texts):
    assert_same_tokens(
        BYTE_RANKS | {token.encode(): n for n, token in enumerate(tokens, 256)}, texts
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("sl'1. \n\t\x1c\xa0\u3000é×я日", max_size=12), min_size=1, max_size=20
    )
)
def test_presplitting_preserves_pretoken_boundaries(texts):
    assert_same_tokens(build_all_pairs_vocab(texts), texts)


def test_custom_split_pattern_can_span_words():
    texts = ["one, two and three", "", "onetwo", "one"]
    assert_same_tokens(build_all_pairs_vocab(texts), texts, ".{1,5}")


def test_encodes_unicode_scripts_and_whitespace(ranks):
    code_points = [
        *range(0x800),
        *range(0x1E00, 0x2B00),
        *range(0x3000, 0x3100),
        0x1680,
        0x180E,
    ]
    code_points += [0xFEFF, 0x10FFFF, *range(0xE000, 0x40000, 37)]
    assert_same_tokens(
        ranks, [f"a{c}b {c}{c} 1{c}'s  {c}\n{c} " for c in map(chr, code_points)]
    )


def test_encodes_long_pretoken_in_linear_time(ranks):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_same_tokens(ranks, [letters, "a" * 20_001, " " * 5000, "日本語" * 2000])
    codec = bpe.Codec(bpe.build_tables(ranks))
    long_text = letters * 25
    ids = codec.encode(pa.array([long_text]), bpe.SPLIT_PATTERN)
    assert codec.decode(ids).to_pylist() == [long_text.encode()]


def test_cache_eviction_does_not_change_tokens(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 5)
    assert_same_tokens(ranks, [TextGenerator(0)(500)])


def test_dataframe_round_trip_matches_separate_encode_and_decode(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        TextGenerator(1, "cc")(300),
    ]
    docs = documents(spark, texts)
    for result in (
        bpe.round_trip(docs, ranks),
        bpe.decode(bpe.encode(docs, ranks), ranks),
    ):
        assert column(result, "token_ids") == [
            make_reference_encoder(ranks)(t or "") for t in texts
        ]
        assert column(result, "decoded") == [(text or "").encode() for text in texts]


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 255], [], None, [None], [104, 256], [-2], [2**31 - 1], [105]]
    rows = [{"doc_id": doc_id, "token_ids": ids} for doc_id, ids in enumerate(id_lists)]
    decoded = bpe.decode(
        create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
        BYTE_RANKS,
    )
    assert column(decoded, "decoded") == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
        None,
        b"i",
    ]


@pytest.mark.parametrize(
    "faulty", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": -1}]
)
def test_rejects_invalid_vocabulary(faulty):
    with pytest.raises(ValueError):
        bpe.build_tables(faulty)
