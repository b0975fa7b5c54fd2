"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftrightunsigned, xxhash64

from barcast.llm.components import connected_components
from barcast.llm.gray_index import gray_rank, find_spanning_edges
from barcast.llm.simhash import drop_near_duplicates, group_near_duplicates
from barcast.settings import BLOCK_ROWS
from barcast.sources.local import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    column,
    find_components_brute_force,
    documents,
)
from tests.support import assert_same_rows, collect_rows

ALL_BITS = 2**64 - 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_hamming_predicate(max_distance):
    return lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= max_distance


def test_gray_rank_inverts_gray_code(spark):
    rank = xxhash64("id")
    code = rank.bitwiseXOR(shiftrightunsigned(rank, 1))
    assert spark.range(1000).filter(gray_rank(code) != rank).isEmpty()


@pytest.mark.parametrize(
    ("distance", "segment_codes"), [(2, 3), (3, 50), (0, 50), (2, 10_000)]
)
def test_spanning_edge_components_match_brute_force(
    spark, configure, distance, segment_codes
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", segment_codes > 50)
    rng = random.Random(distance)
    codes = [0, ALL_BITS, 1 << 63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(450):
        bits = rng.sample(rng.choice([range(64), range(56, 64)]), rng.randrange(5))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in bits))
    codes = [code - (code >> 63 << 64) for code in codes]

    codes_df = create_local_dataframe(
        spark, [{"code": code} for code in codes], "code long"
    )
    edges = set(collect_rows(find_spanning_edges(codes_df, distance, segment_codes)))
    actual = find_components_brute_force(
        codes, lambda a, b: a == b or {(a, b), (b, a)} & edges
    )
    assert actual == find_components_brute_force(
        codes, make_hamming_predicate(distance)
    )


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, configure, links_per_task):
    configure(BLOCK_ROWS, links_per_task)
    edges = [(n, n + 1) for n in range(99)] + [(100, n) for n in range(101, 200)] * 2
    edges += [(n + 1, n) for n in range(200, 220, 2)]
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    components = connected_components(edges_df).groupBy("leader")
    actual = components.agg(F.min("key"), F.max("key"), count("*")).drop("leader")
    pairs = [(n, n + 1, 2) for n in range(200, 220, 2)]
    assert_same_rows(actual, [(0, 99, 100), (100, 199, 100), *pairs])


def test_near_duplicate_groups_match_brute_force(spark):
    generate_text = TextGenerator(1)
    texts = [generate_text(600) for _ in range(12)]
    texts += [
        f"{text.upper()}\x0b{generate_text(n % 3)}" for n, text in enumerate(texts * 3)
    ]
    texts += [*EDGE_CASE_TEXTS, "É b", "é B", "a b c d", "x y " * 40_000]
    grouped = group_near_duplicates(documents(spark, texts))
    fingerprints = [plain_fingerprint(text) for text in texts]
    assert [code & ALL_BITS for code in column(grouped, "fingerprint")] == fingerprints
    assert column(grouped, "component_id") == find_components_brute_force(
        fingerprints, make_hamming_predicate(2)
    )
    assert len(set(column(grouped, "component_id"))) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    rows = [(n, "the same old text") for n in range(300, 100, -1)] + [
        (None, "The same old text")
    ]
    rows += [(1, "twice over")] * 2 + [(1, "one id, another text"), (None, "no id")] * 2
    rows += [(5, None), (4, ""), (200, "shares its id with a copy")]
    ids, texts = zip(*rows)
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts, ids)).select("doc_id", "text"),
        [rows[199], rows[201], rows[203], rows[204], *rows[-2:]],
    )
