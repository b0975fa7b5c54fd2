"""Test that histogram-based top-k selection matches a full sort of the scores."""

import math
import random

import pytest

from barcast.llm.topk import quantize, top_k
from barcast.sources.local import create_local_dataframe
from tests.support import assert_same_rows, collect_rows


def vectors_table(spark, rows):
    records = [
        {"vec_id": vec_id, "vector": vector, "score": "x"} for vec_id, vector in rows
    ]
    return create_local_dataframe(
        spark, records, "vec_id long, vector array<long>, score string"
    )


def top_k_brute_force(queries, candidates, k):
    def filter_valid(rows):
        return [(n, tuple(v)) for n, v in rows if None not in (n, v) and None not in v]

    result = []
    for query_id, query in set(filter_valid(queries)):
        other_candidates = [
            row for row in filter_valid(candidates) if row[0] != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in other_candidates
        )
        result += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        ]
    return result


@pytest.mark.parametrize(
    ("size", "options"),
    [(2, {"bin_bits": 1}), (300, {"queries_per_block": 25}), (2**28, {})],
    ids=["many ties", "several blocks", "beyond exact doubles"],
)
def test_top_k_matches_full_sort(spark, size, options):
    rng = random.Random(size)
    rows = [(n, [rng.randint(-size, size) for _ in range(6)]) for n in range(-50, 250)]
    rows += [(n, rows[0][1]) for n in range(1000, 1150)] + rows[:20]
    edge_cases = [
        (2000, None),
        (2001, [1, None]),
        (None, [size] * 6),
        (2002, []),
        (2003, [size] * 9),
    ]
    queries = rows[::10] + edge_cases
    candidates = rng.sample(rows, len(rows)) + edge_cases
    actual = top_k(
        vectors_table(spark, queries), vectors_table(spark, candidates), 5, **options
    )
    assert_same_rows(actual, top_k_brute_force(queries, candidates, 5))


@pytest.mark.parametrize(
    "size", [3, 2000, 2**20], ids=["ties", "exact floats", "exact doubles"]
)
def test_multi_tile_task_prunes_only_low_scores(spark, size):
    rng = random.Random(size)
    rows = [(n, [rng.randint(-size, size) for _ in range(4)]) for n in range(5000)]
    rows += [(n, [size] * 4) for n in range(5000, 7500)]
    queries = rows[::250]
    candidates = rng.sample(rows, len(rows))
    actual = top_k(
        vectors_table(spark, queries), vectors_table(spark, candidates).coalesce(1), 5
    )
    assert_same_rows(actual, top_k_brute_force(queries, candidates, 5))


@pytest.mark.parametrize(
    ("n_queries", "n_candidates"), [(3, 3), (1, 1), (2, 0), (0, 2)]
)
def test_handles_fewer_than_k_candidates(spark, n_queries, n_candidates):
    rows = [(1, [-3, 1]), (2, [4, 0]), (3, [0, 0])]
    queries = rows[:n_queries]
    candidates = rows[:n_candidates]
    actual = top_k(vectors_table(spark, queries), vectors_table(spark, candidates), 5)
    assert_same_rows(actual, top_k_brute_force(queries, candidates, 5))


def test_raises_if_scores_could_overflow(spark):
    large_vectors = vectors_table(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k(large_vectors, large_vectors, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    row = {"v": [0.5, -0.001, 0.999, None, math.nan, math.inf, -math.inf]}
    quantized = create_local_dataframe(spark, [row, {}], "v array<float>").select(
        quantize("v", 256)
    )
    assert collect_rows(quantized) == [
        ([128, -1, 255, None, None, None, None],),
        (None,),
    ]
