"""Test inverted-index phrase matching against a brute-force scan."""

import random
import re

import pytest

from barcast.llm.decontamination import drop_contaminated, find_matches
from barcast.llm.postings import build_index, read_index
from barcast.sources.local import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, collect_rows


def items_table(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return create_local_dataframe(spark, rows, "item_id long, text string")


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def decontaminate_brute_force(texts, items, ngram_size, slop=0):
    ngrams_by_first_word = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngrams_by_first_word.setdefault(words[start], []).append(
                (item_id, words[start:][:ngram_size])
            )
    result = []
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_ids = set(), set()
        for start, first_word in enumerate(words):
            for item_id, ngram in ngrams_by_first_word.get(first_word, ()):
                lookahead = enumerate(words[start : start + len(ngram) + slop], start)
                positions = [
                    next((i for i, w in lookahead if w == term), None) for term in ngram
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


@pytest.mark.parametrize(("size", "slop"), [(10, 0), (4, 0), (5, 2)])
def test_matches_brute_force_across_segments_and_blocks(spark, size, slop):
    rng = random.Random(size)

    def make_text(n_words):
        words = rng.choices(["a", "B", "b", "7", "é", "É", "x y"], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00"]) for word in words
        )

    texts = [make_text(rng.randrange(60)) for _ in range(150)] + EDGE_CASE_TEXTS
    items = [(n, make_text(rng.randrange(3, 16))) for n in range(15)] + [
        (20, texts[3]),
        (9, texts[4]),
    ]
    items += [
        (None, texts[5]),
        (21, None),
        (22, "?!"),
        (23, "word"),
        (24, "unseen"),
        items[0],
    ]
    index = build_index(documents(spark, texts), segment_bytes=5000)
    matches = find_matches(
        index, items_table(spark, items), size, slop, block_bytes=500
    )
    assert_same_rows(matches, decontaminate_brute_force(texts, items, size, slop))


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "red green",
        "blue",
        "Red, green; blue!",
        "red and green or blue",
        "blue green red",
    ]
    build_index(documents(spark, texts).coalesce(1), str(tmp_path / "index"))
    index = read_index(spark, str(tmp_path / "index"))
    items = [(1, "red green blue")]
    for slop, expected in {0: [], 1: [], 2: [0, 1, 2, 3, 4]}.items():
        matches = find_matches(index, items_table(spark, items), slop=slop).orderBy(
            "doc_id"
        )
        assert [row.hit_positions for row in matches.collect()] == [
            [],
            [],
            [0, 1, 2],
            expected,
            [],
        ]


@pytest.mark.parametrize("items", [[], [(1, "...")], [(1, "a")]])
def test_empty_benchmark_or_null_text_has_no_matches(spark, items):
    matches = find_matches(
        build_index(documents(spark, [None])), items_table(spark, items)
    )
    assert collect_rows(matches) == [(0, 0, [], [])]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark, as_if_large):
    docs = documents(
        spark, ["a leak", "clean", "leak", "clean", "clean"], [1, 1, None, None, None]
    )
    clean_docs = drop_contaminated(docs, items_table(spark, [(1, "leak")]))
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [(1, "clean"), *[(None, "clean")] * 2]
    )
