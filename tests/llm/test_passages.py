"""Test content-defined chunking and that deduplication removes only repeated passages."""

import numpy as np
import pytest

from barcast.llm import passages
from barcast.llm.passages import chunk_texts, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, column, documents
from tests.support import assert_same_rows


def split_into_chunks(text):
    chunks = chunk_texts([(text or "").encode()])
    return [text[start:end] for start, end in zip(chunks["start"], chunks["end"])]


def is_too_short(passage):
    n_words = max(len(passage.split()), len(passage.encode()) // 10)
    return (
        len(passage) < passages.MIN_PASSAGE_CHARS
        or n_words < passages.MIN_PASSAGE_WORDS
    )


def deduplicate_passages_brute_force(texts):
    seen, result = set(), []
    for text in texts:
        cleaned, duplicate_run = "", ""
        for chunk in [*split_into_chunks(text), ""]:
            if chunk and chunk.strip("\n") in seen:
                duplicate_run += chunk
            else:
                cleaned = cleaned + duplicate_run * is_too_short(duplicate_run) + chunk
                duplicate_run = ""
        seen.update(chunk.strip("\n") for chunk in split_into_chunks(text))
        result.append(text and cleaned)
    return result


def test_vectorized_gear_hash_matches_sequential_rolling_hash():
    data = f"{TextGenerator(0)(50)}\n\nab\n{TextGenerator(1)(9)}".encode()
    state = 0
    expected = []
    for byte in data:
        state = (0 if byte == ord("\n") else state << 1) + int(
            passages.GEAR[byte]
        ) & 0xFFFF
        expected.append(state)
    assert passages.gear_hash(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        TextGenerator(n, "cc")(n) for n in range(60)
    ]
    texts += [
        "\n" * 90,
        TextGenerator(5)(80).replace(" ", "\n"),
        f"\n{TextGenerator(6)(30)}\n",
    ]
    texts += [TextGenerator(1, "cc")(300).replace(" ", "")]
    batched = chunk_texts([text.encode() for text in texts])
    for row, text in enumerate(texts):
        assert "".join(split_into_chunks(text)) == text
        unbatched = chunk_texts([text.encode()])
        for name in ("start", "end", "digest"):
            assert (
                batched[name][batched["row"] == row].tolist()
                == unbatched[name].tolist()
            )
    assert len(split_into_chunks(texts[-1])) > 30


def test_insertion_changes_only_nearby_chunks():
    text = TextGenerator(1)(2000)
    changed = f"new start {text[:5000]}xyz{text[5000:]}"
    assert (
        len(set(split_into_chunks(text)) - set(split_into_chunks(changed)))
        <= 6
        < len(split_into_chunks(text)) / 20
    )


def test_periodic_text_is_chunked_consistently_at_any_offset():
    first = f"{TextGenerator(1)(9)} {'again ' * 60}"
    second = f"{TextGenerator(2)(14)} {'again ' * 90}end"
    assert len(deduplicate_passages_brute_force([first, second])[1]) < len(second) - 400
    assert all(20 < len(chunk) < 50 for chunk in split_into_chunks("a" * 5000)[1:-1])


def test_removes_duplicate_passages_and_preserves_originals(spark):
    text_gen = TextGenerator(2, "bb")
    shared_passages = [text_gen(51) for _ in range(100)]
    notice = f"\n{text_gen(40)[:90]}\n"
    originals = [
        f"{text_gen(40)} {passage} {text_gen(30)}{notice}{text_gen(9)}"
        for passage in shared_passages
    ]
    partial_duplicates = [
        f"{text_gen(n)} {passage} {text_gen(20)}"
        for n, passage in enumerate(shared_passages)
    ]
    texts = [
        *originals,
        *partial_duplicates,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[originals[0]] * 100,
    ]
    result = remove_repeated_passages(documents(spark, texts).repartition(5))

    actual = column(result, "text")
    assert actual == deduplicate_passages_brute_force(texts)
    assert actual[:100] == originals and actual[-100:] == [""] * 100
    assert not any(
        passage in text for passage, text in zip(shared_passages, actual[100:])
    )
    removed_char_counts = [
        len(old or "") - len(new or "") for old, new in zip(texts, actual)
    ]
    assert column(result, "n_removed") == removed_char_counts


def test_fully_removes_line_aligned_duplicate_passage(spark):
    text_gen = TextGenerator(7, "bb")
    texts = []
    expected = []
    for _ in range(30):
        passage = f"{text_gen(31)}\n{text_gen(20)}"
        lines = [text_gen(15) for _ in range(6)]
        original = "\n\n".join([lines[0], passage, lines[1]])
        texts += [original, f"{lines[2]}\n{passage}\n{lines[3]}"]
        texts += [f"{passage}\n{lines[4]}", f"{lines[5]}\n{passage}", passage]
        expected += [original, f"{lines[2]}\n{lines[3]}", lines[4], f"{lines[5]}\n", ""]
    assert column(remove_repeated_passages(documents(spark, texts)), "text") == expected


def test_preserves_short_footer_but_removes_passage_without_spaces(spark):
    text_gen = TextGenerator(8)
    unspaced = TextGenerator(9, "cc")(60).replace(" ", "")
    footer = " ".join(f"clause{number}" for number in range(18))
    texts = [
        f"{text_gen(20)}\n{suffix}" for suffix in (footer, footer, unspaced, unspaced)
    ]
    expected = [*texts[:3], texts[3].removesuffix(unspaced)]
    assert column(remove_repeated_passages(documents(spark, texts)), "text") == expected


def test_short_lines_are_duplicates_only_in_same_order():
    lines = [f"entry {number}" for number in range(60)]
    original = "\n".join(lines)
    reordered = "\n".join(reversed(lines))
    assert deduplicate_passages_brute_force([original, reordered, original]) == [
        original,
        reordered,
        "",
    ]


@pytest.mark.parametrize(
    "entry",
    [
        "entry {}\n",
        "entry {}\n\n",
        "{} is on the menu\n",
        "dish {}\n*\n",
        "{}:on_the_menu_today",
    ],
)
def test_removes_duplicate_list_regardless_of_preceding_short_lines(entry):
    text_gen = TextGenerator(10)
    entries = [entry.format(number) for number in range(60)]
    prefixes = [
        line * n for line in ("\n", "note\n", entry.format(99)) for n in range(3)
    ]
    original, *duplicates = (
        f"{text_gen(15)}\n{prefix}{''.join(entries)}" for prefix in ["", *prefixes]
    )
    for duplicate in duplicates:
        retained, cleaned = deduplicate_passages_brute_force([original, duplicate])
        assert retained == original and cleaned.startswith(duplicate.partition("\n")[0])
        assert len(cleaned) <= len(duplicate) - len("".join(entries[8:]))


def test_fully_removes_duplicate_list_between_paragraphs(spark):
    text_gen = TextGenerator(11)
    list_text = "".join(f"entry {number}\n" for number in range(60))
    contexts = [(f"{text_gen(15)}\n", text_gen(15)) for _ in range(3)]
    texts = [
        before + "\n" * n + list_text + after
        for n, (before, after) in enumerate(contexts)
    ]
    result = remove_repeated_passages(documents(spark, [*texts, list_text]))
    assert column(result, "text") == [texts[0], *map("".join, contexts[1:]), ""]


def test_handles_duplicate_and_null_doc_ids(spark, as_if_large):
    text = TextGenerator(3)(100)
    other_text = TextGenerator(4)(100)
    docs = documents(spark, [text, text, text, text, other_text], [None, 1, 1, 2, 2])
    assert_same_rows(
        remove_repeated_passages(docs).select("doc_id", "text"),
        [(None, text), (1, text), (1, text), (2, ""), (2, other_text)],
    )
