"""Test PII detection against reference regexes, and redaction. All PII here is synthetic."""

import random
import re

from barcast.llm.pii import BASE_RECOGNIZERS, find_pii, redact_pii
from tests.llm.support import EDGE_CASE_TEXTS, column, documents
from tests.support import get_query_plan, count_shuffles

CARD_NUMBER = "4111111111111111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_pii_spans(spark, texts, **options):
    return column(find_pii(documents(spark, texts), **options), "pii_spans")


def test_base_recognizers_match_reference_regexes_in_any_context(spark):
    rng = random.Random(0)
    fragments = [
        *"@@...--  +()_é😀\n",
        "a",
        "b.c",
        "x@y.zz",
        "0",
        "12",
        "255",
        "256",
        "0007",
        "order ",
    ]
    fragments += [
        "1.2.3.4",
        CARD_NUMBER,
        "4111 1111 1111 1111",
        "+1 (555) 010-2030",
        "+44",
        "﻿",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "1.2.3." + "9" * 400]
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    for text, spans in zip(texts, find_pii_spans(spark, texts), strict=True):
        base_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in base_kinds
        ]
        assert sorted(base_spans) == sorted(plain_spans(text)), text


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "part 219-09-9999": [],
        "my SSN: 219-09-9999": [("ssn", 0.75)],
        "my SSN: 666-09-9999": [],
        "SSN" + " " * 40 + "219-09-9999": [],
        "(555) 010-2030 is my phone": [("national_number", 0.75)],
        "call +1 (555) 010-2030": [("phone", 1.0)],
        f"order {CARD_NUMBER}": [("card", 0.55)],
        f"card {CARD_NUMBER[:-1]}2": [],
        f"card {CARD_NUMBER} 1230": [("pan", 0.9)],
    }
    actual = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in find_pii_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())
    assert find_pii_spans(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        "😀 a@b.cd﻿ é 10.0.0.1": "😀 [EMAIL]﻿ é [IP]",
        f"{CARD_NUMBER}@1.2.3.4!": "[EMAIL]!",
        "+1 (555) 010-2030 170.106.47.218": "[DIALLED_NUMBER] [IP]",
        "CC BY-NC 4.0": "CC BY-NC 4.0",
        "": "",
        None: None,
    }
    redacted = redact_pii(documents(spark, list(cases)), length_column="n_chars")
    assert column(redacted, "text") == list(cases.values())
    assert column(redacted, "n_chars") == [17, 8, 21, 12, 0, None]


def test_redaction_avoids_quadratic_time_on_long_inputs(spark):
    texts = ["a" * 300_000 + " @", "7" * 300_000 + ".1", "x@y" + ".z" * 100_000]
    texts += ["é a@b.cd " * 20_000]
    redacted = column(redact_pii(documents(spark, texts)), "text")
    assert redacted == [*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, small_dir):
    plan = get_query_plan(
        redact_pii(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert count_shuffles(plan) == 0 and not re.search("Python|Arrow|Pandas", plan)
