"""PII detection and redaction using only column expressions.

Regular expressions find candidate spans, validators such as Luhn or mod-97 check them, and context
words raise or lower their scores. Each row is processed independently, so there is no shuffle.

The patterns use possessive quantifiers and start only where a leftmost match is possible. They
match the same text as their backtracking equivalents, but in linear time and without recursion on
long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from barcast.llm.spans import (
    fixed_width_substring,
    let,
    max_preceding_end,
    replace_spans,
    exclusive_scan,
    to_fixed_width,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT = ("invoice", "isbn", "order", "serial", "sku", "tracking", "version")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).isin(*range(9, 16))


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def is_valid(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 alphanumeric characters and a valid mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    return let(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0),
        lambda chars: size(chars).between(15, 34)
        & (aggregate(chars, lit(0), update_remainder) == 1),
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``trigger`` is a cheap prefilter regex; texts that do not match it are skipped. Matches from a
    ``fallback`` recognizer are dropped if another span covers them.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    fallback: bool = False


_CARD_CONTEXT = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# These base scores are high enough that the context penalty cannot push them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.9,
        context=("contact", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]",
        score=0.75,
        context=("address", "client", "host", "ip", "server"),
        confirm=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        trigger="[0-9]",
        score=0.8,
        context=_CARD_CONTEXT,
        confirm=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.75,
        context=_PHONE_CONTEXT,
        confirm=_is_phone_number,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        trigger="[A-Z][A-Z][0-9]",
        score=0.8,
        context=("account", "bank", "iban", "transfer"),
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="-[0-9]{2}-",
        score=0.4,
        context=("social security", "ssn", "taxpayer"),
        confirm=_is_social_security_number,
        fallback=True,
    ),
    Recognizer(
        "national_number",
        r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        trigger="[0-9][.-][0-9]{4}",
        score=0.4,
        context=_PHONE_CONTEXT,
        fallback=True,
    ),
    # Match phone or card numbers adjacent to other digits, such as an extension or an expiry date.
    Recognizer(
        "dialled_number",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![\w-])",
        trigger=r"\+[0-9]",
        score=0.55,
        context=_PHONE_CONTEXT,
        fallback=True,
    ),
    Recognizer(
        "pan",
        r"(?<![\w-])[0-9]{4}(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![\w-])",
        trigger="[0-9]{4}",
        score=0.55,
        context=_CARD_CONTEXT,
        confirm=_is_card_number,
        fallback=True,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: structs of ``kind``, ``start``, ``end`` and ``score``, sorted by start.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Matches of the same kind
    are leftmost and non-overlapping; a match that fails validation is dropped entirely. Spans with
    the same start are sorted longest first, then in the order of ``recognizers``.

    Texts are never truncated, and null or empty texts have no spans. Each row, including
    duplicates, is processed independently using only its text. Empty input gives empty output, and
    an existing ``pii_spans`` column is overwritten.
    """
    return docs.withColumn(
        "pii_spans", _find_pii_spans(col("text"), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a mask for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask, and ``length_column`` is updated for redacted texts.
    Null texts, texts without spans and all other columns are unchanged.
    """

    def build_mask(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, replace_spans(col("text"), spans, build_mask))

    redacted_text = let(
        _find_pii_spans(col("text"), recognizers, min_score), redact
    ).alias("changed")
    new_values = {"text": col("changed"), length_column: length("changed")}
    columns = {name: col("row")[name] for name in docs.columns}
    for name in new_values.keys() & columns.keys():
        columns[name] = coalesce(new_values[name], columns[name])
    with_redactions = docs.select(redacted_text, struct("*").alias("row"))
    return with_redactions.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    text = coalesce(text, lit(""))
    matches = concat(
        *(
            _apply_recognizer(text, recognizer, i)
            for i, recognizer in enumerate(recognizers)
        )
    )
    accepted = sort_array(F.filter(matches, lambda span: span["score"] >= min_score))

    def drop_covered_fallbacks(spans: Column) -> Column:
        return let(
            max_preceding_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: ~s["fallback"] | (s["end"] > max_ends[i])
            ),
        )

    return transform(
        let(accepted, drop_covered_fallbacks),
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return a recognizer's matches as sortable structs, with null for those that fail validation.

    Spark has no function that lists match offsets, so they are computed from the cumulative lengths
    of the matches and the gaps between them.
    """

    def build_span(value: Column, start: Column, source: Column) -> Column:
        end = start + length(value)
        left_context = fixed_width_substring(source, start - CONTEXT_CHARS, start)
        context = concat_ws(
            " ", left_context, fixed_width_substring(source, end, end + CONTEXT_CHARS)
        )
        span = struct(
            start.alias("start"),
            (-end).alias("longest_first"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            lit(recognizer.fallback).alias("fallback"),
            let(context, lambda ctx: _score_match(recognizer, ctx)).alias("score"),
        )
        return when(recognizer.confirm(value), span)

    def locate_matches(parts: Column) -> Column:
        values = parts["values"]
        gaps = parts["gaps"]
        source = parts["source"]
        offset_deltas = transform(values, lambda value, i: gaps[i] + length(value))
        return let(
            exclusive_scan(offset_deltas, lambda acc, x: acc + x),
            lambda prev_ends: transform(
                values, lambda v, i: build_span(v, prev_ends[i] + gaps[i], source)
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("values"),
        transform(split(text, recognizer.pattern), lambda gap: length(gap)).alias(
            "gaps"
        ),
        to_fixed_width(text).alias("source"),
    )
    return when(text.rlike(recognizer.trigger), let(parts, locate_matches)).otherwise(
        array()
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b({'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    bonus = CONTEXT_BONUS * contains_any(recognizer.context)
    penalty = CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT)
    return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)
