"""Column expressions for text spans: structs with ``start`` and ``end`` offsets in code points.

All expressions operate within a row and need no shuffle. They run in subquadratic time in the
number of spans, so they scale to texts with very many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    cbrt,
    concat,
    decode,
    encode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    when,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array using ``merge``, starting from 0.

    Arrays are immutable, so appending to an accumulator would copy it every time. Instead the
    values are split into blocks, and each block starts from the totals of the preceding blocks.
    """

    def reduce_prefix(array: Column, count: Column, initial: Column) -> Column:
        return aggregate(
            F.slice(array, 1, count), initial, lambda acc, x: merge(acc, x)
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = cbrt(size(array)).cast("int") + 1
        starts = sequence(lit(1), greatest(size(array), lit(1)), block_size)
        return transform(starts, lambda start: F.slice(array, start, block_size))

    def scan_block(block: Column, initial: Column) -> Column:
        return let(
            initial,
            lambda base: transform(block, lambda _, i: reduce_prefix(block, i, base)),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            transform(blocks, lambda block: reduce_prefix(block, size(block), lit(0))),
            lambda totals: transform(
                blocks,
                lambda block, i: scan_block(block, reduce_prefix(totals, i, lit(0))),
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_all_blocks))


def to_fixed_width(text: Column) -> Column:
    """Encode the text as UTF-32, so that ``fixed_width_substring`` can seek without scanning."""
    return encode(text, "UTF-32")


def fixed_width_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return the characters in ``[start, end)``, clamped to the bounds of the text."""
    start = greatest(start, lit(0))
    byte_slice = substring(utf32_text, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def max_preceding_end(spans: Column) -> Column:
    """For each span in an array, return the maximum end offset of the preceding spans."""
    return exclusive_scan(transform(spans, lambda span: span["end"]), greatest)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start, in the text.

    Overlapping spans are merged and use the replacement for the first of them.
    """

    def rebuild_text(spans: Column, utf32_text: Column, prev_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = fixed_width_substring(utf32_text, prev_ends[i], span["start"])
            return when(
                span["start"] >= prev_ends[i], concat(prefix, replacement(span))
            )

        max_end = array_max(transform(spans, lambda span: span["end"]))
        suffix = fixed_width_substring(
            utf32_text, max_end, shiftright(length(utf32_text), 2)
        )
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    def replace_if_nonempty(spans: Column) -> Column:
        rebuilt = let(
            to_fixed_width(text),
            lambda utf32_text: let(
                max_preceding_end(spans),
                lambda prev_ends: rebuild_text(spans, utf32_text, prev_ends),
            ),
        )
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(spans, replace_if_nonempty)
