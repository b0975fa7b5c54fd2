"""Column expressions for parsing the file names, lines and fields of raw price CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from barcast.functions.numbers import DECIMAL, INFINITY, is_spelled_as

SUFFIX = ".csv"

# Field values treated as null: the empty string and the default pandas NA values.
NULL_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_BAR_PATTERN = r"\A[0-9-]*+(?:,[0-9]++(?:\.[0-9]++)?){6}\r?\z"


def series_from_file_name(file_name: Column) -> Column:
    """Return the series name: the file name without its ``.csv`` suffix."""
    return left(file_name, length(file_name) - len(SUFFIX))


def symbol_from_file_name(file_name: Column) -> Column:
    """Return the ticker, common to all share classes: the file name up to its first dot."""
    return substring_index(file_name, ".", 1)


def clean_line(line: Column) -> Column:
    """Strip leading and trailing byte-order marks and carriage returns."""
    return btrim(line, lit("\ufeff\r"))


def is_blank(line: Column) -> Column:
    """Check whether the line contains only whitespace and byte-order marks."""
    return ~line.rlike("[^ \t\r\ufeff]")


def is_plain_bar(line: Column) -> Column:
    """Check whether the line is a date and six unsigned decimals, as nearly all lines are."""
    return line.rlike(_PLAIN_BAR_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving commas inside quotes.

    ``from_csv`` needs the field count in advance and cannot report it. For lines with quotes, the
    delimiters are replaced with newlines, which cannot occur within a line, before splitting.
    """
    delimited = regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def is_missing_field(field: Column) -> Column:
    """Check whether the field is null or one of ``NULL_VALUES``."""
    return field.isNull() | field.isin(*NULL_VALUES)


def parse_number(field: Column, is_validated: Column | bool = False) -> Column:
    """Parse a decimal or infinity as a double, returning null for anything else.

    Where ``is_validated`` is true, the field is known to be a decimal and the regex is skipped.
    """
    is_number = lit(is_validated) | is_spelled_as(field, DECIMAL, INFINITY)
    return when(is_number, field.try_cast("double"))


def parse_date(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(field.rlike(_ISO_DATE_PATTERN), field.try_cast("date"))
