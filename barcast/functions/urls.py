"""Parse logged request URLs as plain strings, so that a malformed URL cannot fail a job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

_SCHEME_AND_HOST_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+://[^/]*+"
_INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def url_path(url: Column) -> Column:
    """Return the undecoded path: the text before the first ``?``, without scheme, host or port."""
    return regexp_replace(substring_index(url, "?", 1), _SCHEME_AND_HOST_PATTERN, "")


def url_query(url: Column) -> Column:
    """Return the query string after the first ``?``, or null if there is none."""
    separator_pos = instr(url, "?")
    return when(separator_pos > 0, substr(url, separator_pos + 1))


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``, leaving invalid escape sequences unchanged."""
    unescaped = try_url_decode(regexp_replace(text, _INVALID_ESCAPE_PATTERN, "%25"))
    return when(text.contains("%"), unescaped).otherwise(
        replace(text, lit("+"), lit(" "))
    )


def find_parameter(query: Column, name: str) -> Column:
    """Find the first occurrence of a query parameter.

    Returns ``=`` followed by the raw value, ``&`` if it has no value, or an empty string if it is
    absent. The pattern matches each character of the ASCII name in literal or percent-encoded form,
    so the rest of the query is never decoded, however long it is.
    """
    name_pattern = "".join(
        f"(?:{re.escape(char)}|(?i:%{ord(char):02x}))" for char in name
    )
    pattern = rf"&(?:{re.escape(name)}|{name_pattern})(=[^&]*+|&)"
    return regexp_extract(concat(lit("&"), query, lit("&")), pattern, 1)


def decode_parameter_value(raw_match: Column) -> Column:
    """Decode a ``find_parameter`` result: null if absent, empty if the parameter has no ``=``."""
    return when(raw_match != "", form_decode(substr(raw_match, lit(2))))
