"""Column expressions for decoding and cutting landed text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors.  Regexes use possessive quantifiers so the Java
matcher does not recurse per character on long fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
BOM = "﻿"


def decode_bytes(raw: Column, charset: str) -> Column:
    """Decode line bytes.  UTF-8 keeps valid text and marks bad bytes with U+FFFD."""
    if charset.upper() in ("UTF-8", "UTF8"):
        return F.make_valid_utf8(raw.cast("string"))
    return F.decode(raw, charset)


def strip_trailing_cr(text: Column) -> Column:
    """Remove exactly one trailing carriage return (the CR of CRLF)."""
    return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))


def has_trailing_cr(text: Column) -> Column:
    return text.endswith("\r")


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("^" + BOM), F.lit(""))


def quote_count(text: Column) -> Column:
    """Number of double quotes in a line."""
    return F.length(text) - F.length(F.replace(text, F.lit(QUOTE), F.lit("")))


def field_pattern(delimiter: str) -> str:
    """Regex whose group 1 is one raw field; quoted parts may hold the delimiter.

    A field is a run of unquoted characters and quoted sections following an
    unquoted delimiter.  The record is matched with one delimiter put in front,
    so every match consumes its delimiter and none is empty (an empty match
    would make the matcher skip the next character).
    """
    d = re.escape(delimiter)
    return f'{d}((?:[^{d}"]++|"[^"]*+")*+)'


def split_raw_fields(text: Column, delimiter: str) -> Column:
    """Raw (still quoted) fields of a delimited record, in order."""
    return F.regexp_extract_all(F.concat(F.lit(delimiter), text), F.lit(field_pattern(delimiter)), 1)


def unquote_field(f: Column) -> Column:
    """Field value: unquoted empty is NULL, quotes removed, doubled quotes unescaped."""
    unquoted = F.regexp_replace(
        F.regexp_replace(f, F.lit('"((?:[^"]++|"")*+)"'), F.lit("$1")), F.lit('""'), F.lit('"')
    )
    return F.when(f == "", F.lit(None).cast("string")).when(~f.contains(QUOTE), f).otherwise(unquoted)


def split_fields(text: Column, delimiter: str) -> Column:
    """Field values of a delimited record (``array<string>``)."""
    return F.transform(split_raw_fields(text, delimiter), unquote_field)


def slice_chars(value: Column, start: int | None, length: int | None) -> Column:
    """1-based character slice; no length runs to the end, past the end is ''."""
    start = 1 if start is None else int(start)
    if start == 1 and length is None:
        return value
    if length is None:
        return F.substr(value, F.lit(start))
    return F.substr(value, F.lit(start), F.lit(int(length)))


def trim_spaces(value: Column) -> Column:
    """Trim U+0020 only; tabs and other white space stay."""
    return F.trim(value)


def clean_value(value: Column, token: str | None) -> Column:
    """Trim spaces, then turn the null token into NULL."""
    trimmed = trim_spaces(value)
    if token is None:
        return trimmed
    return F.nullif(trimmed, F.lit(token))


def only_json(text: Column) -> Column:
    """The text if it is exactly one JSON value, else NULL (single quotes and trailing text are no JSON)."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, text)
