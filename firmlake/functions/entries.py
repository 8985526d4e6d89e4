"""Parsing of filing bodies, which have one ``"key","value"`` entry per line and may contain malformed lines."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import is_full_match, strip

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'[^"\n]*+(?:""[^"\n]*+)*+'
_WHITESPACE_PATTERN = r"[ \t\r]*+"
_ESCAPED_QUOTES_PATTERN = r'(?:"")*+'
_SEPARATOR = '","'
_ENTRY_PATTERN = f"{_FIELD_PATTERN}{_SEPARATOR}{_FIELD_PATTERN}"


def _build_entry_search(
    body: Column | str, entry_pattern: str
) -> tuple[Column, Column]:
    """Return the input string and regex for matching lines that consist of ``entry_pattern`` enclosed in quotes."""
    return F.concat(F.lit("\n"), body), F.lit(rf'\n"{entry_pattern}"(?=\r?\n|\z)')


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field, then trim whitespace and quotes, in that order."""
    return strip(strip(F.replace(field, F.lit('""'), F.lit('"'))), '"')


def split_lines(body: Column | str) -> Column:
    """Split a body into lines on LF or CRLF."""
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def is_entry(line: Column | str) -> Column:
    """Check whether a line is exactly two quoted fields separated by a comma."""
    return is_full_match(line, f'"{_ENTRY_PATTERN}"')


def entry_key(line: Column | str) -> Column:
    """Extract the key from a valid entry line."""
    return field_text(F.regexp_extract(line, rf'\A"({_FIELD_PATTERN})', 1))


def entry_value(line: Column | str) -> Column:
    """Extract the value from a valid entry line."""
    return field_text(
        F.regexp_extract(line, rf'\A"{_FIELD_PATTERN}{_SEPARATOR}({_FIELD_PATTERN})', 1)
    )


def has_entry(body: Column | str) -> Column:
    """Check whether a body has at least one entry."""
    return F.rlike(*_build_entry_search(body, _ENTRY_PATTERN))


def entry_count(body: Column | str) -> Column:
    """Count the entries in a body."""
    return F.regexp_count(*_build_entry_search(body, _ENTRY_PATTERN)).cast("bigint")


def extract_entries(body: Column | str) -> Column:
    """Extract all entries in order, each with a cleaned ``key`` and a raw ``value`` that needs :func:`field_text`."""
    keys, values = (
        F.regexp_extract_all(
            *_build_entry_search(
                body, f"({_FIELD_PATTERN}){_SEPARATOR}({_FIELD_PATTERN})"
            ),
            n,
        )
        for n in (1, 2)
    )
    return F.zip_with(
        keys,
        values,
        lambda key, value: F.struct(field_text(key).alias("key"), value.alias("value")),
    )


def extract_entries_by_keys(body: Column | str, keys: Iterable[str]) -> Column:
    """Extract the entries whose key is in ``keys``, in reverse order, for use with :func:`last_value`.

    Scans the body once and allocates no strings for non-matching lines.
    """

    def to_entry_struct(text: Column) -> Column:
        return F.struct(
            strip(F.substring_index(text, _SEPARATOR, 1), ' \t\r"').alias("key"),
            text.alias("text"),
        )

    key_pattern = "|".join(re.escape(key) for key in keys)
    entry_pattern = f"({_WHITESPACE_PATTERN}{_ESCAPED_QUOTES_PATTERN}(?:{key_pattern}){_ESCAPED_QUOTES_PATTERN}{_WHITESPACE_PATTERN}{_SEPARATOR}{_FIELD_PATTERN})"
    return F.transform(
        F.reverse(F.regexp_extract_all(*_build_entry_search(body, entry_pattern), 1)),
        to_entry_struct,
    )


def last_value(entries: Column, key: str) -> Column:
    """Return the filing's last value for ``key``, or null, given the output of :func:`extract_entries_by_keys`."""
    text = F.get(entries, F.array_position(entries["key"], key).cast("int") - 1)["text"]
    return field_text(F.substr(text, F.instr(text, _SEPARATOR) + len(_SEPARATOR)))
