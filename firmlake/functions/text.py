"""String column helpers for trimming, null handling, concatenation and normalization."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
NOT_AVAILABLE = "N/A"

# Accented letters in the Latin Unicode blocks and their base letters after NFD decomposition.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def strip(text: Column | str, characters: str = WHITESPACE) -> Column:
    """Remove leading and trailing ``characters``. Spark's built-in ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(characters))


def without(text: Column | str, characters: str) -> Column:
    """Remove all occurrences of ``characters``. Literal replacements are cheaper than a regex here."""
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def sql_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaped to prevent ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def decode_utf8_lossy(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping any that are not part of a valid sequence.

    Spark can only replace invalid bytes with U+FFFD, so existing U+FFFD characters are escaped first and restored
    after the replacements are removed.
    """
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    text = content.cast("string")
    escapes = {"\1": "\1\2", replacement_char: "\1\3"}
    for character, escaped in escapes.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    text = without(F.make_valid_utf8(text), replacement_char)
    for character, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(character))
    return F.coalesce(F.try_validate_utf8(content.cast("string")), text)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fill_null(text: Column | str, default: str) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(text, F.lit(default))


def concat_non_empty(separator: str, *parts: Column) -> Column:
    """Concatenate ``parts`` with ``separator``, skipping null and empty values."""
    return F.concat_ws(separator, *[empty_to_null(part) for part in parts])


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike with ``$``, a trailing newline is not ignored."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def normalize_words(text: Column | str) -> Column:
    """Lowercase the text, collapse each run of non-alphanumeric characters to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC.

    Spark has no built-in for this, so values that could change (any character at or above U+0300) go to a Python UDF.
    """

    @F.arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
            pa.string(),
        )

    return F.coalesce(
        to_nfc(F.when(text.rlike(r"[^\x00-\u02FF]"), F.make_valid_utf8(text))), text
    )


def strip_accents(text: Column | str) -> Column:
    """Remove accents from Latin letters, handling both precomposed characters and combining marks."""
    return F.regexp_replace(
        F.translate(text, _ACCENTED, _UNACCENTED),
        r"\p{InCombiningDiacriticalMarks}",
        "",
    )
