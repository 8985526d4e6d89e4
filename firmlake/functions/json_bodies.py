"""Parsing of the record list in a JSON response body.

Spark's parser handles nearly every body, but rejects valid JSON with duplicate keys, very long values or very
deep nesting. Rejected bodies therefore fall back to Python's parser.

Field values keep their source representation, with arrays and objects minified. Spark would reformat decimals,
exponents and nested values, so bodies with any of these in a field also use the Python fallback.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_END_SENTINEL = uuid.uuid4().hex
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)

# Matches the text after a key whose value Spark may reformat: anything but a string, plain integer, boolean or null.
_REFORMATTED_VALUE_PATTERN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE]|-?[0-9]{19})'


def parse_json_root(body: Column | str) -> Column:
    """Parse the body as a variant. Return null unless Spark parses the entire body as a single value.

    Spark stops after the first value. To detect trailing content, the body is wrapped in an array
    that must end with a random sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    ).try_cast("array<variant>")

    def is_fully_parsed(elements: Column) -> Column:
        return F.get(elements, 1).try_cast("string") == _END_SENTINEL

    return F.get(F.get(F.filter(F.array(wrapped), is_fully_parsed), 0), 0)


@dataclass(frozen=True)
class JsonListSpec:
    """Specifies where a response type stores its record list and which fields to extract.

    The list is the first of the root's ``members`` that is present and non-null. If ``bare`` is set, it may also
    be the root itself. Both parsers return a struct of ``records`` (null if there is no list) and the root's
    ``totals`` as strings. Each record has its ``fields`` as strings and its ``flags`` as booleans, which are
    true only for JSON ``true``.
    """

    members: Sequence[str]
    fields: Sequence[str]
    flags: Sequence[str] = ()
    totals: Sequence[str] = ()
    bare: bool = False

    def is_plain(self, body: Column | str) -> Column:
        """Check whether Spark preserves the source text of all fields and totals. Escaped keys may be any of them."""
        key_pattern = "|".join(map(re.escape, (*self.fields, *self.totals)))
        return ~F.rlike(
            body,
            F.lit(
                rf'"(?=[^"]++{_REFORMATTED_VALUE_PATTERN})(?:(?:{key_pattern})"|\w*+\\u)'
            ),
        )

    def whole_totals(self) -> dict[str, Column]:
        """Cast the ``totals`` columns to integers. Non-numeric values become null."""
        return {
            name: F.col(name).try_cast("decimal(38, 18)").try_cast("bigint")
            for name in self.totals
        }

    def from_root(self, root: Column) -> Column:
        """Extract the records and totals from a variant returned by :func:`parse_json_root`."""
        candidates = [
            F.try_variant_get(root, f"$.{member}", "variant") for member in self.members
        ]
        raw_records = F.coalesce(
            *[F.when(~F.is_variant_null(value), value) for value in candidates],
            *[root] * self.bare,
        )
        schema_fields = [f"`{name}`:string" for name in self.fields] + [
            f"`{name}`:variant" for name in self.flags
        ]
        records = raw_records.try_cast(f"array<struct<{','.join(schema_fields)}>>")

        def with_flags(record: Column) -> Column:
            flags = [
                F.to_json(record[name]).eqNullSafe("true").alias(name)
                for name in self.flags
            ]
            return F.struct(*[record[name].alias(name) for name in self.fields], *flags)

        totals = [
            F.try_variant_get(root, f"$.{name}", "string").alias(name)
            for name in self.totals
        ]
        return F.struct(
            (F.transform(records, with_flags) if self.flags else records).alias(
                "records"
            ),
            *totals,
        )

    def from_text(self, body: Column) -> Column:
        """Extract the records and totals with Python's parser. Return null if the body is null or invalid JSON."""
        record_type = pa.struct(
            dict.fromkeys(self.fields, pa.string())
            | dict.fromkeys(self.flags, pa.bool_())
        )
        result_type = pa.struct(
            {"records": pa.list_(record_type)} | dict.fromkeys(self.totals, pa.string())
        )

        @F.arrow_udf(from_arrow_type(result_type))
        def read_json(bodies: pa.Array) -> pa.Array:
            return pa.array(
                [self._read(text) if text else None for text in bodies.to_pylist()],
                result_type,
            )

        return read_json(F.make_valid_utf8(body))

    def _read(self, body: str) -> dict | None:
        try:
            root = _parse_strict_json(_stringify_nested_fields(body))
        except (ValueError, RecursionError):
            return None
        candidates = (_get_member(root, name) for name in self.members)
        raw_records = next(
            (value for value in candidates if value is not None),
            root if self.bare else None,
        )
        totals = {name: _to_utf8_bytes(_get_member(root, name)) for name in self.totals}
        return {
            "records": (
                list(map(self._record, raw_records))
                if isinstance(raw_records, list)
                else None
            ),
            **totals,
        }

    def _record(self, element: object) -> dict:
        values = {name: _get_member(element, name) for name in self.fields}
        encoded = {
            name: _to_utf8_bytes(value[0] if isinstance(value, list) else value)
            for name, value in values.items()
        }
        return encoded | {
            name: _get_member(element, name) is True for name in self.flags
        }


def _parse_strict_json(text: str) -> object:
    """Parse strict JSON, keeping numbers as strings. NaN and Infinity are rejected by passing them to ``int``."""
    return json.loads(text, parse_int=str, parse_float=str, parse_constant=int)


def _stringify_nested_fields(body: str) -> str:
    """Replace each array or object in a record field with a single-element array holding its minified JSON text.

    Nested values are validated one at a time, innermost first, to avoid hitting the recursion limit.
    """
    field_depth = 2 if body.lstrip().startswith("[") else 3
    tokens = _STRING_OR_BRACKET.split(body)
    output = []
    bracket_stack = []
    for index, token in enumerate(tokens):
        output.append(token)
        if token in ("[", "{"):
            bracket_stack.append((len(output) - 1, index))
        elif token in ("]", "}") and bracket_stack:
            output_start, token_start = bracket_stack.pop()
            if len(bracket_stack) >= field_depth:
                _parse_strict_json("".join(output[output_start:]))
                field_tokens = (
                    tokens[token_start : index + 1]
                    if len(bracket_stack) == field_depth
                    else []
                )
                output[output_start:] = [
                    f"[{json.dumps(''.join(map(_minify_fragment, field_tokens)))}]"
                ]
    return "".join(output)


def _minify_fragment(part: str) -> str:
    return part if part.startswith('"') else "".join(part.split())


def _get_member(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, dict) else None


def _to_utf8_bytes(value: object) -> bytes | None:
    text = json.dumps(value) if isinstance(value, bool) else value
    return text.encode(errors="replace") if isinstance(text, str) else None
