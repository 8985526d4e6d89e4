"""Generate index terms for companies and query terms for searches.

Terms only select candidates, which are then checked against the full query. False positives are therefore allowed, but
false negatives are not: a matching company must be indexed under every query term.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Queries use the longest n-grams that fit. Trigrams cover single words, and long n-grams keep full-name queries
# selective at scale. Single-character queries fall back to the empty n-gram, which every name has.
NGRAM_LENGTHS = (8, 3, 2, 0)

CODED_FIELDS = ("status", "juridical_form", "type_of_enterprise")

# Lowercase variants, such as the final sigma, that a case-insensitive regex equates with another letter via their uppercase.
_CASE_FOLD_MAP = {
    letter: usual
    for letter in map(chr, range(0x2000))
    if letter == letter.lower()
    and len(usual := letter.upper().lower()) == 1
    and usual != letter
}

# Matches a literal or escaped character, wildcard, anchor or character class, plus any quantifier.
_REGEX_TOKEN = re.compile(
    r"(?:\\(?P<escaped>[^A-Za-z0-9])|(?P<plain>[^][\\(){}|.^$*+?])|[.^$]|\\[bBdDsSwW]|\[\^?+[^][\\]+\])"
    r"(?P<quantifier>(?:[*+?]|\{[0-9,]+\})*)"
)


@dataclass(frozen=True)
class CompanyFilter:
    """Search criteria combined with AND. Codes match exactly, and both activity criteria must match the same activity.

    ``name`` is a case-insensitive substring of the primary name. ``started`` is an inclusive start date range,
    compared as strings.
    """

    name: str | None = None
    status: str | None = None
    juridical_form: str | None = None
    type_of_enterprise: str | None = None
    started: tuple[str, str] | None = None
    nace_code: str | None = None
    classification: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate for a cleaned document or its index entry."""
        predicates = [
            F.col(field) == value for field, value in self._given(*CODED_FIELDS).items()
        ]
        if self.name is not None:
            predicates.append(name_contains(F.lit(self.name)))
        if self.started:
            predicates.append(F.col("start_date").between(*self.started))
        if activity_filters := self._given("nace_code", "classification"):
            predicates.append(
                F.exists(
                    "activities",
                    lambda activity: _all(
                        activity[field] == code
                        for field, code in activity_filters.items()
                    ),
                )
            )
        return _all(predicates)

    def terms(self) -> Column:
        """Return the index terms that every match must have. The start date range contributes no term."""
        terms = [
            term(field, F.lit(value))
            for field, value in self._given(*CODED_FIELDS).items()
        ]
        if activity_filters := self._given("nace_code", "classification"):
            terms.append(
                term("/".join(activity_filters), *map(F.lit, activity_filters.values()))
            )
        return F.concat(
            F.array(*terms).cast("array<string>"), sought_terms(F.lit(self.name or ""))
        )

    def _given(self, *fields: str) -> dict[str, str]:
        return {
            field: getattr(self, field)
            for field in fields
            if getattr(self, field) is not None
        }


def name_contains(text: Column) -> Column:
    """Return whether the primary name contains ``text`` after lowercasing both."""
    return F.lower("primary_name").contains(F.lower(text))


def term(field: str, *values: Column | str) -> Column:
    """Build a ``field:value`` index term."""
    return F.concat_ws(":", F.lit(field), *values)


def company_terms() -> Column:
    """Return the distinct index terms of a cleaned document."""

    def build_activity_terms(*fields: str) -> Column:
        return F.transform(
            "activities",
            lambda activity: term(
                "/".join(fields), *[activity[name] for name in fields]
            ),
        )

    field_terms = F.array(
        *[term(field, field) for field in (*CODED_FIELDS, "start_date")]
    )
    activity_terms = (
        build_activity_terms("nace_code"),
        build_activity_terms("classification"),
        build_activity_terms("nace_code", "classification"),
    )
    ngram_terms = [
        _pieces(_fold_case(F.col("primary_name")), length) for length in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(field_terms, *activity_terms, *ngram_terms))


def sought_terms(text: Column) -> Column:
    """Return the n-gram terms for a case-insensitive substring query. Empty ``text`` yields no terms."""
    folded = _fold_case(text)
    terms_by_length = [
        F.when(F.length(folded) >= length, _pieces(folded, length))
        for length in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.coalesce(*terms_by_length))


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals that every regex match contains, or none if it uses groups, alternation or unsupported escapes."""
    tokens = list(_REGEX_TOKEN.finditer(pattern))
    if "".join(token[0] for token in tokens) != pattern:
        return []
    literals = [""]
    for token in tokens:
        if (character := token["escaped"] or token["plain"]) and not token[
            "quantifier"
        ]:
            literals[-1] += character
        else:
            literals.append("")
    return [literal for literal in literals if len(literal) > 1]


def _all(predicates: Iterable[Column]) -> Column:
    return reduce(and_, predicates, F.lit(True))


def _fold_case(text: Column) -> Column:
    """Case-fold consistently with both lowercase and regex matching. Drop the combining dot left by lowercasing İ."""
    return F.translate(
        F.lower(text),
        "".join(_CASE_FOLD_MAP) + "\N{COMBINING DOT ABOVE}",
        "".join(_CASE_FOLD_MAP.values()),
    )


def _pieces(folded: Column, length: int) -> Column:
    ngrams = F.regexp_extract_all(folded, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return F.transform(ngrams, lambda ngram: term("name", ngram))
