"""Batch company search and lookup by enterprise number."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import null_to_empty_array, collect_ordered_list
from firmlake.functions.text import fill_null
from firmlake.operators.activities import distinct_activities
from firmlake.operators.attributes import REGISTERED_OFFICE, with_primary_name
from firmlake.operators.codes import decode_padded
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.picks import first_per_key, top_n_per_key
from firmlake.operators.registry import COMPANY, Registry, key_by_company
from firmlake.operators.reports import union_with_label

MIN_SEARCH_LENGTH = 2
MAX_LABELS_PER_CARD = 2


def parse_number_prefix(query: str) -> str | None:
    """Return the query's digits if it consists only of digits, dots and dashes, otherwise ``None``."""
    digits = re.sub(r"[.-]", "", query.strip())
    return digits if digits.isdigit() else None


def _matches(query: str, literal: bool) -> Column:
    if len(query) < MIN_SEARCH_LENGTH:
        return F.lit(False)
    if prefix := parse_number_prefix(query):
        return F.col(COMPANY).startswith(prefix)
    query = query.strip()
    # The flags enable Unicode case-insensitive matching and make LF the only line terminator.
    return F.col("primary_name").rlike(
        "(?iud)" + (re.escape(query) if literal else query)
    )


def search_enterprises(
    companies: DataFrame, texts: Sequence[str], limit: int = 20, literal: bool = False
) -> DataFrame:
    """Return the first ``limit`` matches per query, ordered by enterprise number, in a single scan.

    A query of digits, dots and dashes is a prefix match on the enterprise number. Any other query is matched
    case-insensitively against ``primary_name`` as a regular expression, or as a substring if ``literal`` is set.
    """
    matched_queries = F.array(
        *[F.when(_matches(query, literal), query) for query in dict.fromkeys(texts)]
    )
    hits = companies.select(
        F.explode(matched_queries).alias("search_text"), "*"
    ).dropna(subset="search_text")
    top_hits = top_n_per_key(hits, ["search_text"], limit, COMPANY)
    return top_hits.select("search_text", "position", *companies.columns)


def _card_columns(city: str, zipcode: str, labels: Column) -> list[Column | str]:
    location_columns = [
        fill_null(city, "").alias("city"),
        fill_null(zipcode, "").alias("zipcode"),
    ]
    return [
        COMPANY,
        "primary_name",
        "status_label",
        "form_label",
        *location_columns,
        labels.alias("activity_labels"),
    ]


def build_search_cards(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the search result card fields and any ``extra_columns`` from cleaned documents."""
    labels = F.slice(
        F.array_remove("activities.nace_label", ""), 1, MAX_LABELS_PER_CARD
    )
    return documents.select(
        *_card_columns("address.municipality_fr", "address.zipcode", labels),
        *extra_columns,
    )


def build_cards_from_registry(registry: Registry) -> DataFrame:
    """Build :func:`build_search_cards` output directly from the tables, nesting only the rows that a card displays."""
    offices = key_by_company(registry.addresses).filter(
        F.col("type_of_address") == REGISTERED_OFFICE
    )
    labelled_activities = key_by_company(
        distinct_activities(registry.activities, registry.labels)
    ).filter(F.col("nace_label") != "")
    top_activities = top_n_per_key(
        labelled_activities, [COMPANY], MAX_LABELS_PER_CARD, "line_no"
    ).groupBy(COMPANY)
    cards = (
        with_primary_name(registry.companies, registry.denominations)
        .join(first_per_key(offices, [COMPANY], "line_no"), COMPANY, "left")
        .join(
            top_activities.agg(
                collect_ordered_list(F.col("nace_label"), "line_no").alias("labels")
            ),
            COMPANY,
            "left",
        )
    )
    return decode_padded(cards, registry.labels, "status", "juridical_form").select(
        _card_columns("municipality_fr", "zipcode", null_to_empty_array("labels"))
    )


def lookup_enterprises(
    company_keys: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the given companies' records across several sources of (company, key, label) rows."""
    records = union_with_label(
        "record_type",
        {name: df.toDF(COMPANY, "record_key", "label") for name, df in sources.items()},
    )
    return (
        KeyLookup(company_keys, COMPANY)
        .filter(records)
        .select(COMPANY, "record_type", "record_key", "label")
    )
