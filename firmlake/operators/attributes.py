"""Select a single name, address, main activity or set of contacts for each entity.

Ties are broken by file order, so results do not depend on input partitioning. Each result has one
row per entity and is partitioned by entity number, so it can be joined without another shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.addresses import compact_line, postal_line
from firmlake.functions.text import NOT_AVAILABLE, fill_null
from firmlake.operators.cleaning import drop_blank_keys, coalesce_by_language
from firmlake.operators.picks import (
    first_wide_row_per_key,
    first_per_key,
    last_per_key,
    preference_order,
)
from firmlake.operators.registry import COMPANY, ENTITY, key_by_company

# Registry codes for name types, name languages, the registered office and the main activity.
LEGAL_NAME, TRADE_NAME = "001", "002"
FRENCH, DUTCH = "1", "2"
REGISTERED_OFFICE = "REGO"
MAIN = "MAIN"

NAME_TYPES = {"legal_name": LEGAL_NAME, "trade_name": TRADE_NAME}
NAME_LANGUAGES = {"name_fr": FRENCH, "name_nl": DUTCH}
ADDRESS_COLUMNS = (
    "zipcode",
    "municipality",
    "street",
    "house_number",
    "box",
    "country",
)
CONTACT_TYPES = {"tel": "TEL", "email": "EMAIL", "web": "WEB", "fax": "FAX"}


def _top_ranked_name(condition: Column, rank: Column) -> Column:
    return F.min_by("denomination", F.when(condition, F.struct(rank, "line_no")))


def preferred_name(
    denominations: DataFrame, types: Mapping[str, str] = NAME_TYPES
) -> DataFrame:
    """Select one name per entity and type, preferring French, then Dutch, then any other language."""
    name_type = F.col("type_of_denomination")
    rank = preference_order(F.col("lang"), FRENCH, DUTCH)
    names = drop_blank_keys(denominations, ENTITY).filter(
        name_type.isin(*types.values())
    )
    return names.groupBy(ENTITY).agg(
        *[
            _top_ranked_name(name_type == code, rank).alias(name)
            for name, code in types.items()
        ]
    )


def name_in_language(
    denominations: DataFrame, languages: Mapping[str, str] = NAME_LANGUAGES
) -> DataFrame:
    """Select one name per entity and language, preferring the legal name, then any other, then ``N/A``."""
    rank = preference_order(F.col("type_of_denomination"), LEGAL_NAME)
    name_aggs = [
        fill_null(_top_ranked_name(F.col("lang") == code, rank), NOT_AVAILABLE).alias(
            name
        )
        for name, code in languages.items()
    ]
    return drop_blank_keys(denominations, ENTITY).groupBy(ENTITY).agg(*name_aggs)


def name_rank(name_type: Column, language: Column) -> Column:
    """Build a sort key that orders names by type (legal first), then by language (French first)."""
    return 2 * preference_order(name_type, LEGAL_NAME) + preference_order(
        language, FRENCH
    )


def primary_name(denominations: DataFrame) -> DataFrame:
    """Select each entity's top-ranked name of any type, ordered by :func:`name_rank`."""
    rank = name_rank(F.col("type_of_denomination"), F.col("lang"))
    top_names = first_per_key(
        drop_blank_keys(denominations, ENTITY), [ENTITY], rank, "line_no"
    )
    return top_names.select(ENTITY, fill_null("denomination", "").alias("primary_name"))


def with_primary_name(companies: DataFrame, denominations: DataFrame) -> DataFrame:
    """Add each company's :func:`primary_name`, defaulting to an empty string."""
    joined = companies.join(
        key_by_company(primary_name(denominations)), COMPANY, "left"
    )
    return joined.fillna({"primary_name": ""})


def registered_address(
    addresses: DataFrame, types: Sequence[str] = (REGISTERED_OFFICE,)
) -> DataFrame:
    """Select each entity's first address of the given types, using French values with a Dutch fallback."""
    offices = drop_blank_keys(addresses, ENTITY).filter(
        F.col("type_of_address").isin(*types)
    )
    offices = coalesce_by_language(offices, ["municipality", "street", "country"])
    return first_per_key(offices, [ENTITY], "line_no").select(ENTITY, *ADDRESS_COLUMNS)


def best_address(addresses: DataFrame) -> DataFrame:
    """Select each entity's first registered office, falling back to its first address of any type."""
    rank = preference_order(F.col("type_of_address"), REGISTERED_OFFICE)
    return first_wide_row_per_key(
        drop_blank_keys(addresses, ENTITY), [ENTITY], rank, "line_no"
    ).drop("line_no")


def address_lines(addresses: DataFrame) -> DataFrame:
    """Format each entity's :func:`best_address` as a postal line and a compact line."""
    return best_address(addresses).select(
        ENTITY,
        "type_of_address",
        postal_line().alias("postal_line"),
        compact_line().alias("compact_line"),
    )


def main_activity(activities: DataFrame) -> DataFrame:
    """Select each entity's first main activity in the latest NACE version with one. Versions compare as strings."""
    main_activities = drop_blank_keys(
        activities.filter(F.col("classification") == MAIN), ENTITY
    )
    latest = last_per_key(main_activities, [ENTITY], "nace_version", -F.col("line_no"))
    return latest.select(ENTITY, "nace_code", "nace_version", "activity_group")


def pivot_contacts(contacts: DataFrame) -> DataFrame:
    """Pivot enterprise-level contacts into each entity's first phone, email, website and fax."""
    enterprise_contacts = contacts.filter(
        (F.col("entity_contact") == "ENT") & F.col("contact_value").isNotNull()
    )
    contact_aggs = [
        F.min_by(
            "contact_value", F.when(F.col("contact_type") == code, F.col("line_no"))
        ).alias(name)
        for name, code in CONTACT_TYPES.items()
    ]
    return (
        drop_blank_keys(enterprise_contacts, ENTITY).groupBy(ENTITY).agg(*contact_aggs)
    )
