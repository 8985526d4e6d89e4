"""Denormalized, labelled profiles of companies, establishments, activities and branches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.attributes import (
    ADDRESS_COLUMNS,
    CONTACT_TYPES,
    LEGAL_NAME,
    NAME_TYPES,
    REGISTERED_OFFICE,
    main_activity,
    pivot_contacts,
    preferred_name,
    registered_address,
)
from firmlake.operators.codes import CODED_COLUMNS, decode_codes, with_nace_label
from firmlake.operators.merges import BloomFilter, attach, join_balanced
from firmlake.operators.registry import (
    COMPANY,
    ENTITY,
    ESTABLISHMENT,
    Registry,
    key_by_company,
    key_by_establishment,
)

LEGAL_COLUMNS = (
    "status",
    "status_label",
    "juridical_situation",
    "situation_label",
    "juridical_form",
    "form_label",
    "type_of_enterprise",
    "type_label",
    "start_date",
)
ACTIVITY_COLUMNS = ("nace_code", "nace_version", "nace_label")
PROFILE_COLUMNS = (
    *NAME_TYPES,
    *LEGAL_COLUMNS,
    *ADDRESS_COLUMNS,
    *ACTIVITY_COLUMNS,
    *CONTACT_TYPES,
)

# Child table -> (function that reduces it to one row per entity, profile columns that depend on it).
_CHILD_TABLE_SPECS = {
    "denominations": (preferred_name, NAME_TYPES),
    "addresses": (registered_address, ADDRESS_COLUMNS),
    "activities": (main_activity, ACTIVITY_COLUMNS),
    "contacts": (pivot_contacts, CONTACT_TYPES),
}

# Parent company profile columns, mapped to their aliases in establishment and branch profiles.
PARENT_COLUMNS = {"legal_name": "parent_name", "form_label": "parent_form_label"}

_ESTABLISHMENT_NAME = {"establishment_name": LEGAL_NAME}


def enterprise_profile(
    registry: Registry, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Build one row per company with its names, legal attributes, registered office, main activity and contacts.

    Each child table is reduced to one row per entity before it is joined, so all joins share the same
    partitioning. Only the tables needed for the requested ``columns`` are read.
    """
    profile = registry.companies
    for table, (reducer, provided_columns) in _CHILD_TABLE_SPECS.items():
        if any(column in provided_columns for column in columns):
            profile = profile.join(
                key_by_company(reducer(registry.table(table))), COMPANY, "left"
            )
    for code, (_, label) in CODED_COLUMNS.items():
        if label in columns:
            profile = decode_codes(profile, registry.labels, code)
    if "nace_label" in columns:
        profile = with_nace_label(profile, registry.labels)
    return profile.select(COMPANY, *columns)


def with_parent(children: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the parent company's name and legal form, for whichever of those columns ``profile`` has."""
    parent_columns = [
        F.col(column).alias(name)
        for column, name in PARENT_COLUMNS.items()
        if column in profile.columns
    ]
    return attach(children, profile.select(COMPANY, *parent_columns), [COMPANY])


def get_establishment_names(registry: Registry) -> DataFrame:
    """Return each entity's legal name as ``establishment_name``."""
    return preferred_name(registry.denominations, _ESTABLISHMENT_NAME)


def enrich_establishments(registry: Registry, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes`` to the establishments on establishment number."""
    return attach(
        registry.establishments, key_by_establishment(attributes), [ESTABLISHMENT]
    )


def establishment_profile(
    registry: Registry,
    profile: DataFrame,
    address_types: Sequence[str] = (REGISTERED_OFFICE,),
) -> DataFrame:
    """Enrich each establishment row with its name and address, and its parent company's name and legal form."""
    bloom_filter = BloomFilter(registry.establishments, ESTABLISHMENT)
    names = preferred_name(
        bloom_filter.narrow(registry.denominations, ENTITY), _ESTABLISHMENT_NAME
    )
    attributes = names.join(
        registered_address(
            bloom_filter.narrow(registry.addresses, ENTITY), address_types
        ),
        ENTITY,
        "full",
    )
    return with_parent(enrich_establishments(registry, attributes), profile).select(
        "line_no",
        ESTABLISHMENT,
        COMPANY,
        "parent_name",
        "parent_form_label",
        "start_date",
        "establishment_name",
        "zipcode",
        "municipality",
        "street",
        "house_number",
        "country",
    )


def get_establishment_locations(registry: Registry) -> DataFrame:
    """Return the address and parent company subset of :func:`establishment_profile`."""
    locations = enrich_establishments(registry, registered_address(registry.addresses))
    return with_parent(locations, enterprise_profile(registry, ["legal_name"]))


def all_activities(registry: Registry, profile: DataFrame) -> DataFrame:
    """Enrich each activity row with its sector label and, if the entity is a company, the company name."""
    names = profile.select(
        F.col(COMPANY).alias(ENTITY), F.col("legal_name").alias("company_name")
    )
    # Labels are long, so add them after the name join to keep them out of the shuffle.
    return with_nace_label(
        join_balanced(registry.activities, names, ENTITY), registry.labels
    ).select(
        "line_no",
        ENTITY,
        "company_name",
        "activity_group",
        "nace_version",
        "nace_code",
        "nace_label",
        "classification",
    )


def branch_profile(registry: Registry, profile: DataFrame) -> DataFrame:
    """Enrich each branch row with its parent company's name and legal form."""
    return with_parent(registry.branches, profile).select(
        "line_no",
        "branch_id",
        COMPANY,
        "parent_name",
        "parent_form_label",
        "start_date",
    )
