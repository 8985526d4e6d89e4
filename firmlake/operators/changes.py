"""Change detection between a registry snapshot and a later, partial extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import null_to_empty_array
from firmlake.operators.profiles import enterprise_profile
from firmlake.operators.registry import COMPANY, Registry

TRACKED_FIELDS = (
    "status",
    "juridical_situation",
    "juridical_form",
    "legal_name",
    "zipcode",
    "municipality",
    "street",
    "house_number",
    "nace_code",
)


def registry_changes(
    old: Registry, new: Registry, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per company and profile field whose value differs in ``new``, using exact comparison.

    Values missing from ``new`` are ignored. ``change_type`` is ``new_company``, ``filled`` or ``changed``.
    """
    old_profiles, new_profiles = (
        enterprise_profile(registry, fields).select(
            COMPANY, F.array(*fields).alias(side)
        )
        for side, registry in (("old", old), ("new", new))
    )
    exploded_fields = F.inline(
        F.arrays_zip(F.lit(list(fields)), null_to_empty_array("old"), "new")
    )
    field_values = new_profiles.join(old_profiles, COMPANY, "left").select(
        COMPANY, "old", exploded_fields.alias("field_name", "old_value", "new_value")
    )
    change_type = (
        F.when(F.isnull("old"), "new_company")
        .when(F.isnull("old_value"), "filled")
        .otherwise("changed")
    )
    changes = field_values.filter(
        F.isnotnull("new_value") & ~F.equal_null("new_value", "old_value")
    )
    return changes.select(
        COMPANY,
        "field_name",
        change_type.alias("change_type"),
        "old_value",
        "new_value",
    )


def with_upsert_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add each company's ``outcome`` (``inserted``, ``updated`` or ``unchanged``) using null-safe comparison."""
    fields = F.struct(*after.drop(COMPANY).columns)
    previous_fields = F.col("before")
    outcome = (
        F.when(previous_fields.isNull(), "inserted")
        .when(previous_fields == fields, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(COMPANY, fields.alias("before")), COMPANY, "left")
    return joined.select(*after.columns, outcome.alias("outcome"))
