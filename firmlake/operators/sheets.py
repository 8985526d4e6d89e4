"""Human-readable fact sheets, with labels for codes and placeholders for nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import NOT_AVAILABLE, fill_null
from firmlake.operators.activities import label_activities
from firmlake.operators.attributes import (
    DUTCH,
    FRENCH,
    address_lines,
    main_activity,
    name_in_language,
)
from firmlake.operators.cleaning import drop_blank_keys, format_ids, normalize_dates
from firmlake.operators.codes import LEGAL_ATTRIBUTES, decode_or_bracket
from firmlake.operators.documents import CHILD_ARRAY_FIELDS, assemble_documents
from firmlake.operators.merges import attach
from firmlake.operators.ranking import collect_sorted_lists, with_row_number
from firmlake.operators.registry import (
    COMPANY,
    ENTITY,
    Registry,
    key_by_company,
    key_by_establishment,
)

DASH = "—"
CONTACT_LISTS = {"phones": "TEL", "faxes": "FAX", "emails": "EMAIL", "websites": "WEB"}


def _get_address_lines(registry: Registry) -> DataFrame:
    return address_lines(registry.addresses).select(
        ENTITY, F.col("postal_line").alias("address_line")
    )


def _with_address_line(companies: DataFrame, registry: Registry) -> DataFrame:
    return companies.join(
        key_by_company(_get_address_lines(registry)), COMPANY, "left"
    ).fillna({"address_line": NOT_AVAILABLE})


def _collect_company_lists(
    registry: Registry, rows: DataFrame, *order: Column | str, **lists: Column
) -> DataFrame:
    return collect_sorted_lists(
        key_by_company(rows), [COMPANY], order, registry.hot_numbers, **lists
    )


def _collect_contacts(registry: Registry) -> DataFrame:
    contact_type = F.col("contact_type")
    contact_value = F.col("contact_value")
    lists = {
        name: F.when(contact_type == code, contact_value)
        for name, code in CONTACT_LISTS.items()
    }
    return _collect_company_lists(
        registry,
        registry.of_companies.contacts.dropna(subset="contact_value"),
        "line_no",
        **lists,
    )


def build_legal_info(registry: Registry) -> DataFrame:
    """Return each company's enterprise number in its official formats, with its legal attribute labels."""
    return decode_or_bracket(
        format_ids(registry.companies), registry.labels, *LEGAL_ATTRIBUTES
    ).select(
        COMPANY,
        "formatted_number",
        "vat_number",
        "public_key",
        "form_label",
        "situation_label",
        "type_label",
        "status_label",
        fill_null("start_date", NOT_AVAILABLE).alias("start_date"),
    )


def build_general_info(registry: Registry) -> DataFrame:
    """Return each company's French and Dutch names, identifiers, address, main activity and status."""
    main_activities = decode_or_bracket(
        main_activity(registry.activities), registry.labels, "activity_group"
    ).select(
        ENTITY,
        F.concat_ws(
            f" {DASH} ", fill_null("nace_code", NOT_AVAILABLE), "group_label"
        ).alias("main_activity"),
    )
    sheet = _with_address_line(build_legal_info(registry), registry)
    for attribute_df in (name_in_language(registry.denominations), main_activities):
        sheet = sheet.join(key_by_company(attribute_df), COMPANY, "left")
    placeholders = {
        "name_fr": NOT_AVAILABLE,
        "name_nl": NOT_AVAILABLE,
        "main_activity": f"{NOT_AVAILABLE} {DASH} {NOT_AVAILABLE}",
    }
    return sheet.fillna(placeholders).select(
        COMPANY,
        "name_fr",
        "name_nl",
        "formatted_number",
        "vat_number",
        "address_line",
        "main_activity",
        "start_date",
        "status_label",
    )


def contact_sheet(registry: Registry) -> DataFrame:
    """Return each company's phones, faxes, emails and websites as comma-separated strings, with its address."""
    sheet = assemble_documents(
        _with_address_line(registry.companies, registry), _collect_contacts(registry)
    )
    contact_columns = [
        F.when(F.size(name) > 0, F.array_join(name, ", ")).otherwise(DASH).alias(name)
        for name in CONTACT_LISTS
    ]
    return sheet.select(COMPANY, *contact_columns, "address_line")


def entity_sheet(registry: Registry) -> DataFrame:
    """Denormalize the registry into one row per company."""
    company_registry = registry.of_companies
    names = _collect_company_lists(
        registry,
        company_registry.denominations,
        "line_no",
        denominations=F.struct(*CHILD_ARRAY_FIELDS["denominations"]),
    )
    activity = F.struct(
        "nace_version", "nace_code", "classification_label", "group_label"
    )
    labelled_activities = label_activities(company_registry.activities, registry.labels)
    reversed_activities = _collect_company_lists(
        registry,
        labelled_activities,
        "nace_version",
        -F.col("line_no"),
        activities=activity,
    )
    activities = reversed_activities.withColumn("activities", F.reverse("activities"))
    establishments = _collect_company_lists(
        registry,
        company_registry.establishments,
        "line_no",
        sites=F.struct("establishment_number"),
    ).select(
        COMPANY, F.col("sites.establishment_number").alias("establishment_numbers")
    )
    companies = _with_address_line(build_legal_info(registry), registry)
    sheet = assemble_documents(
        companies, names, activities, _collect_contacts(registry), establishments
    )

    def get_first_denomination(language: str) -> Column:
        candidates = F.filter(
            "denominations",
            lambda name: (name["lang"] == language) & name["denomination"].isNotNull(),
        )
        return F.get(candidates, 0)["denomination"]

    display_name = fill_null(
        F.upper(
            F.coalesce(get_first_denomination(FRENCH), get_first_denomination(DUTCH))
        ),
        NOT_AVAILABLE,
    )
    return sheet.select(
        COMPANY,
        display_name.alias("display_name"),
        "formatted_number",
        "status_label",
        "situation_label",
        "form_label",
        "type_label",
        "start_date",
        "address_line",
        "denominations",
        "activities",
        "phones",
        "emails",
        "websites",
        "establishment_numbers",
        F.size("establishment_numbers").cast("bigint").alias("establishment_count"),
    )


def build_establishment_listing(registry: Registry, page_size: int = 20) -> DataFrame:
    """List each company's establishments, newest first, with addresses, a first-page flag and a remaining count."""
    establishments = normalize_dates(
        drop_blank_keys(registry.establishments, COMPANY),
        "start_date",
        "start_text",
        "start_day",
    )
    ranked = with_row_number(
        establishments, [COMPANY], F.desc_nulls_last("start_day"), "line_no"
    )
    return attach(
        ranked,
        key_by_establishment(_get_address_lines(registry)),
        ["establishment_number"],
    ).select(
        COMPANY,
        "position",
        "establishment_number",
        fill_null("address_line", NOT_AVAILABLE).alias("address_line"),
        "start_date",
        (F.col("position") <= page_size).alias("on_first_page"),
        F.greatest(F.col("group_size") - page_size, F.lit(0)).alias("remaining_count"),
    )
