"""Mapping from the CSV files of a registry extract to table and column names."""

import re
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class FileLayout:
    """A file's target table and its mapping from header names to column names."""

    table: str
    columns: Mapping[str, str]


def column_name(header: str) -> str:
    """Convert a header to snake case: ``JuridicalFormCAC`` becomes ``juridical_form_cac``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", header).lower()


def _build_layout(table: str, headers: str, **overrides: str) -> FileLayout:
    return FileLayout(
        table,
        {
            header: overrides.get(header, column_name(header))
            for header in headers.split()
        },
    )


# The files of the registry's open-data extract, without ".csv", and the headers used from each.
REGISTRY_FILES = {
    "enterprise": _build_layout(
        "enterprises",
        "EnterpriseNumber Status JuridicalSituation TypeOfEnterprise JuridicalForm JuridicalFormCAC StartDate",
    ),
    "denomination": _build_layout(
        "denominations",
        "EntityNumber Language TypeOfDenomination Denomination",
        Language="lang",
    ),
    "address": _build_layout(
        "addresses",
        "EntityNumber TypeOfAddress Zipcode MunicipalityFR MunicipalityNL StreetFR StreetNL HouseNumber Box "
        "CountryFR CountryNL",
    ),
    "activity": _build_layout(
        "activities", "EntityNumber ActivityGroup NaceVersion NaceCode Classification"
    ),
    "contact": _build_layout(
        "contacts",
        "EntityNumber EntityContact ContactType Value",
        Value="contact_value",
    ),
    "establishment": _build_layout(
        "establishments", "EstablishmentNumber EnterpriseNumber StartDate"
    ),
    "branch": _build_layout(
        "branches", "Id EnterpriseNumber StartDate", Id="branch_id"
    ),
    "code": _build_layout(
        "code_labels", "Category Code Language Description", Language="lang"
    ),
    "meta": _build_layout("snapshot_meta", "Variable Value"),
}
