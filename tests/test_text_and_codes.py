"""Tests for ID and date normalization, code lookups, and name, address and activity selection."""

from datetime import date

from firmlake.operators import attributes, cleaning, codes
from firmlake.operators.activities import dedup_activities
from firmlake.operators.cohorts import build_sector_cohort
from firmlake.operators.profiles import enterprise_profile
from firmlake.operators.registry import DUTCH_LABELS, Registry
from firmlake.operators.search import search_enterprises
from tests.support import NOW, make_df, records, table, collect_tuples


def make_registry(spark, label_language=("FR", "1"), **tables):
    return Registry(
        lambda name: table(spark, name, tables.get(name, [])), label_language
    )


def test_normalize_ids_strips_dots_and_whitespace_but_keeps_leading_zeros(spark):
    raw_df = make_df(
        spark, enterprise_number=[" 0400.000\t001", "123.456.789", ". .", None]
    )
    cleaned_df = cleaning.drop_blank_keys(
        cleaning.normalize_ids(raw_df), "enterprise_number"
    )
    assert records(cleaning.format_ids(cleaned_df)) == [
        {
            "enterprise_number": "0400000001",
            "formatted_number": "0400.000.001",
            "vat_number": "BE 0400.000.001",
            "public_key": "400000001",
        },
        {
            "enterprise_number": "123456789",
            "formatted_number": "123456789",
            "vat_number": "BE 123456789",
            "public_key": "123456789",
        },
    ]


def test_normalize_dates_converts_to_iso_and_is_idempotent(spark):
    expected = {
        " 21-12-2005\t": ("2005-12-21", date(2005, 12, 21)),
        "31-02-2020": ("2020-02-31", None),
        " 2020-02-29": ("2020-02-29", date(2020, 2, 29)),
        "01-01-0000": ("0000-01-01", None),
        " 2020/01/01 ": (" 2020/01/01 ", None),
        None: ("", None),
    }
    normalized_df = cleaning.normalize_dates(
        make_df(spark, written=list(expected)), "written", "text", "day"
    )
    rows = records(
        cleaning.normalize_dates(normalized_df, "text", "text_again", "day_again")
    )
    assert {row["written"]: (row["text"], row["day"]) for row in rows} == expected
    assert {
        row["written"]: (row["text_again"], row["day_again"]) for row in rows
    } == expected


def test_with_lineage_replaces_previous_layer_metadata(spark):
    bronze_df = cleaning.with_lineage(make_df(spark, a=[1]), "bronze", NOW, "a.csv")
    assert records(bronze_df) == [
        {"a": 1, "bronze_source": "a.csv", "bronze_loaded_at": NOW}
    ]
    assert records(cleaning.with_lineage(bronze_df, "silver", NOW)) == [
        {"a": 1, "silver_loaded_at": NOW}
    ]


def test_decoders_differ_on_padding_duplicates_and_unknown_codes(spark):
    entries = [("014", "first"), ("014", "last"), ("123", "three digits")]
    labels_df = table(
        spark,
        "code_labels",
        [("JuridicalForm", code, "FR", label) for code, label in entries],
    )
    forms = ["014", "14", " 014", "1234", None]

    def decode_forms(decoder):
        label_by_form = dict(
            collect_tuples(
                decoder(
                    make_df(spark, juridical_form=forms), labels_df, "juridical_form"
                )
            )
        )
        return [label_by_form[form] for form in forms]

    assert decode_forms(codes.decode_codes) == ["first", None, None, None, None]
    assert decode_forms(codes.decode_padded) == ["last", "last", "", "", ""]
    assert decode_forms(codes.decode_or_bracket) == [
        "first",
        "[14]",
        "first",
        "[1234]",
        "[]",
    ]


def test_enterprise_profile_supports_dutch_labels(spark):
    labels = [("Status", "AC", "FR", "Actif"), ("Status", "AC", "2", "Actief")]
    registry = make_registry(
        spark, DUTCH_LABELS, enterprises=[("1", "AC")], code_labels=labels
    )
    assert collect_tuples(enterprise_profile(registry), "status_label") == [("Actief",)]


def test_only_preferred_name_ranks_dutch_above_other_languages(spark):
    df = table(
        spark,
        "denominations",
        [("1", "3", "001", "De"), ("1", "2", "001", "Nl"), ("2", "1", "002", "Shop")],
    )
    assert collect_tuples(attributes.preferred_name(df)) == [
        ("1", "Nl", None),
        ("2", None, "Shop"),
    ]
    assert collect_tuples(attributes.primary_name(df)) == [("1", "De"), ("2", "Shop")]
    assert collect_tuples(attributes.name_in_language(df)) == [
        ("1", "N/A", "Nl"),
        ("2", "Shop", "N/A"),
    ]


def test_address_lines_omit_missing_fields(spark):
    addresses = [
        ("1", "SITE", "9000", "Gand"),
        ("1", "REGO", "1000", " ", "Brussel", "Rue Haute ", "Hoogstraat", "5", "B"),
        ("2", "POST", "4000"),
        ("3", None),
    ]
    assert collect_tuples(
        attributes.address_lines(table(spark, "addresses", addresses))
    ) == [
        ("1", "REGO", "Rue Haute 5 bte B, 1000 Brussel", "Rue Haute 5 1000 Brussel"),
        ("2", "POST", "4000", "4000"),
        ("3", None, "N/A", ""),
    ]


def test_dedup_activities_keeps_first_position_and_latest_comparable_version(spark):
    code_versions = [
        ("A", "2008"),
        ("B", "n.d."),
        ("A", "n.d."),
        ("B", "2025"),
        ("A", "2025"),
        ("A", "93"),
    ]
    df = table(
        spark,
        "activities",
        [("1", "001", version, code, "MAIN") for code, version in code_versions],
    )
    labels_df = table(
        spark,
        "code_labels",
        [("Nace2025", "A", "FR", "own"), ("NaceCode", "B", "FR", "general")],
    )
    rows = collect_tuples(
        dedup_activities(df, labels_df),
        "position",
        "nace_code",
        "nace_version",
        "nace_label",
    )
    assert rows == [(1, "A", "2025", "own"), (2, "B", "n.d.", "general")]


def test_cohort_includes_secondary_activities_and_null_forms_but_excludes_public_or_inactive_companies(
    spark,
):
    companies = [
        ("1", "AC", None),
        ("2", "AC", "014"),
        ("3", "AC", "416"),
        ("4", "ST", None),
        ("4", "AC", None),
    ]
    enterprises = [
        (number, status, None, None, form) for number, status, form in companies
    ]
    activities = [
        (number, "001", "2008", "55100", "SECO" if number == "1" else "MAIN")
        for number in "1234"
    ]
    cohort_df = build_sector_cohort(
        make_registry(spark, enterprises=enterprises, activities=activities)
    )
    assert collect_tuples(cohort_df) == [("1", "", []), ("2", "", ["55100"])]


def test_search_is_case_insensitive_and_accent_sensitive(spark):
    companies_df = make_df(
        spark,
        enterprise_number=["0401", "0402", "0503"],
        primary_name=["HÔTEL (A)", "Hotel A", "hôtel"],
    )

    def collect_matches(*queries, **options):
        return collect_tuples(
            search_enterprises(companies_df, queries, **options),
            "search_text",
            "enterprise_number",
        )

    assert collect_matches(" hôtel ", "h") == [(" hôtel ", "0401"), (" hôtel ", "0503")]
    assert collect_matches("04.0") == [("04.0", "0401"), ("04.0", "0402")]
    assert collect_matches("l (a)") == [("l (a)", "0402")]
    assert collect_matches("l (a)", literal=True) == [("l (a)", "0401")]
    assert collect_matches("tel", limit=1) == [("tel", "0401")]
