"""Data-quality checks on the registry and on the stored filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.entries import split_lines, entry_count
from firmlake.functions.identifiers import normalize_number
from firmlake.functions.text import fill_null
from firmlake.operators.filings import (
    METADATA_KEYS,
    account_column,
    has_account,
    is_filing_path,
    filter_filing_paths,
    original_content,
    with_entries,
    with_filing_key,
    with_deduplicated_entries,
)
from firmlake.operators.kpis import with_kpis
from firmlake.operators.registry import (
    COMPANY,
    COMPANY_TABLES,
    ENTITY,
    ENTITY_TABLES,
    Registry,
)
from firmlake.operators.reports import union_with_label

# Published totals are rounded, so they may differ from the sum of their components by this much.
TOLERANCE = 1


def _audit_table(df: DataFrame, key: str, parent_keys: DataFrame | None) -> DataFrame:
    """Return one row of integrity counts. Pre-aggregates by key so that hot keys do not skew the join."""
    distinct_rows = df.groupBy(*df.drop("line_no").columns).agg(
        F.count("*").alias("copies")
    )
    key_counts = distinct_rows.groupBy(F.col(key).alias("number")).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    key_col = F.col("number")
    row_count = F.col("rows")
    is_orphan = F.lit(False)
    if parent_keys is not None:
        key_counts = key_counts.join(
            parent_keys.toDF("parent").distinct(), key_col == F.col("parent"), "left"
        )
        is_orphan = key_col.isNotNull() & F.col("parent").isNull()
    return key_counts.agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(key_col.isNull(), row_count)).alias("blank_rows"),
        F.count(key_col).alias("distinct_numbers"),
        F.sum(F.when(is_orphan, row_count)).alias("orphan_rows"),
        F.sum(row_count - F.col("variants")).alias("repeated_rows"),
    ).fillna(0)


def registry_integrity_audit(registry: Registry) -> DataFrame:
    """Count null-key, orphaned and duplicate rows in each registry table."""
    companies = registry.enterprises.select(COMPANY)
    entities = companies.union(registry.establishments.select("establishment_number"))
    key_specs = {
        "enterprises": (COMPANY, None),
        **dict.fromkeys(COMPANY_TABLES, (COMPANY, companies)),
        **dict.fromkeys(ENTITY_TABLES, (ENTITY, entities)),
    }
    return union_with_label(
        "table_name",
        {
            name: _audit_table(registry.table(name), *spec)
            for name, spec in key_specs.items()
        },
    )


def validate_filings(files: DataFrame) -> DataFrame:
    """Validate each file's format, consistency with its path, and totals, listing failed checks in ``problems``."""
    account_codes = ("20/58", "10/49", "9906", "9905", "14P")
    assets, liabilities, accumulated, year_result, brought_forward = (
        F.col(account_column(code)) for code in account_codes
    )
    text_fields = {
        "stated_number": "Entity number",
        "period_end": METADATA_KEYS["period_end"],
    }
    checks = {
        "broken_line": F.size(F.array_remove(split_lines("body"), ""))
        > F.col("entry_count"),
        "repeated_key": F.col("entry_count") > F.size("final_entries"),
        "text_amount": has_account(with_amount=False),
        "no_amounts": ~has_account(with_amount=True),
        "wrong_number": normalize_number("stated_number") != F.col(COMPANY),
        "wrong_year": ~F.col("period_end").startswith(
            F.lpad(F.col("fiscal_year").cast("string"), 4, "0")
        ),
        "unbalanced": F.abs(assets - liabilities) > TOLERANCE,
        "carry_forward": F.abs(
            accumulated - year_result - F.zeroifnull(brought_forward)
        )
        > TOLERANCE,
    }
    problems = (
        F.when(~is_filing_path(), F.lit(["stray_path"]))
        .when(F.col("entry_count") == 0, F.lit(["unreadable"]))
        .otherwise(
            F.array_compact(
                F.array(*[F.when(failed, name) for name, failed in checks.items()])
            )
        )
    )
    parsed = with_deduplicated_entries(
        with_entries(with_filing_key(files), text_fields, account_codes)
    )
    return parsed.select("file_path", problems.alias("problems")).withColumn(
        "is_clean", F.size("problems") == 0
    )


def filing_coverage(
    companies: DataFrame, files: DataFrame, missing: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Report whether the accounts for each company and year are stored, available to fetch or nonexistent."""
    keys = [COMPANY, "fiscal_year"]
    stored = with_deduplicated_entries(filter_filing_paths(files)).select(
        *keys,
        (F.col("entry_count") > 0).alias("readable"),
        has_account(with_amount=True).alias("has_figures")
    )
    # Union in the missing filings with null flags so that stored and missing filings are counted in one shuffle.
    filings = stored.unionByName(
        missing.select(*keys), allowMissingColumns=True
    ).filter(F.col("fiscal_year").isin(*years))
    counts = filings.groupBy(*keys).agg(
        F.count("readable").alias("stored_filings"),
        F.count_if(F.col("readable").isNull()).alias("missing_count"),
        F.bool_or("readable").alias("readable"),
        F.bool_or("has_figures").alias("has_figures"),
    )
    coverage = (
        F.when(F.col("has_figures"), "figures")
        .when(F.col("readable"), "no_amounts")
        .when(F.col("stored_filings") > 0, "unreadable")
        .when(F.col("missing_count") > 0, "to_fetch")
        .otherwise("none")
    )
    company_years = companies.select(
        COMPANY, F.explode(F.lit(list(years))).alias("fiscal_year")
    )
    joined = company_years.join(counts, keys, "left").fillna(0)
    return joined.select(
        *keys, "stored_filings", "missing_count", coverage.alias("coverage")
    )


def filing_encoding_audit(filings: DataFrame) -> DataFrame:
    """Report the invalid UTF-8 byte count of each filing in the lake table, with KPIs from its remaining content."""
    size = F.length(original_content()).cast("bigint")
    metrics = {
        "size_bytes": size,
        "dropped_bytes": size - F.octet_length("body"),
        "entry_count": entry_count("body"),
    }
    name = F.when(F.col("entry_count") > 0, fill_null("entity_name", "")).alias(
        "entity_name"
    )
    kpis = with_kpis(filings.withColumns(metrics))
    return kpis.select(
        "file_path",
        *metrics,
        name,
        "revenue",
        "ebitda",
        "net_result",
        "equity",
        "financial_debt"
    )
