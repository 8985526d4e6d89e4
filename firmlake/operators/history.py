"""Conversion between flat filing rows and nested financial history documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.operators.kpis import (
    BALANCE_COLUMNS,
    METADATA_COLUMNS,
    INCOME_COLUMNS,
    RATIOS,
)
from firmlake.operators.registry import COMPANY

_FILING_METADATA_FIELDS = ("fiscal_year", "reference", *METADATA_COLUMNS)


def financial_history(kpis: DataFrame, **audit_columns: Column) -> DataFrame:
    """Build one document per company with ``audit_columns`` (literals or aggregates) and a ``years`` array.

    ``years`` contains every filing in descending fiscal year order, with its ratios in a nested struct.
    """
    filing = F.struct(
        *_FILING_METADATA_FIELDS,
        *INCOME_COLUMNS,
        *BALANCE_COLUMNS,
        F.struct(*RATIOS).alias("ratios")
    )
    years = collect_ordered_list(filing, -F.col("fiscal_year"), "reference").alias(
        "years"
    )
    return kpis.groupBy(COMPANY).agg(
        *[column.alias(name) for name, column in audit_columns.items()], years
    )


def history_filings(history: DataFrame) -> DataFrame:
    """Flatten :func:`financial_history` documents into one row per filing, keeping the audit columns."""
    filings = history.select("*", F.inline("years")).drop("years")
    return filings.select("*", "ratios.*").drop("ratios")


def split_history_arrays(history: DataFrame) -> DataFrame:
    """Split ``years`` into four parallel arrays: ``years`` (metadata), ``income``, ``balance`` and ``ratios``."""

    def select_fields(fields: tuple[str, ...]) -> Column:
        return F.transform(
            "years",
            lambda filing: F.struct(*[filing[field].alias(field) for field in fields]),
        )

    return history.withColumns(
        {
            "years": select_fields(_FILING_METADATA_FIELDS),
            "income": select_fields(INCOME_COLUMNS),
            "balance": select_fields(BALANCE_COLUMNS),
            "ratios": F.col("years.ratios"),
        }
    )
