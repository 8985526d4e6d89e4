"""Deposits, the sets of annual accounts on offer, and which of them still have to be stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json_bodies import JsonListSpec
from firmlake.functions.text import is_full_match, fill_null
from firmlake.operators.filings import FILING_KEY
from firmlake.operators.merges import anti_join, semi_join
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY
from firmlake.operators.responses import (
    get_latest_responses,
    filter_by_source,
    get_successful_responses,
    is_successful,
    explode_with_position,
    with_records,
)

FIRST_YEAR = 2021

# Maps each string column of a deposit to its source JSON field.
DEPOSIT_FIELDS = {
    "deposit_id": "id",
    "reference": "reference",
    "listed_number": "enterpriseNumber",
    "period_end_year": "periodEndDateYear",
    "period_end_date": "periodEndDate",
    "deposit_date": "depositDate",
}
LISTING_SCHEMA = JsonListSpec(
    ["content"],
    list(DEPOSIT_FIELDS.values()),
    ["migration"],
    ["totalElements", "totalPages"],
)


def parse_listings(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse responses into listings with a possibly empty ``deposits`` array, dropping invalid responses."""
    deposits_schema = (
        "array<struct<"
        + "".join(f"{column}:string," for column in DEPOSIT_FIELDS)
        + "migrated:boolean>>"
    )
    return (
        with_records(responses, LISTING_SCHEMA)
        .dropna(subset="records")
        .select(
            COMPANY,
            *passthrough_columns,
            F.col("records").cast(deposits_schema).alias("deposits"),
            F.col("totalElements").alias("total_elements"),
            F.col("totalPages").alias("total_pages"),
        )
    )


def get_latest_listings(payloads: DataFrame) -> DataFrame:
    """Return one row per company whose latest deposit listing is valid."""
    return parse_listings(get_successful_responses(payloads, "deposits"))


def extract_deposits(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per deposit, keeping the other listing columns."""
    passthrough_columns = [
        column for column in listings.columns if column not in (COMPANY, "deposits")
    ]
    return explode_with_position(listings, "deposits", *passthrough_columns).select(
        COMPANY, "position", "item.*", *passthrough_columns
    )


def _downloadable_deposits(min_year: int) -> Column:
    """Return a listing's downloadable deposits as (``position``, ``deposit_id``, ``filing``) structs."""

    def parse_deposit(deposit: Column, index: Column) -> Column:
        raw_year = fill_null(deposit["period_end_year"], "")
        year = F.when(
            raw_year.isin("", "0"), F.substring(deposit["period_end_date"], 1, 4)
        ).otherwise(raw_year)
        filing = F.struct(
            F.when(is_full_match(year, "[0-9]{4}"), year.try_cast("int")).alias(
                "fiscal_year"
            ),
            F.coalesce(deposit["reference"], deposit["deposit_id"]).alias("reference"),
        )
        fields = (
            (index + 1).alias("position"),
            deposit["deposit_id"].alias("deposit_id"),
            filing.alias("filing"),
        )
        return F.when(~deposit["migrated"], F.struct(*fields))

    def is_eligible(deposit: Column) -> Column:
        return (deposit["filing"]["fiscal_year"] >= min_year) & deposit["filing"][
            "reference"
        ].isNotNull()

    return F.filter(F.transform("deposits", parse_deposit), is_eligible)


def get_eligible_deposits(listings: DataFrame, min_year: int = FIRST_YEAR) -> DataFrame:
    """Return the deposits that can be downloaded as filings, each with its target ``file_path``.

    Migrated deposits are excluded because they are PDF-only. A missing year falls back to the year
    of the period end date, and a missing reference falls back to the deposit ID.
    """
    deposits = (
        listings.select(COMPANY, F.inline(_downloadable_deposits(min_year)))
        .select("*", "filing.*")
        .drop("filing")
    )
    return deposits.withColumn(
        "file_path", F.concat(F.concat_ws("/", *FILING_KEY), F.lit(".csv"))
    )


def get_latest_deposits(listings: DataFrame, n: int = 10) -> DataFrame:
    """Return each company's ``n`` latest deposits and a count of the rest, sorting within each listing's array."""
    sortable_deposits = F.transform(
        "deposits",
        lambda deposit, index: F.struct(
            deposit["period_end_date"],
            deposit["deposit_date"],
            -index,
            deposit.alias("deposit"),
        ),
    )
    remaining_count = F.greatest(F.size("deposits") - n, F.lit(0)).cast("bigint")
    latest_deposits = F.slice(F.sort_array(sortable_deposits, asc=False), 1, n)[
        "deposit"
    ]
    return explode_with_position(
        listings.withColumn("remaining_count", remaining_count),
        latest_deposits,
        "remaining_count",
    ).select(
        COMPANY,
        F.col("position").alias("recency"),
        "item.deposit_id",
        "item.reference",
        "item.period_end_date",
        "item.deposit_date",
        "remaining_count",
    )


def find_missing_filings(
    eligible_deposits: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Return eligible deposits whose path is not in ``stored_files``, deduplicated by path."""
    deduplicated = first_per_key(eligible_deposits, ["file_path"], "position", COMPANY)
    return anti_join(deduplicated, stored_files, ["file_path"]).select(
        "file_path", *FILING_KEY, "deposit_id"
    )


def with_downloads(deposits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add each deposit's latest filing download response, or nulls if it was never requested."""
    downloads = get_latest_responses(payloads, "filing_csv").select(
        COMPANY,
        F.col("resource_id").alias("deposit_id"),
        "payload_id",
        "http_status",
        "body",
    )
    return deposits.join(downloads, [COMPANY, "deposit_id"], "left")


def count_stored_filings(
    eligible_deposits: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Count each company's eligible deposits that are already stored, as ``held_count``."""
    stored_deposits = semi_join(eligible_deposits, stored_files, ["file_path"])
    return stored_deposits.groupBy(COMPANY).agg(
        F.count("*").cast("int").alias("held_count")
    )


def detect_new_deposits(
    recorded_counts: DataFrame, eligible_deposits: DataFrame
) -> DataFrame:
    """Return companies that now have more eligible deposits than their recorded ``filings_count``."""
    current_counts = eligible_deposits.groupBy(COMPANY).agg(
        F.count("*").alias("live_count")
    )
    joined = recorded_counts.select(COMPANY, "filings_count").join(
        current_counts, COMPANY
    )
    return joined.withColumn(
        "new_count", F.col("live_count") - F.col("filings_count")
    ).filter("new_count > 0")


def offered_filings(payloads: DataFrame) -> DataFrame:
    """Return every eligible filing in any current or historical listing. Also supports streaming input.

    ``sightings`` counts responses, so duplicates within one listing count once.
    """
    listings = parse_listings(
        filter_by_source(payloads, "deposits").filter(is_successful()), "fetched_at"
    )
    occurrences = listings.select(
        COMPANY,
        "fetched_at",
        F.inline(F.array_distinct(_downloadable_deposits(FIRST_YEAR)["filing"])),
    )
    return occurrences.groupBy(*FILING_KEY).agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count("*").alias("sightings"),
    )
