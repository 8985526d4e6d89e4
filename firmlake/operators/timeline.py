"""Combine events from all sources into a chronological timeline per company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.dates import parse_iso_date, to_iso_date_string
from firmlake.functions.lists import with_pushdown_barrier
from firmlake.functions.text import fill_null
from firmlake.operators import deposits, pages, statutes
from firmlake.operators.merges import attach
from firmlake.operators.ranking import with_running_aggregates
from firmlake.operators.registry import COMPANY, ESTABLISHMENT, Registry
from firmlake.operators.reports import union_with_label
from firmlake.scratch import materialize

START = "start"

_EVENT_COLUMNS = ("event_date", "event_type", "detail")


def company_events(registry: Registry, payloads: DataFrame) -> DataFrame:
    """Extract deduplicated company events from the registry and the fetched responses.

    Each event has an ``event_type``, an ``event_date`` and a ``detail``, which is empty if unknown. Events with an
    invalid date or an unknown enterprise number are dropped.
    """
    sources = {
        START: (registry.companies, "start_date", "juridical_form"),
        "establishment": (registry.establishments, "start_date", ESTABLISHMENT),
        "deposit": (
            deposits.extract_deposits(deposits.get_latest_listings(payloads)),
            "deposit_date",
            "reference",
        ),
        "deed": (statutes.extract_statutes(payloads), "deed_date", "document_id"),
        "notice": (
            pages.extract_publications(payloads),
            "published_on",
            "notice_number",
        ),
        "officer": (
            pages.extract_officers_by_heading(payloads),
            "since",
            "officer_name",
        ),
        "link": (pages.extract_entity_links(payloads), "since", "linked_entity"),
    }
    events_by_type = {
        event_type: df.select(
            COMPANY,
            F.col(date_column).alias("event_date"),
            fill_null(detail_column, "").alias("detail"),
        )
        for event_type, (df, date_column, detail_column) in sources.items()
    }
    normalized_events = union_with_label("event_type", events_by_type).withColumn(
        "event_date", with_pushdown_barrier(to_iso_date_string("event_date"))
    )
    parsed_events = normalized_events.withColumn(
        "event_date", parse_iso_date(F.col("event_date"))
    ).dropna()
    return attach(
        parsed_events, registry.enterprises.select(COMPANY), [COMPANY], "left_semi"
    ).distinct()


def build_company_timeline(events: DataFrame) -> DataFrame:
    """Assign each company's distinct events a ``position`` by date, type and detail. Scales to any group size.

    ``days_since_previous`` is null for the first event. ``before_start`` flags events that precede the company's start
    date, which suggests an incorrect date or a predecessor company; it is null if the start date is unknown.
    """
    event_date = F.col("event_date")
    measures = {
        "events": F.lit(1),
        "date": event_date,
        "start": F.when(F.col("event_type") == START, event_date),
    }
    ranked = with_running_aggregates(
        materialize(events, "company-events"),
        [COMPANY],
        _EVENT_COLUMNS,
        measures,
        peaks=("date", "start"),
    )
    return ranked.select(
        COMPANY,
        (F.zeroifnull("events_before") + 1).cast("int").alias("position"),
        *_EVENT_COLUMNS,
        F.datediff(event_date, "date_before").alias("days_since_previous"),
        (event_date < F.col("start_total")).alias("before_start"),
    )
