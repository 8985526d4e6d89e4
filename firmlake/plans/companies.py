"""Maintain the company table and the officer cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.changes import with_upsert_outcome
from firmlake.operators.merges import anti_join
from firmlake.operators.pages import get_earliest_officer_lists
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY, Registry
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake


def overwrite_companies(lake: Lake, registry: Registry) -> None:
    """Overwrite the company table from a full registry snapshot."""
    lake.companies.replace(registry.companies.replace("", None))


def upsert_companies(lake: Lake, records: DataFrame) -> DataFrame:
    """Upsert enterprise records from a later extract into the company table, without deleting any rows.

    The first record per enterprise number replaces the entire existing row. Returns the ``outcome`` for each
    incoming number: ``inserted``, ``updated`` or ``unchanged``. Unchanged rows are not rewritten.
    """
    existing = lake.companies.read()
    incoming = (
        first_per_key(records, [COMPANY], "line_no")
        .select(existing.columns)
        .replace("", None)
    )
    changes = materialize(with_upsert_outcome(incoming, existing), "company-changes")
    lake.companies.upsert(
        changes.filter(F.col("outcome") != "unchanged").drop("outcome")
    )
    return changes.select(COMPANY, "outcome")


def merge_officers(lake: Lake, payloads: DataFrame) -> None:
    """Cache the earliest officer list in a batch of responses for each company that is not yet cached.

    Cached lists are never updated, so pages for those companies are filtered out before parsing.
    """
    if lake.officers.exists():
        payloads = anti_join(payloads, lake.officers.read(), [COMPANY])
    lake.officers.insert_absent(get_earliest_officer_lists(payloads))
