"""Monitor the stream of fetched responses.

Both jobs are streaming aggregations: Spark keeps the running aggregates in its checkpointed state,
which counts each response exactly once across restarts, and the changed groups are upserted. There
is no watermark, because late responses must not be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators.deposits import offered_filings
from firmlake.operators.responses import fetch_health
from firmlake.sources.lake import Lake
from firmlake.streaming.runner import start


def stream_new_deposits(
    lake: Lake, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per eligible filing ever offered, recording when and how often it was seen."""
    return start(
        offered_filings(payloads),
        lake.checkpoint("offered_filings"),
        lake.offered_filings.upsert,
        every,
    )


def stream_fetch_health(
    lake: Lake, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly fetch health metrics for each source."""
    return start(
        fetch_health(payloads),
        lake.checkpoint("health"),
        lake.fetch_health.upsert,
        every,
    )
