"""Predefined reports over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job do so in a new
lake in the shared checkpoint directory, and return the job's stored output.
"""

from datetime import UTC, datetime

# Default run timestamp for report rows, fixed so that results are reproducible.
RUN_TIME = datetime(2027, 1, 1, 6, tzinfo=UTC)

# Default fiscal years covered by reports.
REPORT_YEARS = tuple(range(2021, 2026))
