"""Split records into periods before and after a cutover date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# First day of the newer period. Jobs can override it.
DEFAULT_CUTOVER = "2024-07-01"


def is_before_cutover(cutover: str) -> Column:
    """Return true for rows recorded before ``cutover``. A null timestamp counts as newer."""
    return coalesce(col("recorded_at") < lit(cutover).cast("timestamp_ntz"), lit(False))
