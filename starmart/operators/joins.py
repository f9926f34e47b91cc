"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code tables and catalog intervals are small by nature; this bound is what a
# broadcast may hold before the plan falls back to a shuffled join.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a large
    input.  Above the bound the DataFrame is returned unchanged and Spark plans a
    shuffled join (with adaptive skew handling) instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
