"""Join helpers that only broadcast what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by these helpers.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``), so a
    large input costs only that many rows. Beyond the limit the frame is
    returned as it is and Spark picks a shuffle join, AQE re-planning at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A month spine has one row per distinct calendar month, and a date column can
# only hold the months of years 1 to 9999, so it never exceeds this many rows
# however much data there is (about 3 MB as month, index and next month).
MAX_SPINE_ROWS = 12 * 9999 + 1


def broadcast_spine(spine: DataFrame) -> DataFrame:
    """Broadcast a month spine; its size is bounded by the date type (``MAX_SPINE_ROWS``), not by the data."""
    return F.broadcast(spine)
