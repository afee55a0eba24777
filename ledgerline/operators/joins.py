"""Broadcasts with a checked size.

A side is broadcast only when its row count is known to be under a limit;
otherwise the join is left to Spark (a shuffle join, which adaptive execution
may still turn into a broadcast or split when skewed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a small side (file lists, per-file ranks, lookups) may have to be broadcast.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, rows: int | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows.

    ``rows`` is the known row count (e.g. of a frame built from a Python list);
    when it is not given the rows are counted, which runs a small job.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df
