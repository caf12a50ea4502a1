"""Joins of a large table with a side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000      # most rows of one to three numbers that are broadcast


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a written table if it has at most ``max_rows`` rows, else leave the join to Spark.

    The rows of the other side then stay where they are; beyond the limit
    both sides are shuffled, with the same result.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
