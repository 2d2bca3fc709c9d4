"""Broadcasts that are checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` marked for a broadcast join if there are at most ``most`` of them.

    Larger tables are returned as they are and join by a shuffle. Give stored
    rows of a few numbers each: they are counted first.
    """
    few = rows.limit(most + 1).count() <= most
    return F.broadcast(rows) if few else rows
