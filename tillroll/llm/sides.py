"""Joins whose smaller side is sent to the executors only after it was counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that are sent to every executor at most, about 50 MB.
SENT_AT_MOST = 2_000_000


def counted_side(stored: DataFrame) -> DataFrame:
    """``stored`` for use in a join: broadcast if it is small, else left to a shuffled join.

    Counting reads stored data, so pass a written table of narrow rows.
    """
    return F.broadcast(stored) if stored.count() <= SENT_AT_MOST else stored
