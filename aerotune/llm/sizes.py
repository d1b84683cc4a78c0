"""Choosing a join by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``narrow`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For tables of short rows that are already written or checkpointed, so that
    counting them is cheap. A larger table is joined by a shuffle.
    """
    small = narrow.limit(rows + 1).count() <= rows
    return F.broadcast(narrow) if small else narrow
