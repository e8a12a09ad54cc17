"""Joining whole texts with what was found about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that may go to every task; some tens of bytes each.
BROADCAST_ROWS = 500_000


def small_side(rows: DataFrame, size: int | None = None) -> DataFrame:
    """``rows`` for a join with texts: sent to every task when there are few,
    so that texts stay where they are; otherwise both sides are shuffled.

    ``rows`` must be stored already, as they are counted here.  ``size`` gives
    their weight in rows when they hold lists.
    """
    count = rows.count() if size is None else size
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows
