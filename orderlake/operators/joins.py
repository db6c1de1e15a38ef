"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows. Dimension and
# selection tables are narrow, so this stays well inside executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def checked_broadcast(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Persist a lookup side, count it, and mark it for broadcast only when it is small.

    Beyond the limit the side is returned unmarked, so the planner uses a shuffle join
    (with AQE's skew handling) instead of shipping a large table to every executor.
    """
    side = side.persist(StorageLevel.MEMORY_AND_DISK)
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side

