"""Join helpers that decide broadcast versus shuffle from a measured size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, shipped whole to every executor.  Dimension rows
# here are a key, a name and an id (well under 100 bytes), so this bounds a
# broadcast to a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when counted small.

    The dimension is persisted and counted first.  Under the limit it is
    broadcast, so a hot key on the fact side (one brand holding a third of
    the rows) never lands in one task.  Over the limit the join shuffles both
    sides, and adaptive execution splits skewed partitions.
    """
    dim = dim.persist(StorageLevel.MEMORY_AND_DISK)
    rows = dim.count()
    if rows <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
