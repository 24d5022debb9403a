"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger inputs go through a shuffle join.

    The count is one scalar action on a small dimension.  Large inputs are
    returned unchanged, leaving the choice to adaptive execution, which may
    still convert the join at run time from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
