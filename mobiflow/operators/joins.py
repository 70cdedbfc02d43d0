"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined by shuffle instead of
# being copied to every executor.  The driver holds several copies of a table
# while it sends it out, about a hundred bytes a row each.
BROADCAST_ROW_LIMIT = 250_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count.

    The count runs on the (small) dimension, not on the facts it joins; above
    the limit the plain DataFrame is returned and the planner shuffles both
    sides (adaptive execution may still switch strategies at runtime).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
