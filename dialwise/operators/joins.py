"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_checked(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only when it has at most ``max_rows`` rows.

    Beyond the bound the DataFrame is returned unchanged, so the join falls
    back to a shuffle join (which adaptive execution may still turn into a
    broadcast once it has measured the real size).
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
