"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that the explicit broadcast helpers will ship to
#: every executor. Beyond it the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts the rows of ``df`` (one cheap job over a small input such
    as the scam registry). When the count exceeds ``max_rows`` the frame is
    returned unmarked and Spark plans an ordinary shuffle join, whose skewed
    partitions adaptive execution can split.
    ``known_rows`` is an upper bound proven elsewhere (for example ``k`` for a
    top-k result, or the size of a table the frame was filtered from); when
    given, no counting job runs.
    """
    rows = known_rows if known_rows is not None else df.count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df
