"""Choose how rows are spread over tasks by their number.

Broadcast a join side only when its size is proven small.

``broadcast_if_small`` counts at most ``max_rows + 1`` rows of the side (the
limit stops the scan early on a large table). Within the bound the side is
broadcast; beyond it the side is returned unhinted and Spark keeps its
shuffled join, with adaptive execution still free to broadcast it at run time
if it turns out small after filtering.

``spread_by`` shuffles rows by a key over a number of partitions that grows
with the table, so a task sorts or counts a bounded number of rows whatever
the session's number of shuffle partitions is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference dimensions (stores, promotions) hold a few thousand rows; a
# broadcast of this many narrow rows is a few megabytes per executor.
REFERENCE_DIMENSION_ROWS = 200_000
# Rows of a shuffled fact table in one task: a few hundred megabytes while they are sorted.
TASK_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = REFERENCE_DIMENSION_ROWS) -> DataFrame:
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_by(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` shuffled by ``key``, about ``task_rows`` rows to a partition at most.

    ``df`` is counted, which for a stored table reads no more than its footers.
    Up to ``task_rows`` rows, the session's settings decide.
    """
    rows = df.count()
    if rows <= task_rows:
        return df.repartition(key)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(-(-rows // task_rows), min(usual, 10 * rows // task_rows)), key)
