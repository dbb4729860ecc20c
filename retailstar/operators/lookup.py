"""Look up rows by a key that many rows lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(rows: DataFrame, table: DataFrame, key: str, spread: str, others: list[str] | None = None) -> DataFrame:
    """Left join of ``rows`` to ``table`` on ``key`` and ``others``.

    Rows without a key match nothing. In a plain outer join they would all be
    sent to one task; here the number in column ``spread`` deals them out.
    """
    apart = F.when(F.col(key).isNull(), F.col(spread)).otherwise(F.lit(0))
    joined = rows.withColumn("_apart", F.coalesce(apart, F.lit(0)).cast("long")).join(
        table.withColumn("_apart", F.lit(0).cast("long")), [key, *(others or []), "_apart"], "left")
    return joined.select(*rows.columns, *[c for c in table.columns if c not in (key, *(others or []))])
