"""Reduce repeated deliveries to one row per key.

Copies of a sale line repeat every column but their arrival time, so the kept
row is the copy with the earliest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.sizing import spread_by


def first_delivery(df: DataFrame, key: str = "sales_id", order: str = "loaded_at",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order``, columns as given.

    Written as ``row_number() = 1`` over the key so that Spark prunes unused
    columns through it. The rows are hash-partitioned on the key first, so the
    one shuffle happens before any sorting: repeats are rare, and a map-side
    group limit would sort every input row only to drop a few. A window
    partition holds only the copies of one key, and a task sorts a bounded
    number of rows.
    """
    cols = columns or df.columns
    rn = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last()))
    return spread_by(df, key).withColumn("_copy", rn).where(F.col("_copy") == 1).select(*cols)


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    ranked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return ranked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
