"""Several whole-table aggregates as one uncorrelated scalar subquery.

Each ``DataFrame.scalar()`` is its own subquery; two of them over the same
input prune it differently and so do not share its shuffles. Computing all
figures in one struct keeps a single subquery over the same columns as the
main query, whose exchanges Spark can then reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(df: DataFrame, **aggregates: Column) -> dict[str, Column]:
    """Columns holding the given global aggregates of ``df`` (evaluated once)."""
    row = df.select(F.struct(*[agg.alias(name) for name, agg in aggregates.items()])).scalar()
    return {name: row.getField(name) for name in aggregates}
