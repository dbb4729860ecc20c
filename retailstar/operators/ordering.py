"""Whole-table orderings without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These operators number rows, accumulate running sums and rank within groups
over a range-partitioned table instead:

1. ``repartitionByRange`` on the total order spreads rows over partitions whose
   key ranges are themselves ordered;
2. each partition numbers and sums its own rows;
3. per-partition row counts and sums (one row per partition, a bound set by the
   partition count, never by the data) are turned into offsets and broadcast
   back.

The order must be total (end it with a unique column) for positions to be
deterministic; equal keys always land in the same range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.tables import materialize

_PID = "_range_part"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_running(df: DataFrame, order: list[Column], sums: list[str] = (),
                   row_number: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``row_number`` in ``order`` and ``running_<col>`` inclusive running sums.

    The range-partitioned, locally numbered rows are written once to the
    shared folder: range bounds come from sampling, so two computations of
    the same partitioning could disagree when the input comes from a shuffle
    (its row order varies); counting partitions and numbering rows from one
    written copy keeps them consistent, also after a lost executor, and keeps
    the plan of later steps short.
    """
    n = _partitions(df, num_partitions)
    staged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_mono", F.monotonically_increasing_id()) \
        .withColumn(_PID, F.spark_partition_id())
    staged = staged.withColumn("_local_rn", F.col("_mono") - F.shiftleft(F.col(_PID).cast("long"), 33) + 1) \
        .drop("_mono")
    staged = materialize(staged, "global_order")
    local = staged
    if sums:
        frame = Window.partitionBy(_PID).orderBy("_local_rn").rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
        for c in sums:
            local = local.withColumn(f"_local_{c}", F.sum(c).over(frame))

    per_part = staged.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_part_rows"), *[F.sum(c).alias(f"_part_{c}") for c in sums]
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PID,
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_off_rows"),
        *[F.sum(f"_part_{c}").over(before).alias(f"_off_{c}") for c in sums],
    )
    joined = local.join(F.broadcast(offsets), _PID)
    out = joined.withColumn(row_number, (F.col("_off_rows") + F.col("_local_rn")).cast("long"))
    for c in sums:
        out = out.withColumn(
            f"running_{c}",
            F.when(F.col(f"_off_{c}").isNull(), F.col(f"_local_{c}"))
            .otherwise(F.col(f"_off_{c}") + F.coalesce(F.col(f"_local_{c}"), F.lit(0))),
        )
    return out.drop(_PID, "_local_rn", "_off_rows", *[f"_local_{c}" for c in sums],
                    *[f"_off_{c}" for c in sums])


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def rank_within(df: DataFrame, groups: list[str], value: str, tiebreak: list[str],
                descending: bool = True, name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` of ``value`` within ``groups`` (NULL values rank last).

    Rank = 1 + rows of the group ordered strictly before the row's value, read
    off global positions: first position of the row's (group, value) minus the
    first position of its group, plus one. Groups may hold any number of rows.
    """
    v = F.col(value)
    vorder = v.desc_nulls_last() if descending else v.asc_nulls_last()
    order = [F.col(g).asc_nulls_last() for g in groups] + [vorder] + \
            [F.col(t).asc_nulls_last() for t in tiebreak]
    numbered = global_running(df, order, row_number="_pos", num_partitions=num_partitions)
    group_first = numbered.groupBy(*groups).agg(F.min("_pos").alias("_group_first"))
    tie_first = numbered.groupBy(*groups, value).agg(F.min("_pos").alias("_tie_first"))
    out = _null_safe_join(numbered, tie_first, groups + [value])
    out = _null_safe_join(out, group_first, groups)
    return out.withColumn(name, (F.col("_tie_first") - F.col("_group_first") + 1).cast("int")) \
        .drop("_pos", "_tie_first", "_group_first")


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position among ``total`` rows, as SQL NTILE.

    Bucket sizes differ by at most one and the larger buckets come first.
    """
    q = F.floor(total / buckets)
    r = total % buckets
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((position - big - 1) / q) + 1).cast("int")
