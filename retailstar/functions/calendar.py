"""The calendar dimension and sale-day helpers.

A fact's ``date_key`` is valid when it is a real yyyymmdd day of the
calendar. ``sale_day`` decides that with one expression (integer arithmetic and
a range check), which is exactly a join to the generated calendar but needs no
join, no broadcast and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import model


def build_dim_date(spark: SparkSession, start: str = model.CALENDAR_START,
                   days: int = model.CALENDAR_DAYS) -> DataFrame:
    """Gap-free calendar of ``days`` days from ``start`` with a yyyymmdd key."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("full_date"))
        .select(
            (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
            .cast("int").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.dayofmonth("full_date").alias("day"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
        )
    )


def sale_day(date_key: str | Column = "date_key", start: str = model.CALENDAR_START,
             end: str = model.CALENDAR_END) -> Column:
    """The calendar date of a yyyymmdd key, or NULL when it is no calendar day.

    Integer arithmetic only: the key must lie between the first and last
    calendar keys, its month must be 1-12 and its day must not roll over into
    the next month.
    """
    k = F.col(date_key) if isinstance(date_key, str) else date_key
    lo = int(start.replace("-", ""))
    hi = int(end.replace("-", ""))
    year = (k / 10000).cast("int")
    month = ((k / 100).cast("int") % 100).cast("int")
    day = (k % 100).cast("int")
    in_range = k.between(lo, hi) & month.between(1, 12) & (day >= 1)
    d = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(in_range, F.when(F.month(d) == month, d))


def with_sale_day(df: DataFrame, spark: SparkSession | None = None, how: str = "inner") -> DataFrame:
    """Attach ``full_date`` from ``date_key``; the inner form drops invalid days."""
    out = df.withColumn("full_date", sale_day("date_key"))
    return out.where(F.col("full_date").isNotNull()) if how == "inner" else out


def month_start(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")


def month_index(date_col: str | Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(c) * 12 + F.month(c) - 1


def day_number(date_col: str | Column) -> Column:
    """Days since 1970-01-01, for calendar-day window ranges."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c)
