"""What the raw deliveries hold and how late they come: a column profile, and revenue by month of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import model
from retailstar.functions import measures
from retailstar.functions.measures import ratio
from retailstar.operators.dedupe import first_delivery
from retailstar.plans.star import Star, with_prelude
from retailstar.sources.tables import TableStore

PROFILE = T.StructType([
    T.StructField("tbl", T.StringType()),
    T.StructField("col", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
    T.StructField("padded_count", T.LongType()),
])
#: Columns with an estimate below this many distinct values are counted exactly.
FEW_VALUES = 128


def _as_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DecimalType):
        return value.cast("decimal(38,2)").cast("string")
    text = value.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        # Spark leaves out trailing zeros of the fraction.
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return text


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values, range and values with spaces around them.

    One scan takes all figures, distinct values from sketches. A second one reads only the columns with few values
    and counts those exactly. An empty table has zero counts and no range.
    """
    fields = table.schema.fields
    sketched = [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f"`{f.name}`").cast("string"), 14)).alias(f"distinct_{i}") for i, f in enumerate(fields)]
    figures = [F.count("*").alias("row_count")]
    for i, f in enumerate(fields):
        value = F.col(f"`{f.name}`")
        padded = F.count_if(value.startswith(" ") | value.endswith(" ")) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")
        figures += [
            F.count_if(value.isNull()).alias(f"null_{i}"), _as_text(F.min(value), f.dataType).alias(f"min_{i}"),
            _as_text(F.max(value), f.dataType).alias(f"max_{i}"), padded.alias(f"padded_{i}"),
        ]
    found = table.agg(*figures, *sketched).first().asDict()
    few = [i for i in range(len(fields)) if (found[f"distinct_{i}"] or 0) < FEW_VALUES]
    if few:
        sets = (F.size(F.collect_set(F.col(f"`{fields[i].name}`"))).alias(f"distinct_{i}") for i in few)
        found |= table.agg(*sets).first().asDict()
    return table.sparkSession.createDataFrame([
        (name, f.name.lower(), found["row_count"], *(found[f"{figure}_{i}"] for figure in ("null", "distinct", "min", "max", "padded")))
        for i, f in enumerate(fields)
    ], PROFILE)


def write_profile(tables: dict[str, DataFrame], store: TableStore, name: str = "column_profile") -> DataFrame:
    """Profile all ``tables`` and commit the result as one table; returns the committed table."""
    profile = None
    for table, rows in tables.items():
        part = profile_table(table, rows)
        profile = part if profile is None else profile.unionByName(part)
    store.commit(name, profile.coalesce(1))
    return store.read_latest(name, PROFILE)


def revenue_by_arrival_month(star: Star, delivered: DataFrame) -> DataFrame:
    """How the revenue of each sale month grew with the months in which its lines arrived.

    A line arrives with its first delivery. ``known_revenue`` is what was known of the sale month by the end of the
    arrival month, ``known_share`` its share of all that is known today (null if that is zero). The fact is shuffled once
    to find first deliveries; the running totals cover only pairs of months.
    """
    columns = [*(f.name for f in model.FACT_SALES.fields), "loaded_at"]
    sales = first_delivery(delivered, columns=columns)
    lines = star.with_day(sales).join(star.stores.select("store_key"), "store_key").join(star.dim_product.select("product_key"), "product_key")
    months = lines.groupBy(
        F.trunc("full_date", "month").alias("sale_month"), F.trunc(F.to_date("loaded_at"), "month").alias("arrival_month")
    ).agg(F.count("*").alias("lines"), F.sum(F.coalesce(measures.revenue(), F.lit(0))).cast("decimal(35,2)").alias("revenue"))
    month = Window.partitionBy("sale_month")
    so_far = month.orderBy(F.col("arrival_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    known = months.withColumns({"known_revenue": F.sum("revenue").over(so_far).cast("decimal(38,2)"), "_all": F.sum("revenue").over(month)})
    return known.select("sale_month", "arrival_month", "lines", "revenue", "known_revenue", ratio(F.col("known_revenue"), F.col("_all")).alias("known_share"))


REVENUE_BY_ARRIVAL_MONTH_SQL = with_prelude("""
WITH m AS (
  SELECT CAST(date_trunc('month', l.full_date) AS DATE) AS sale_month, CAST(date_trunc('month', s.loaded_at) AS DATE) AS arrival_month,
         count(*) AS lines, CAST(sum(coalesce(l.revenue, 0)) AS DECIMAL(35,2)) AS revenue
  FROM lines l JOIN sales s ON l.sales_id = s.sales_id GROUP BY 1, 2),
k AS (
  SELECT *, CAST(sum(revenue) OVER (PARTITION BY sale_month ORDER BY arrival_month) AS DECIMAL(38,2)) AS known_revenue,
         sum(revenue) OVER (PARTITION BY sale_month) AS total FROM m)
SELECT sale_month, arrival_month, lines, revenue, known_revenue,
       CASE WHEN total <> 0 THEN CAST(known_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS known_share FROM k
""")
