"""Check queries run after a warehouse build: row counts and two samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar import model
from retailstar.plans.star import Star, enriched_lines, traffic_enriched, with_prelude


def table_row_counts(star: Star) -> DataFrame:
    """One labelled row count per star table (upper-case names), calendar included."""
    spark = star.spark
    calendar_rows = spark.range(1).select(F.lit("DIM_DATE").alias("tbl"),
                                          F.lit(model.CALENDAR_DAYS).cast("long").alias("cnt"))
    parts = [calendar_rows]
    for name, df in (
        ("DIM_CUSTOMER", star.dim_customer),
        ("DIM_PRODUCT", star.dim_product),
        ("DIM_STORE", star.dim_store),
        ("DIM_PROMOTION", star.dim_promotion),
        ("FACT_SALES", star.sales),
        ("FACT_WEB_TRAFFIC", star.fact_web_traffic),
    ):
        parts.append(df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("tbl"), "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'DIM_DATE' AS tbl, CAST(731 AS BIGINT) AS cnt
UNION ALL SELECT 'DIM_CUSTOMER', count(*) FROM dim_customer
UNION ALL SELECT 'DIM_PRODUCT', count(*) FROM dim_product
UNION ALL SELECT 'DIM_STORE', count(*) FROM dim_store
UNION ALL SELECT 'DIM_PROMOTION', count(*) FROM dim_promotion
UNION ALL SELECT 'FACT_SALES', count(DISTINCT sales_id) FROM fact_sales
UNION ALL SELECT 'FACT_WEB_TRAFFIC', count(*) FROM fact_web_traffic
"""


def sales_rollup(star: Star, limit: int = 20) -> DataFrame:
    """First ``limit`` (day, channel, category) revenue sums in key order."""
    keys = ["full_date", "channel", "category"]
    return (
        enriched_lines(star)
        .groupBy(*keys)
        .agg(F.sum("revenue").cast("decimal(35,2)").alias("sales"))
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
        .limit(limit)
    )


SALES_ROLLUP_SQL = with_prelude("""
SELECT full_date, channel, category, CAST(sum(revenue) AS DECIMAL(35,2)) AS sales
FROM lines GROUP BY full_date, channel, category
ORDER BY full_date ASC NULLS LAST, channel ASC NULLS LAST, category ASC NULLS LAST
LIMIT 20
""")


def traffic_snapshot(star: Star, limit: int = 20) -> DataFrame:
    """First ``limit`` enriched traffic rows by day, store name and product name."""
    return (
        traffic_enriched(star)
        .orderBy(F.col("full_date").asc_nulls_last(), F.col("store_name").asc_nulls_last(),
                 F.col("product_name").asc_nulls_last(), F.col("traffic_id").asc())
        .limit(limit)
        .drop("traffic_id")
    )


TRAFFIC_SNAPSHOT_SQL = with_prelude("""
SELECT c.full_date, st.store_name, p.product_name,
       t.sessions, t.page_views, t.add_to_carts, t.checkouts, t.orders
FROM fact_web_traffic t
JOIN calendar c ON t.date_key = c.date_key
JOIN dim_store st ON t.store_key = st.store_key
LEFT JOIN dim_product p ON t.product_key = p.product_key
ORDER BY c.full_date ASC NULLS LAST, st.store_name ASC NULLS LAST, p.product_name ASC NULLS LAST, t.traffic_id
LIMIT 20
""")
