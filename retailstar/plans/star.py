"""The star as the reports see it, and its two enriched views.

A ``Star`` holds lazy DataFrames of the five dimensions and two facts. Built
from the raw tables, its sales are the deliveries reduced to one row per
``sales_id`` (the earliest copy); built from a written warehouse, they are the
already-deduplicated fact. Reports take a ``Star`` and never touch files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retailstar import model
from retailstar.functions import calendar, measures
from retailstar.operators.dedupe import first_delivery
from retailstar.sources.raw import RawTables

SALES_COLUMNS = [f.name for f in model.FACT_SALES.fields]


@dataclass
class Star:
    spark: SparkSession
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_promotion: DataFrame
    # Sale lines with one row per sales_id (the ten declared columns).
    sales: DataFrame
    # Sale rows as delivered, repeats included; only used for key existence.
    sale_rows: DataFrame
    fact_web_traffic: DataFrame

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> "Star":
        """The star over the raw tables of a data folder."""
        raw = RawTables(spark, root)
        return cls.from_deliveries(spark, raw.dim_customer, raw.dim_product, raw.dim_store, raw.dim_promotion,
                                   raw.fact_sales, raw.fact_web_traffic)

    @classmethod
    def from_deliveries(cls, spark: SparkSession, dim_customer: DataFrame, dim_product: DataFrame,
                        dim_store: DataFrame, dim_promotion: DataFrame, delivered_sales: DataFrame,
                        traffic: DataFrame) -> "Star":
        """A star over raw frames; sales are reduced to the first delivery of each sales_id."""
        return cls(
            spark=spark,
            dim_customer=dim_customer,
            dim_product=dim_product,
            dim_store=dim_store,
            dim_promotion=dim_promotion,
            sales=first_delivery(delivered_sales, columns=SALES_COLUMNS),
            sale_rows=delivered_sales.select(*SALES_COLUMNS),
            fact_web_traffic=traffic.select(*[f.name for f in model.FACT_WEB_TRAFFIC.fields]),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "Star":
        """A star over already-built tables (sales already one row per sales_id)."""
        return cls(
            spark=spark,
            dim_customer=tables["dim_customer"],
            dim_product=tables["dim_product"],
            dim_store=tables["dim_store"],
            dim_promotion=tables["dim_promotion"],
            sales=tables["fact_sales"].select(*SALES_COLUMNS),
            sale_rows=tables["fact_sales"].select(*SALES_COLUMNS),
            fact_web_traffic=tables["fact_web_traffic"],
        )

    @property
    def stores(self) -> DataFrame:
        """Store dimension for joins.

        No hint: the planner broadcasts it only while its estimated size is
        under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
        re-checks the real size at run time); beyond that the join shuffles.
        """
        return self.dim_store

    @property
    def promotions(self) -> DataFrame:
        """Promotion dimension for joins, broadcast by the planner's size check only."""
        return self.dim_promotion

    def with_day(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return calendar.with_sale_day(df, self.spark, how)


def enriched_lines(star: Star) -> DataFrame:
    """Sale lines with a valid day, a known store and a known product.

    Inner joins to the calendar, stores and products; a NULL customer or
    promotion drops nothing. Carries the keys and attributes reports group on,
    beside the per-line rounded ``revenue``; column pruning removes what a
    report does not read.
    """
    stores = star.stores.select("store_key", "store_name", "channel", "region", "city")
    products = star.dim_product.select("product_key", "product_name", "category")
    lines = star.with_day(star.sales).join(stores, "store_key").join(products, "product_key")
    return lines.select(
        "sales_id", "full_date", "store_name", "channel", "product_name", "category",
        "qty", "unit_price", "discount_pct",
        measures.revenue().alias("revenue"),
        "store_key", "product_key", "customer_key", "promo_key", "order_id", "date_key",
        "region", "city",
    )


SALES_ENRICHED_COLUMNS = [
    "sales_id", "full_date", "store_name", "channel", "product_name", "category",
    "qty", "unit_price", "discount_pct", "revenue",
]


def sales_enriched(star: Star) -> DataFrame:
    """Sale lines joined to calendar day, store and product, with rounded revenue."""
    return enriched_lines(star).select(*SALES_ENRICHED_COLUMNS)


TRAFFIC_ENRICHED_COLUMNS = [
    "traffic_id", "full_date", "store_name", "product_name", *model.TRAFFIC_COUNTERS,
]


def traffic_enriched(star: Star) -> DataFrame:
    """Traffic rows with a valid day and a known store; product name where it matches."""
    stores = star.stores.select("store_key", "store_name")
    products = star.dim_product.select("product_key", "product_name")
    rows = star.with_day(star.fact_web_traffic).join(stores, "store_key")
    return rows.join(products, "product_key", "left").select(*TRAFFIC_ENRICHED_COLUMNS)


# Reference SQL (DuckDB dialect) shared by the report checks: the calendar, the
# deduplicated sales and the enriched lines, written independently of the
# DataFrame code above.
SQL_PRELUDE = """
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
),
sales AS (
  SELECT sales_id, date_key, customer_key, product_key, store_key, promo_key, order_id,
         qty, unit_price, discount_pct, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS rn__
        FROM fact_sales) WHERE rn__ = 1
),
lines AS (
  SELECT s.sales_id, c.full_date, st.store_name, st.channel, p.product_name, p.category,
         s.qty, s.unit_price, s.discount_pct,
         CAST(round(s.qty * s.unit_price * (1 - s.discount_pct), 2) AS DECIMAL(25,2)) AS revenue,
         s.store_key, s.product_key, s.customer_key, s.promo_key, s.order_id, s.date_key,
         st.region, st.city
  FROM sales s
  JOIN calendar c ON s.date_key = c.date_key
  JOIN dim_store st ON s.store_key = st.store_key
  JOIN dim_product p ON s.product_key = p.product_key
)
"""


def with_prelude(body: str) -> str:
    """Prefix a report's SQL with the shared calendar, sales and lines CTEs."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + SQL_PRELUDE.strip() + ",\n" + body[5:]
    return "WITH " + SQL_PRELUDE.strip() + "\n" + body


SALES_ENRICHED_SQL = with_prelude("""
SELECT sales_id, full_date, store_name, channel, product_name, category, qty, unit_price,
       discount_pct, revenue FROM lines
""")

TRAFFIC_ENRICHED_SQL = with_prelude("""
SELECT t.traffic_id, c.full_date, st.store_name, p.product_name,
       t.sessions, t.page_views, t.add_to_carts, t.checkouts, t.orders
FROM fact_web_traffic t
JOIN calendar c ON t.date_key = c.date_key
JOIN dim_store st ON t.store_key = st.store_key
LEFT JOIN dim_product p ON t.product_key = p.product_key
""")
