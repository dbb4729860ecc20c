"""Jobs over the built warehouse: the performance mart, the version-keyed star and the erasure of deleted customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import model
from retailstar.functions import calendar
from retailstar.operators import changes as ch
from retailstar.operators.dedupe import first_delivery
from retailstar.operators.lookup import left_lookup
from retailstar.operators.ordering import global_running
from retailstar.plans import history
from retailstar.plans.build import SALES_VIEW, TRAFFIC_VIEW, register_table
from retailstar.plans.star import SALES_COLUMNS, with_prelude
from retailstar.sources.raw import RawTables
from retailstar.sources.tables import TableStore

# --------------------------------------------------------------------------
# Daily sales and web figures from the stored star
# --------------------------------------------------------------------------


def warehouse_performance_mart(spark: SparkSession, store: TableStore, database: str,
                               table: str = "warehouse_performance_mart") -> DataFrame:
    """Sales and web figures per day, store name and product name, written as a table of ``database``.

    Reads the two enriched views of the stored star and nothing else. Lines
    and counters are stacked and aggregated together, so a day that only one
    side knows is kept, null names meet, and the work is one shuffle of
    partial sums. Sums ignore nulls and are null where nothing is left to add.
    """
    keys = ["full_date", "store_name", "product_name"]
    sales = spark.table(f"{database}.{SALES_VIEW}").select(*keys, F.lit(1).alias("line"), "qty", "revenue")
    traffic = spark.table(f"{database}.{TRAFFIC_VIEW}").select(*keys, *model.TRAFFIC_COUNTERS)
    mart = sales.unionByName(traffic, allowMissingColumns=True).groupBy(*keys).agg(
        F.count("line").alias("lines"), F.sum("qty").cast("decimal(20,2)").alias("units"),
        F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
        *[F.sum(c).alias(c) for c in model.TRAFFIC_COUNTERS],
    )
    store.commit(table, mart)
    written = store.read_latest(table, mart.schema)
    register_table(spark, store, database, table, written.schema)
    return written


WAREHOUSE_PERFORMANCE_MART_SQL = with_prelude("""
WITH traffic AS (
  SELECT c.full_date, st.store_name, p.product_name, t.* EXCLUDE (traffic_id, date_key, store_key, product_key, loaded_at)
  FROM fact_web_traffic t JOIN calendar c ON t.date_key = c.date_key JOIN dim_store st ON t.store_key = st.store_key
  LEFT JOIN dim_product p ON t.product_key = p.product_key),
a AS (SELECT full_date, store_name, product_name, count(*) AS lines, sum(qty) AS units, sum(revenue) AS revenue
      FROM lines GROUP BY ALL),
b AS (SELECT full_date, store_name, product_name, sum(sessions) AS sessions, sum(page_views) AS page_views,
             sum(add_to_carts) AS add_to_carts, sum(checkouts) AS checkouts, sum(orders) AS orders
      FROM traffic GROUP BY ALL)
SELECT coalesce(a.full_date, b.full_date) AS full_date, coalesce(a.store_name, b.store_name) AS store_name,
       coalesce(a.product_name, b.product_name) AS product_name, coalesce(lines, 0) AS lines,
       CAST(units AS DECIMAL(20,2)) AS units, CAST(revenue AS DECIMAL(35,2)) AS revenue,
       CAST(sessions AS BIGINT) AS sessions, CAST(page_views AS BIGINT) AS page_views,
       CAST(add_to_carts AS BIGINT) AS add_to_carts, CAST(checkouts AS BIGINT) AS checkouts,
       CAST(orders AS BIGINT) AS orders
FROM a FULL JOIN b ON a.full_date = b.full_date AND a.store_name IS NOT DISTINCT FROM b.store_name
  AND a.product_name IS NOT DISTINCT FROM b.product_name
""")

# --------------------------------------------------------------------------
# Sales keyed by the versions valid on their day
# --------------------------------------------------------------------------


def version_dimension(versions: DataFrame, id_col: str, version_key: str) -> DataFrame:
    """A type 2 dimension with one surrogate key per version, dense from 1 in order of id and version."""
    keyed = global_running(versions, [F.col(id_col).asc(), F.col("version").asc()], row_number=version_key)
    return keyed.select(F.col(version_key).cast("long").alias(version_key), *versions.columns)


def with_version(lines: DataFrame, delivered: DataFrame, dim: DataFrame, versions: DataFrame, key: str, id_col: str,
                 prefix: str) -> DataFrame:
    """Add to sale lines the business id of ``key`` and the version of it valid at the start of the sale day.

    The version is looked up once per distinct key and day, not per line. These
    pairs are read from ``delivered``, the rows that ``lines`` were chosen from,
    so that the choice is not made again for them. A
    key without dimension row has no id; a day outside the calendar or before
    the first version has no version. No line is dropped or repeated.
    """
    ids = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(id_col).alias(id_col))
    day = F.coalesce("date_key", F.lit(0))
    looked_up = delivered.where(F.col(key).isNotNull()).select(key, day.alias("_day")).distinct().join(ids, key)
    looked_up = looked_up.withColumn("_start", calendar.sale_day("_day").cast("timestamp_ntz"))
    held = versions.select(F.col(id_col).alias("_id"), F.col("version").alias(f"{prefix}_version"),
                           f"{prefix}_version_key", "valid_from", "valid_to")
    valid = (F.col(id_col) == F.col("_id")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_start"))) \
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_start"))) & F.col("_start").isNotNull()
    found = looked_up.join(held, valid, "left").select(key, "_day", id_col, f"{prefix}_version", f"{prefix}_version_key")
    return left_lookup(lines.withColumn("_day", day), found, key, "sales_id", ["_day"]).drop("_day")


def version_keyed_star(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Write both type 2 dimensions and the sales fact tied to their versions; return the versions of each line."""
    customers = version_dimension(history.customer_segment_history(raw.dim_customer, raw.customer_changes),
                                  "customer_id", "customer_version_key")
    products = version_dimension(history.product_price_history(raw.dim_product, raw.product_changes),
                                 "product_id", "product_version_key")
    store.commit("dim_customer_version", customers)
    store.commit("dim_product_version", products)
    lines = first_delivery(raw.fact_sales, columns=SALES_COLUMNS)
    lines = with_version(lines, raw.fact_sales, raw.dim_customer, store.read_latest("dim_customer_version", customers.schema),
                         "customer_key", "customer_id", "customer")
    lines = with_version(lines, raw.fact_sales, raw.dim_product, store.read_latest("dim_product_version", products.schema),
                         "product_key", "product_id", "product")
    store.commit("fact_sales_versioned", lines)
    return store.read_latest("fact_sales_versioned", lines.schema).select(
        "sales_id", "customer_id", "customer_version", "product_id", "product_version")


VERSION_KEYED_STAR_SQL = with_prelude(
    "WITH ch AS (" + history.CUSTOMER_SEGMENT_HISTORY_SQL.strip() + "), ph AS ("
    + history.PRODUCT_PRICE_HISTORY_SQL.strip() + """),
ci AS (SELECT customer_key, min(customer_id) AS customer_id FROM dim_customer GROUP BY 1),
pi AS (SELECT product_key, min(product_id) AS product_id FROM dim_product GROUP BY 1)
SELECT s.sales_id, ci.customer_id, ch.version AS customer_version, pi.product_id, ph.version AS product_version
FROM sales s LEFT JOIN calendar c ON s.date_key = c.date_key
LEFT JOIN ci ON s.customer_key = ci.customer_key LEFT JOIN pi ON s.product_key = pi.product_key
LEFT JOIN ch ON ch.customer_id = ci.customer_id AND c.full_date IS NOT NULL
  AND (ch.valid_from IS NULL OR ch.valid_from <= CAST(c.full_date AS TIMESTAMP))
  AND (ch.valid_to IS NULL OR ch.valid_to > CAST(c.full_date AS TIMESTAMP))
LEFT JOIN ph ON ph.product_id = pi.product_id AND c.full_date IS NOT NULL
  AND (ph.valid_from IS NULL OR ph.valid_from <= CAST(c.full_date AS TIMESTAMP))
  AND (ph.valid_to IS NULL OR ph.valid_to > CAST(c.full_date AS TIMESTAMP))
""")

# --------------------------------------------------------------------------
# Erasure of deleted customers
# --------------------------------------------------------------------------

#: Columns of the change feed that tell who a customer is.
PERSONAL = ["first_name", "last_name", "email"]


def erase_deleted_customers(dim_customer: DataFrame, changes: DataFrame, sales: DataFrame,
                            store: TableStore) -> DataFrame:
    """Erase customers whose latest change is a deletion from every stored table; return the sales fact.

    Writes the dimension and the history without the erased ids, the change
    feed without their names and emails, and the sales with their keys set to
    null. The feed keeps the deletions themselves, so erasing again, also from
    the result, finds the same ids and changes nothing.
    """
    erased = ch.latest_changes(changes.where("customer_id is not null"), "customer_id").where("op = 'D'").select("customer_id")
    store.commit("erased_customer_ids", erased)
    erased = store.read_latest("erased_customer_ids", erased.schema)
    kept = dim_customer.join(erased, "customer_id", "left_anti").select(*dim_customer.columns)
    store.commit("dim_customer", kept)
    feed = changes.join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    feed = feed.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                         for c in changes.columns])
    store.commit("customer_changes", feed)
    remaining = changes.join(erased, "customer_id", "left_anti").select(*changes.columns)
    store.commit("customer_history", history.customer_segment_history(kept, remaining))
    keys = dim_customer.join(erased, "customer_id", "left_semi").select("customer_key").distinct()
    lines = left_lookup(first_delivery(sales, columns=sales.columns), keys.withColumn("_erased", F.lit(True)),
                        "customer_key", "sales_id")
    lines = lines.withColumn("customer_key", F.when(F.col("_erased").isNull(), F.col("customer_key")))
    store.commit("fact_sales", lines.select(*sales.columns))
    return store.read_latest("fact_sales", sales.schema).select(*SALES_COLUMNS)


ERASE_DELETED_CUSTOMERS_SQL = with_prelude("""
WITH erased AS (
  SELECT customer_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
                           FROM customer_changes WHERE customer_id IS NOT NULL) WHERE rn = 1 AND op = 'D')
SELECT sales_id, date_key,
       CASE WHEN customer_key NOT IN (SELECT customer_key FROM dim_customer JOIN erased USING (customer_id)
                                      WHERE customer_key IS NOT NULL) THEN customer_key END AS customer_key,
       product_key, store_key, promo_key, order_id, qty, unit_price, discount_pct
FROM sales
""")
