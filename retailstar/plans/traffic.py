"""Web traffic jobs: daily grain, counter checks and the conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar import model
from retailstar.functions import measures
from retailstar.plans.star import Star, enriched_lines, with_prelude
from retailstar.sources.tables import TableStore

COUNTERS = list(model.TRAFFIC_COUNTERS)


def traffic_daily_grain(traffic: DataFrame) -> DataFrame:
    """One row per (date_key, store_key, product_key) cell with summed counters.

    A NULL product is its own cell (grouping keeps NULL keys together) and no
    row is dropped for an unknown day, store or product.
    """
    return traffic.groupBy("date_key", "store_key", "product_key").agg(
        *[F.sum(c).alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("source_rows")
    )


TRAFFIC_DAILY_GRAIN_SQL = """
SELECT date_key, store_key, product_key,
       CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(page_views) AS BIGINT) AS page_views,
       CAST(sum(add_to_carts) AS BIGINT) AS add_to_carts, CAST(sum(checkouts) AS BIGINT) AS checkouts,
       CAST(sum(orders) AS BIGINT) AS orders, count(*) AS source_rows
FROM fact_web_traffic GROUP BY date_key, store_key, product_key
"""


def traffic_counter_checks(traffic: DataFrame) -> DataFrame:
    """One row per (traffic_id, rule) the traffic row breaks.

    ``repeated_cell`` compares a row with the others of its (day, store,
    product) cell; the cell size comes from an aggregate joined back
    null-safely, so a large cell is counted, not gathered.
    """
    cells = traffic.groupBy("date_key", "store_key", "product_key").agg(F.count(F.lit(1)).alias("_cell_rows"))
    c = cells.select(F.col("date_key").alias("_d"), F.col("store_key").alias("_s"),
                     F.col("product_key").alias("_p"), "_cell_rows")
    rows = traffic.join(
        c,
        traffic["date_key"].eqNullSafe(c["_d"]) & traffic["store_key"].eqNullSafe(c["_s"])
        & traffic["product_key"].eqNullSafe(c["_p"]),
        "left",
    )
    col = F.col
    rules = F.array(
        F.when(F.greatest(*[col(k).isNull() for k in COUNTERS]), F.lit("null_counter")),
        F.when(F.greatest(*[F.coalesce(col(k) < 0, F.lit(False)) for k in COUNTERS]), F.lit("negative_counter")),
        F.when(col("page_views") < col("sessions"), F.lit("page_views_below_sessions")),
        F.when(col("checkouts") > col("add_to_carts"), F.lit("checkouts_over_add_to_carts")),
        F.when(col("orders") > col("checkouts"), F.lit("orders_over_checkouts")),
        F.when(col("_cell_rows") > 1, F.lit("repeated_cell")),
    )
    return rows.select("traffic_id", F.explode(F.array_compact(rules)).alias("rule"))


def write_traffic_quarantine(traffic: DataFrame, store: TableStore, table: str = "traffic_quarantine") -> DataFrame:
    """Commit the failing (traffic_id, rule) rows as a quarantine table and return it."""
    store.commit(table, traffic_counter_checks(traffic))
    return store.read_latest(table)


TRAFFIC_COUNTER_CHECKS_SQL = """
WITH cells AS (
  SELECT date_key, store_key, product_key, count(*) AS n FROM fact_web_traffic
  GROUP BY date_key, store_key, product_key
), t AS (
  SELECT f.*, c.n FROM fact_web_traffic f JOIN cells c
    ON f.date_key IS NOT DISTINCT FROM c.date_key AND f.store_key IS NOT DISTINCT FROM c.store_key
   AND f.product_key IS NOT DISTINCT FROM c.product_key
)
SELECT traffic_id, 'null_counter' AS rule FROM t
  WHERE sessions IS NULL OR page_views IS NULL OR add_to_carts IS NULL OR checkouts IS NULL OR orders IS NULL
UNION ALL SELECT traffic_id, 'negative_counter' FROM t
  WHERE sessions < 0 OR page_views < 0 OR add_to_carts < 0 OR checkouts < 0 OR orders < 0
UNION ALL SELECT traffic_id, 'page_views_below_sessions' FROM t WHERE page_views < sessions
UNION ALL SELECT traffic_id, 'checkouts_over_add_to_carts' FROM t WHERE checkouts > add_to_carts
UNION ALL SELECT traffic_id, 'orders_over_checkouts' FROM t WHERE orders > checkouts
UNION ALL SELECT traffic_id, 'repeated_cell' FROM t WHERE n > 1
"""


def _valid_traffic(star: Star) -> DataFrame:
    """Traffic rows with a real calendar day and a known store, with store attributes."""
    stores = star.stores.select("store_key", "channel")
    return star.with_day(star.fact_web_traffic).join(stores, "store_key")


def conversion_funnel_by_channel(star: Star) -> DataFrame:
    """Monthly web funnel per channel with step rates (NULL on a zero or NULL base)."""
    s = {c: F.sum(c).alias(c) for c in ("sessions", "add_to_carts", "checkouts", "orders")}
    monthly = _valid_traffic(star).groupBy(
        "channel", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num")
    ).agg(*s.values())
    return monthly.select(
        "channel", "year_num", "month_num", "sessions", "add_to_carts", "checkouts", "orders",
        measures.ratio(F.col("add_to_carts"), F.col("sessions")).alias("cart_rate"),
        measures.ratio(F.col("checkouts"), F.col("add_to_carts")).alias("checkout_rate"),
        measures.ratio(F.col("orders"), F.col("checkouts")).alias("order_rate"),
    )


CONVERSION_FUNNEL_BY_CHANNEL_SQL = with_prelude("""
WITH m AS (
  SELECT st.channel, CAST(year(c.full_date) AS INTEGER) AS year_num, CAST(month(c.full_date) AS INTEGER) AS month_num,
         CAST(sum(t.sessions) AS BIGINT) AS sessions, CAST(sum(t.add_to_carts) AS BIGINT) AS add_to_carts,
         CAST(sum(t.checkouts) AS BIGINT) AS checkouts, CAST(sum(t.orders) AS BIGINT) AS orders
  FROM fact_web_traffic t JOIN calendar c ON t.date_key = c.date_key
  JOIN dim_store st ON t.store_key = st.store_key
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sessions <> 0 THEN CAST(add_to_carts AS DOUBLE) / sessions END AS cart_rate,
       CASE WHEN add_to_carts <> 0 THEN CAST(checkouts AS DOUBLE) / add_to_carts END AS checkout_rate,
       CASE WHEN checkouts <> 0 THEN CAST(orders AS DOUBLE) / checkouts END AS order_rate
FROM m
""")


def revenue_per_session(star: Star) -> DataFrame:
    """Revenue and sessions per (store, day), either side may be missing."""
    revenue = enriched_lines(star).groupBy("store_key", "full_date").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("revenue"))
    sessions = _valid_traffic(star).groupBy("store_key", "full_date").agg(F.sum("sessions").alias("sessions"))
    both = revenue.join(sessions, ["store_key", "full_date"], "full")
    return both.select(
        "store_key", "full_date", "revenue", "sessions",
        F.when(F.col("sessions") != 0, F.col("revenue").cast("double") / F.col("sessions").cast("double"))
        .alias("revenue_per_session"),
    )


REVENUE_PER_SESSION_SQL = with_prelude("""
WITH r AS (SELECT store_key, full_date, CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue FROM lines GROUP BY 1, 2),
s AS (SELECT t.store_key, c.full_date, CAST(sum(t.sessions) AS BIGINT) AS sessions
      FROM fact_web_traffic t JOIN calendar c ON t.date_key = c.date_key
      JOIN dim_store st ON t.store_key = st.store_key GROUP BY 1, 2)
SELECT coalesce(r.store_key, s.store_key) AS store_key, coalesce(r.full_date, s.full_date) AS full_date,
       r.revenue, s.sessions,
       CASE WHEN s.sessions <> 0 THEN CAST(r.revenue AS DOUBLE) / s.sessions END AS revenue_per_session
FROM r FULL OUTER JOIN s ON r.store_key = s.store_key AND r.full_date = s.full_date
""")


def late_arrival_report(spark: SparkSession, delivered: DataFrame) -> DataFrame:
    """Sale rows per load day and lateness bucket, with repeated deliveries counted.

    A row is a repeat when its sales_id was delivered before it: an earlier
    arrival, or an identical copy at the same instant that is not the first.
    """
    from retailstar.functions import calendar

    copy_no = F.row_number().over(Window.partitionBy("sales_id").orderBy("loaded_at"))
    rows = delivered.select("sales_id", "date_key", "loaded_at").withColumn("_copy", copy_no)
    rows = calendar.with_sale_day(rows, spark, "left")
    load_date = F.to_date("loaded_at")
    lag = F.datediff(load_date, F.col("full_date"))
    bucket = (
        F.when(F.col("full_date").isNull(), "invalid_date")
        .when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+")
    )
    return rows.groupBy(load_date.alias("load_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_copy") > 1).alias("repeats")
    )


LATE_ARRIVAL_REPORT_SQL = with_prelude("""
WITH r AS (
  SELECT f.*, c.full_date, CAST(f.loaded_at AS DATE) AS load_date,
         row_number() OVER (PARTITION BY f.sales_id ORDER BY f.loaded_at) AS copy_no
  FROM fact_sales f LEFT JOIN calendar c ON f.date_key = c.date_key)
SELECT load_date,
       CASE WHEN full_date IS NULL THEN 'invalid_date'
            WHEN load_date - full_date <= 1 THEN '0-1'
            WHEN load_date - full_date <= 7 THEN '2-7'
            WHEN load_date - full_date <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS repeats
FROM r GROUP BY 1, 2
""")


def online_orders_reconciliation(star: Star) -> DataFrame:
    """Per online store and day: orders counted by web traffic beside distinct sale orders loaded.

    ``gap`` = traffic orders minus sale orders; a large positive gap points at
    sale loads that are missing, a negative one at tracking that lost orders.
    Traffic rows of single products are left out, for an order of several products
    counts in each of them. Sales count whether or not their product is known.
    Either side may be missing for a day (NULL). Both sides are aggregated
    before the full outer join on (store, day).
    """
    online = star.stores.where(F.col("channel") == "Online").select("store_key")
    web = _valid_traffic(star).where(F.col("product_key").isNull()).join(online, "store_key", "left_semi").groupBy("store_key", "full_date") \
        .agg(F.sum("orders").alias("traffic_orders"))
    sold = star.with_day(star.sales).join(online, "store_key", "left_semi").groupBy("store_key", "full_date") \
        .agg(F.count_distinct("order_id").alias("sale_orders"))
    both = web.join(sold, ["store_key", "full_date"], "full")
    return both.select("store_key", "full_date", "traffic_orders", "sale_orders",
                       (F.col("traffic_orders") - F.col("sale_orders")).alias("gap"))


ONLINE_ORDERS_RECONCILIATION_SQL = with_prelude("""
WITH w AS (SELECT t.store_key, c.full_date, CAST(sum(t.orders) AS BIGINT) AS traffic_orders
           FROM fact_web_traffic t JOIN calendar c ON t.date_key = c.date_key
           JOIN dim_store st ON t.store_key = st.store_key
           WHERE st.channel = 'Online' AND t.product_key IS NULL GROUP BY 1, 2),
s AS (SELECT f.store_key, c.full_date, count(DISTINCT f.order_id) AS sale_orders
      FROM sales f JOIN calendar c ON f.date_key = c.date_key JOIN dim_store st ON f.store_key = st.store_key
      WHERE st.channel = 'Online' GROUP BY 1, 2)
SELECT coalesce(w.store_key, s.store_key) AS store_key, coalesce(w.full_date, s.full_date) AS full_date,
       w.traffic_orders, s.sale_orders, w.traffic_orders - s.sale_orders AS gap
FROM w FULL OUTER JOIN s ON w.store_key = s.store_key AND w.full_date = s.full_date
""")
