"""Customer, product, promotion and store analytics beyond the thirty reports.

Each function takes a ``Star`` (sales already one row per sales_id) and
returns a lazy DataFrame. Whole-table orderings (quintiles, cumulative shares,
top fractions) use the range-partitioned operators of ``operators.ordering``;
windows appear only where their partitions are bounded (per store, per
category over months, per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar import model
from retailstar.functions.measures import ratio
from retailstar.functions import calendar, measures, text
from retailstar.operators.components import connected_components
from retailstar.operators.ordering import global_running, ntile_of
from retailstar.operators.scalars import scalar_row
from retailstar.operators.sizing import spread_by
from retailstar.plans.star import Star, enriched_lines, with_prelude
from retailstar.sources.tables import materialize

# --------------------------------------------------------------------------
# Sketch-based reports
# --------------------------------------------------------------------------


def approx_unique_customers_by_store_month(star: Star, lg_k: int = 14, exact_below: int = 200) -> DataFrame:
    """Distinct buying customers per (store, month), estimated with HyperLogLog sketches.

    Each group's customers are folded into a DataSketches HLL sketch
    (``lg_k`` = 14: about 0.8% standard error; the sketch stays a small list
    of hashes while a group is small), merged across partitions, so customer
    keys never cross the shuffle. Groups whose estimate is under
    ``exact_below`` are then counted exactly from their own lines, so small
    counts carry no error while large groups keep the sketch's cost.
    """
    stores = star.stores.select("store_key")
    lines = star.with_day(star.sale_rows.select("date_key", "store_key", "customer_key")).join(stores, "store_key")
    lines = lines.select("store_key", F.year("full_date").alias("year_num"),
                         F.month("full_date").alias("month_num"), "customer_key")
    keys = ["store_key", "year_num", "month_num"]
    est = lines.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)), F.lit(0)).alias("est"))
    small = est.where(F.col("est") < exact_below).select(*keys)
    exact = lines.join(small, keys, "left_semi").groupBy(*keys).agg(
        F.count_distinct("customer_key").alias("customers"))
    large = est.where(F.col("est") >= exact_below).select(*keys, F.col("est").alias("customers"))
    return exact.unionByName(large).select(*keys, F.col("customers").cast("long"))


APPROX_UNIQUE_CUSTOMERS_BY_STORE_MONTH_SQL = with_prelude("""
SELECT f.store_key, CAST(year(c.full_date) AS INTEGER) AS year_num, CAST(month(c.full_date) AS INTEGER) AS month_num,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN calendar c ON f.date_key = c.date_key
JOIN dim_store st ON f.store_key = st.store_key
GROUP BY 1, 2, 3
""")


def approx_order_value_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of line revenue per category.

    ``percentile_approx`` returns values of the group with rank error at most
    n / accuracy, merging per-partition summaries instead of sorting a category.
    """
    lines = enriched_lines(star).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(q.alias("q")).select(
        "category",
        *[F.col("q")[i].cast("decimal(25,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products_by_units(star: Star, k: int = 100) -> DataFrame:
    """The ``k`` products with the most units sold (returns subtract).

    Units per product are summed with map-side partial aggregation, so only
    one partial row per product and partition crosses the shuffle; the top-k
    is then taken without a global sort.
    """
    units = star.sales.groupBy("product_key").agg(F.sum("qty").cast("double").alias("units"))
    return units.orderBy(F.col("units").desc(), F.col("product_key").asc()).limit(k)


APPROX_TOP_PRODUCTS_BY_UNITS_SQL = with_prelude("""
SELECT product_key, CAST(sum(qty) AS DOUBLE) AS units FROM sales GROUP BY product_key
ORDER BY units DESC, product_key LIMIT 100
""")

# --------------------------------------------------------------------------
# Baskets
# --------------------------------------------------------------------------


def frequently_bought_together(star: Star, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders.

    A pair can only qualify if both products are in ``min_orders`` orders, so
    baskets are first pruned to such products (the a-priori property); pairs
    are then formed inside each order by a self-join on the order id and
    counted with a partial aggregate.
    """
    baskets = star.sales.where(F.col("order_id").isNotNull()).select("order_id", "product_key").distinct()
    frequent = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_orders).select("product_key")
    pruned = baskets.join(frequent, "product_key", "left_semi")
    a = pruned.select("order_id", F.col("product_key").alias("product_a"))
    b = pruned.select("order_id", F.col("product_key").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")) \
        .where(F.col("orders") >= min_orders)


FREQUENTLY_BOUGHT_TOGETHER_SQL = with_prelude("""
WITH b AS (SELECT DISTINCT order_id, product_key FROM sales WHERE order_id IS NOT NULL)
SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key
GROUP BY 1, 2 HAVING count(*) >= 5
""")

# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------


def _customer_sales(star: Star, last_day: str | None = None) -> DataFrame:
    """Sales with a valid day (up to ``last_day``) and a customer in the dimension."""
    lines = star.with_day(star.sales)
    if last_day:
        lines = lines.where(F.col("full_date") <= F.lit(last_day).cast("date"))
    return lines.join(star.dim_customer.select("customer_key"), "customer_key", "left_semi")


def customer_rfm(star: Star, as_of: str = "2025-12-31") -> DataFrame:
    """Recency, frequency, monetary and their quintile scores per buying customer.

    Quintiles are NTILE(5) over the whole customer table, taken from global
    row numbers of a range-partitioned order rather than a one-partition window.
    The per-customer table feeds three orderings, so it is written once to
    the shared checkpoint folder instead of being recomputed from sales.
    """
    per = _customer_sales(star, as_of).groupBy("customer_key").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("full_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(measures.gross()).cast("decimal(31,4)").alias("monetary"),
    )
    per = materialize(per, "customer_rfm")
    n = F.lit(per.count())
    key = F.col("customer_key").asc()

    def score(order: Column, name: str) -> DataFrame:
        ranked = global_running(per, [order, key], row_number="_pos")
        return ranked.select("customer_key", ntile_of(F.col("_pos"), n, 5).alias(name))

    r = score(F.col("recency_days").desc(), "r_score")
    f = score(F.col("frequency").asc(), "f_score")
    m = score(F.col("monetary").asc(), "m_score")
    # Every side has a row per customer: sorted and merged, a task holds a bounded part of them and no whole table.
    scored = spread_by(per, "customer_key")
    for scores in (r, f, m):
        scored = scored.join(scores.hint("merge"), "customer_key")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SQL = with_prelude("""
WITH per AS (
  SELECT s.customer_key, CAST(DATE '2025-12-31' - max(c.full_date) AS INTEGER) AS recency_days,
         count(DISTINCT s.order_id) AS frequency, CAST(sum(s.qty * s.unit_price) AS DECIMAL(31,4)) AS monetary
  FROM sales s JOIN calendar c ON s.date_key = c.date_key
  WHERE s.customer_key IN (SELECT customer_key FROM dim_customer) AND c.full_date <= DATE '2025-12-31'
  GROUP BY s.customer_key)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
FROM per
""")


def customer_revenue_concentration(star: Star, pcts: tuple[int, ...] = (1, 5, 10, 20, 50)) -> DataFrame:
    """Share of gross purchases made by the top ``pct`` percent of buying customers."""
    totals = star.sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.sum(measures.gross()).alias("total"))
    # One row per customer, read by the scalars, the ordering and the picks below.
    totals = materialize(totals, "customer_revenue_concentration")
    stats = scalar_row(totals, n=F.count(F.lit(1)), grand=F.sum("total"))
    n, grand = stats["n"], stats["grand"]
    ranked = global_running(totals, [F.col("total").desc(), F.col("customer_key").asc()], sums=["total"])
    tops = {p: F.ceil(F.lit(p) * n / 100).cast("long") for p in pcts}
    picked = ranked.agg(*[
        F.max(F.when(F.col("row_number") == tops[p], F.col("running_total"))).alias(f"s{p}") for p in pcts
    ])
    rows = [
        picked.select(F.lit(p).cast("int").alias("pct"), tops[p].alias("top_customers"),
                      ratio(F.coalesce(F.col(f"s{p}"), F.lit(0)), grand).alias("revenue_share"))
        for p in pcts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


CUSTOMER_REVENUE_CONCENTRATION_SQL = with_prelude("""
WITH t AS (SELECT customer_key, sum(qty * unit_price) AS total FROM sales
           WHERE customer_key IS NOT NULL GROUP BY customer_key),
r AS (SELECT total, row_number() OVER (ORDER BY total DESC, customer_key) AS rn FROM t),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS pct)
SELECT CAST(p.pct AS INTEGER) AS pct, CAST(ceil(p.pct * (SELECT count(*) FROM t) / 100.0) AS BIGINT) AS top_customers,
       CAST(coalesce((SELECT sum(total) FROM r WHERE rn <= ceil(p.pct * (SELECT count(*) FROM t) / 100.0)), 0) AS DOUBLE)
         / CAST((SELECT sum(total) FROM t) AS DOUBLE) AS revenue_share
FROM p
""")


def repeat_purchase_rate_by_segment(star: Star) -> DataFrame:
    """Share of buying customers per segment with two or more distinct orders."""
    per = star.sales.groupBy("customer_key").agg(F.count_distinct("order_id").alias("orders"))
    joined = per.join(star.dim_customer.select("customer_key", "segment"), "customer_key")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    ).withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


REPEAT_PURCHASE_RATE_BY_SEGMENT_SQL = with_prelude("""
WITH per AS (SELECT customer_key, count(DISTINCT order_id) AS orders FROM sales GROUP BY customer_key)
SELECT c.segment, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per JOIN dim_customer c ON per.customer_key = c.customer_key
GROUP BY c.segment
""")


def cohort_retention_by_segment(star: Star) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month, per segment.

    Works on distinct (customer, month) activity rows, never on customer pairs;
    the offsets of a cohort are generated up to the last month with sales, so
    months without activity appear with zero.
    """
    lines = _customer_sales(star)
    active = lines.select("customer_key", calendar.month_start("full_date").alias("month")).distinct()
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    last_month = active.select(F.max("month")).scalar()
    members = first.join(star.dim_customer.select("customer_key", "segment"), "customer_key")
    sizes = members.groupBy("segment", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (calendar.month_index("month") - calendar.month_index("cohort_month")).cast("int")
    activity = active.join(members, "customer_key").groupBy("segment", "cohort_month", offset.alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    grid = sizes.withColumn(
        "month_offset",
        F.explode(F.sequence(F.lit(0), (calendar.month_index(last_month) - calendar.month_index("cohort_month"))
                             .cast("int"))),
    )
    keys = ["segment", "cohort_month", "month_offset"]
    a = activity.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "active_customers")
    cond = F.col("segment").eqNullSafe(F.col("_a_segment")) & (F.col("cohort_month") == F.col("_a_cohort_month")) \
        & (F.col("month_offset") == F.col("_a_month_offset"))
    out = grid.join(a, cond, "left").select(
        *keys, "cohort_size", F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"))
    return out.withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size").cast("double"))


COHORT_RETENTION_BY_SEGMENT_SQL = with_prelude("""
WITH act AS (
  SELECT DISTINCT s.customer_key, CAST(date_trunc('month', c.full_date) AS DATE) AS month
  FROM sales s JOIN calendar c ON s.date_key = c.date_key
  WHERE s.customer_key IN (SELECT customer_key FROM dim_customer)),
first AS (SELECT customer_key, min(month) AS cohort_month FROM act GROUP BY 1),
mem AS (SELECT f.customer_key, f.cohort_month, d.segment FROM first f JOIN dim_customer d USING (customer_key)),
sizes AS (SELECT segment, cohort_month, count(*) AS cohort_size FROM mem GROUP BY 1, 2),
grid AS (SELECT s.*, CAST(g.o AS INTEGER) AS month_offset FROM sizes s,
         generate_series(0, date_diff('month', s.cohort_month, (SELECT max(month) FROM act))) g(o)),
a AS (SELECT m.segment, m.cohort_month, CAST(date_diff('month', m.cohort_month, act.month) AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM act JOIN mem m USING (customer_key) GROUP BY 1, 2, 3)
SELECT g.segment, g.cohort_month, g.month_offset, g.cohort_size,
       CAST(coalesce(a.active_customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(a.active_customers, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN a ON g.segment IS NOT DISTINCT FROM a.segment AND g.cohort_month = a.cohort_month
  AND g.month_offset = a.month_offset
""")


def inactive_customers_as_of(star: Star, as_of: str = "2025-12-31", days: int = 90) -> DataFrame:
    """Customers with no purchase in the ``days`` days up to ``as_of``."""
    day = F.lit(as_of).cast("date")
    purchases = star.with_day(star.sale_rows.select("date_key", "customer_key")) \
        .where(F.col("full_date") <= day)
    last = purchases.groupBy("customer_key").agg(F.max("full_date").alias("last_purchase_date"))
    out = star.dim_customer.select("customer_key", "customer_id").join(last, "customer_key", "left")
    return out.where(
        F.col("last_purchase_date").isNull() | (F.col("last_purchase_date") < F.date_sub(day, days - 1))
    ).select("customer_key", "customer_id", "last_purchase_date",
             F.datediff(day, F.col("last_purchase_date")).cast("int").alias("days_since"))


INACTIVE_CUSTOMERS_AS_OF_SQL = with_prelude("""
WITH last AS (
  SELECT f.customer_key, max(c.full_date) AS last_purchase_date
  FROM fact_sales f JOIN calendar c ON f.date_key = c.date_key
  WHERE c.full_date <= DATE '2025-12-31' GROUP BY 1)
SELECT d.customer_key, d.customer_id, l.last_purchase_date,
       CAST(DATE '2025-12-31' - l.last_purchase_date AS INTEGER) AS days_since
FROM dim_customer d LEFT JOIN last l ON d.customer_key = l.customer_key
WHERE l.last_purchase_date IS NULL OR l.last_purchase_date < DATE '2025-12-31' - INTERVAL 89 DAY
""")

# --------------------------------------------------------------------------
# Stores and categories over time
# --------------------------------------------------------------------------


def _store_daily(star: Star) -> DataFrame:
    return enriched_lines(star).groupBy("store_key", "full_date").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("daily_revenue"))


def daily_store_revenue_moving_average(star: Star) -> DataFrame:
    """Per store and day with sales: revenue and its trailing seven-calendar-day mean.

    A range frame over the day number makes missing days count as zero; each
    window partition is one store's days, bounded by the calendar.
    """
    daily = _store_daily(star).withColumn("_day", calendar.day_number("full_date"))
    w = Window.partitionBy("store_key").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("store_key", "full_date", "daily_revenue",
                        (F.coalesce(F.sum("daily_revenue").over(w), F.lit(0)).cast("double") / 7).alias("avg_7d"))


DAILY_STORE_REVENUE_MOVING_AVERAGE_SQL = with_prelude("""
WITH d AS (SELECT store_key, full_date, CAST(sum(revenue) AS DECIMAL(35,2)) AS daily_revenue FROM lines GROUP BY 1, 2)
SELECT a.store_key, a.full_date, a.daily_revenue,
       CAST(coalesce((SELECT sum(b.daily_revenue) FROM d b WHERE b.store_key = a.store_key
                      AND b.full_date BETWEEN a.full_date - INTERVAL 6 DAY AND a.full_date), 0) AS DOUBLE) / 7 AS avg_7d
FROM d a
""")


def revenue_drop_alerts(star: Star) -> DataFrame:
    """Per store, days whose revenue fell below the store's previous day with sales."""
    w = Window.partitionBy("store_key").orderBy("full_date")
    return _store_daily(star).withColumn("prev_day_revenue", F.lag("daily_revenue").over(w)) \
        .where(F.col("daily_revenue") < F.col("prev_day_revenue"))


REVENUE_DROP_ALERTS_BY_STORE_SQL = with_prelude("""
WITH d AS (SELECT store_key, full_date, CAST(sum(revenue) AS DECIMAL(35,2)) AS daily_revenue FROM lines GROUP BY 1, 2)
SELECT * FROM (SELECT store_key, full_date, daily_revenue,
                      lag(daily_revenue) OVER (PARTITION BY store_key ORDER BY full_date) AS prev_day_revenue FROM d)
WHERE daily_revenue < prev_day_revenue
""")


def month_over_month_category_growth(star: Star) -> DataFrame:
    """Monthly revenue per category beside the previous calendar month's, with growth."""
    monthly = enriched_lines(star).groupBy(
        "category", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num")
    ).agg(F.sum("revenue").cast("decimal(35,2)").alias("monthly_revenue"))
    idx = F.col("year_num") * 12 + F.col("month_num")
    w = Window.partitionBy("category").orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag("monthly_revenue").over(w))
    out = monthly.withColumn("prev_month_revenue", prev.cast("decimal(35,2)"))
    return out.withColumn(
        "growth",
        F.when(F.col("prev_month_revenue") != 0,
               (F.col("monthly_revenue") - F.col("prev_month_revenue")).cast("double")
               / F.col("prev_month_revenue").cast("double")),
    )


MONTH_OVER_MONTH_CATEGORY_GROWTH_SQL = with_prelude("""
WITH m AS (SELECT category, CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
                  CAST(sum(revenue) AS DECIMAL(35,2)) AS monthly_revenue FROM lines GROUP BY 1, 2, 3)
SELECT a.category, a.year_num, a.month_num, a.monthly_revenue, b.monthly_revenue AS prev_month_revenue,
       CASE WHEN b.monthly_revenue <> 0 THEN CAST(a.monthly_revenue - b.monthly_revenue AS DOUBLE)
            / CAST(b.monthly_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON a.category IS NOT DISTINCT FROM b.category
  AND a.year_num * 12 + a.month_num - 1 = b.year_num * 12 + b.month_num
""")


def product_abc_classes(star: Star) -> DataFrame:
    """Class A, B or C per sold product by cumulative share of total revenue."""
    totals = enriched_lines(star).groupBy("product_key").agg(
        F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(35,2)").alias("total_revenue"))
    # One row per product, read by the grand total and both sides of the ordering.
    totals = materialize(totals, "product_abc_classes")
    grand = totals.select(F.sum("total_revenue")).scalar()
    ranked = global_running(totals, [F.col("total_revenue").desc(), F.col("product_key").asc()],
                            sums=["total_revenue"])
    share = ratio(F.col("running_total_revenue"), grand)
    return ranked.select(
        "product_key", "total_revenue", share.alias("cum_share"),
    ).withColumn("abc_class", F.when(F.col("cum_share") <= 0.80, "A").when(F.col("cum_share") <= 0.95, "B")
                 .otherwise("C"))


PRODUCT_ABC_CLASSES_SQL = with_prelude("""
WITH t AS (SELECT product_key, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(35,2)) AS total_revenue FROM lines GROUP BY 1),
r AS (SELECT product_key, total_revenue,
             CAST(sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_key
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST((SELECT sum(total_revenue) FROM t) AS DOUBLE) AS cum_share FROM t)
SELECT *, CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM r
""")


def store_rank_in_region(star: Star) -> DataFrame:
    """Monthly dense ranking of stores by revenue within their region.

    A window partition is one (region, month): at most the stores of a region,
    a reference dimension that does not grow with sales.
    """
    monthly = enriched_lines(star).groupBy(
        "region", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num"), "store_key"
    ).agg(F.sum(F.coalesce("revenue", F.lit(0))).cast("decimal(35,2)").alias("revenue"))
    w = Window.partitionBy("region", "year_num", "month_num").orderBy(F.col("revenue").desc())
    return monthly.withColumn("store_rank", F.dense_rank().over(w).cast("int"))


STORE_RANK_IN_REGION_SQL = with_prelude("""
WITH m AS (SELECT region, CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
                  store_key, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(35,2)) AS revenue FROM lines GROUP BY 1, 2, 3, 4)
SELECT *, CAST(dense_rank() OVER (PARTITION BY region, year_num, month_num ORDER BY revenue DESC) AS INTEGER) AS store_rank
FROM m
""")


def sales_rollup_hierarchy(star: Star) -> DataFrame:
    """Yearly revenue over region > city > store name, with subtotals and a total.

    ``level`` counts the rolled-up columns, which tells a subtotal's NULL from
    a real NULL region or city.
    """
    lines = enriched_lines(star).withColumn("year_num", F.year("full_date"))
    rolled = lines.rollup("year_num", "region", "city", "store_name").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping("year_num").alias("_gy"),
        (F.grouping("region") + F.grouping("city") + F.grouping("store_name")).cast("int").alias("level"),
    )
    return rolled.where(F.col("_gy") == 0).select("year_num", "region", "city", "store_name", "level",
                                                  "revenue", "lines")


SALES_ROLLUP_HIERARCHY_SQL = with_prelude("""
SELECT CAST(year(full_date) AS INTEGER) AS year_num, region, city, store_name,
       CAST(grouping(region) + grouping(city) + grouping(store_name) AS INTEGER) AS level,
       CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue, count(*) AS lines
FROM lines
GROUP BY GROUPING SETS ((year(full_date), region, city, store_name), (year(full_date), region, city),
                        (year(full_date), region), (year(full_date)))
""")


def basket_size_by_channel(star: Star) -> DataFrame:
    """Monthly orders, lines per order and mean order revenue per sales channel."""
    lines = enriched_lines(star)
    has_order = F.col("order_id").isNotNull()
    monthly = lines.groupBy(
        "channel", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num")
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_order).alias("_order_lines"),
        F.sum(F.when(has_order, F.coalesce("revenue", F.lit(0)))).alias("_order_revenue"),
    )
    return monthly.select(
        "channel", "year_num", "month_num", "orders", "lines",
        measures.ratio(F.col("_order_lines"), F.col("orders")).alias("lines_per_order"),
        measures.ratio(F.col("_order_revenue"), F.col("orders")).alias("avg_order_revenue"),
    )


BASKET_SIZE_BY_CHANNEL_SQL = with_prelude("""
SELECT channel, CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CASE WHEN count(DISTINCT order_id) <> 0 THEN CAST(count(order_id) AS DOUBLE) / count(DISTINCT order_id) END
         AS lines_per_order,
       CASE WHEN count(DISTINCT order_id) <> 0 THEN
         CAST(sum(CASE WHEN order_id IS NOT NULL THEN coalesce(revenue, 0) END) AS DOUBLE) / count(DISTINCT order_id) END
         AS avg_order_revenue
FROM lines GROUP BY 1, 2, 3
""")

# --------------------------------------------------------------------------
# Promotions
# --------------------------------------------------------------------------


def promo_efficiency_compare(star: Star) -> DataFrame:
    """Per promotion type: lines, mean net revenue per line, total discount, both ranks.

    One row per promotion type, a set bounded by the promotion dimension, so
    the ranking window is small.
    """
    promos = star.promotions.select("promo_key", "promo_type")
    per = star.sales.join(promos, "promo_key").groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("sale_lines"),
        measures.mean(measures.net_exact()).alias("avg_revenue"),
        F.sum(measures.discount_amount()).cast("decimal(37,6)").alias("total_discount"),
    )
    return per.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("avg_revenue").desc_nulls_last()))
                          .cast("int")) \
        .withColumn("discount_rank", F.rank().over(Window.orderBy(F.col("total_discount").desc_nulls_last()))
                    .cast("int"))


PROMO_EFFICIENCY_COMPARE_SQL = with_prelude("""
WITH p AS (
  SELECT d.promo_type, count(*) AS sale_lines,
         CAST(sum(s.qty * s.unit_price * (1 - s.discount_pct)) AS DOUBLE)
           / count(s.qty * s.unit_price * (1 - s.discount_pct)) AS avg_revenue,
         CAST(sum(s.qty * s.unit_price * s.discount_pct) AS DECIMAL(37,6)) AS total_discount
  FROM sales s JOIN dim_promotion d ON s.promo_key = d.promo_key GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY avg_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY total_discount DESC NULLS LAST) AS INTEGER) AS discount_rank
FROM p
""")


def promotion_window_violations(star: Star) -> DataFrame:
    """Sale lines carrying a promotion on a day outside the promotion's window."""
    promos = star.promotions.select("promo_key", "start_date", "end_date")
    lines = star.with_day(star.sales.select("sales_id", "promo_key", "date_key")).join(promos, "promo_key")
    day, start, end = F.col("full_date"), F.col("start_date"), F.col("end_date")
    inside = (start.isNull() | (start <= day)) & (end.isNull() | (day <= end)) \
        & ~(start.isNotNull() & end.isNotNull() & (end < start))
    return lines.where(~inside).select("sales_id", "promo_key", "full_date", "start_date", "end_date")


PROMOTION_WINDOW_VIOLATIONS_SQL = with_prelude("""
SELECT s.sales_id, s.promo_key, c.full_date, p.start_date, p.end_date
FROM sales s JOIN calendar c ON s.date_key = c.date_key JOIN dim_promotion p ON s.promo_key = p.promo_key
WHERE NOT ((p.start_date IS NULL OR p.start_date <= c.full_date) AND (p.end_date IS NULL OR c.full_date <= p.end_date)
           AND NOT (p.start_date IS NOT NULL AND p.end_date IS NOT NULL AND p.end_date < p.start_date))
""")


def promotion_lift(star: Star, baseline_days: int = 28) -> DataFrame:
    """Per promotion, daily revenue of its products in its window against the days before.

    A range sum over days is cum(last) - cum(first - 1), where cum is a
    product's cumulative daily revenue. Each (promotion, product) pair asks for
    cum at four days; those lookups are unioned with the product's daily
    revenue rows and one running sum per product (ordered by day, revenue
    rows before lookups of the same day) answers them all. A product's window
    partition holds its sale days (at most the calendar) plus four rows per
    promotion carrying it: no day-by-day expansion of promotions, no join to a
    dense calendar.
    """
    start, end = model.CALENDAR_START, model.CALENDAR_END
    by_day = enriched_lines(star).groupBy("product_key", "promo_key", "full_date").agg(
        F.sum(F.coalesce("revenue", F.lit(0))).alias("rev"))
    # Read by two branches below; written once so the sales are deduplicated once.
    by_day = materialize(by_day, "promotion_lift")
    pairs = by_day.where(F.col("promo_key").isNotNull()).select("promo_key", "product_key").distinct()
    promos = star.promotions.select("promo_key", "promo_type", "start_date", "end_date") \
        .where(F.col("start_date").isNotNull())
    first = F.greatest(F.col("start_date"), F.lit(start).cast("date"))
    last = F.least(F.coalesce(F.col("end_date"), F.lit(end).cast("date")), F.lit(end).cast("date"))
    windows = promos.select("promo_key", "promo_type", "start_date", first.alias("w_first"), last.alias("w_last")) \
        .withColumn("window_days", (F.datediff("w_last", "w_first") + 1).cast("int")) \
        .where(F.col("window_days") > 0) \
        .join(pairs.select("promo_key").distinct(), "promo_key", "left_semi")

    def point(part: str, sign: int, day):
        return F.struct(F.lit(part).alias("part"), F.lit(sign).alias("sign"), day.alias("day"))

    lookups = pairs.join(windows, "promo_key").select(
        "promo_key", "product_key",
        F.explode(F.array(
            point("w", 1, F.col("w_last")), point("w", -1, F.date_sub("w_first", 1)),
            point("b", 1, F.date_sub("start_date", 1)),
            point("b", -1, F.date_sub("start_date", baseline_days + 1)),
        )).alias("p"),
    ).select("product_key", F.col("p.day").alias("day"), F.lit(0).cast("long").alias("cents"),
             F.lit(1).alias("is_lookup"), "promo_key", "p.part", "p.sign")
    # Whole cents as 64-bit integers: exact (ANSI arithmetic fails rather than
    # overflow) and much cheaper to accumulate than 38-digit decimals.
    revenue_rows = by_day.groupBy("product_key", "full_date").agg(
        F.sum((F.col("rev") * 100).cast("long")).alias("cents")
    ).select("product_key", F.col("full_date").alias("day"), "cents", F.lit(0).alias("is_lookup"),
             F.lit(None).cast("long").alias("promo_key"), F.lit(None).cast("string").alias("part"),
             F.lit(None).cast("int").alias("sign"))
    upto = Window.partitionBy("product_key").orderBy("day", "is_lookup") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = revenue_rows.unionByName(lookups).withColumn("cum", F.sum("cents").over(upto)) \
        .where(F.col("is_lookup") == 1).withColumn("v", F.col("sign") * F.col("cum"))
    sums = answered.groupBy("promo_key").agg(
        (F.sum(F.when(F.col("part") == "w", F.col("v"))).cast("decimal(38,2)") / 100).alias("w_rev"),
        (F.sum(F.when(F.col("part") == "b", F.col("v"))).cast("decimal(38,2)") / 100).alias("b_rev"),
    )
    out = windows.join(sums, "promo_key", "left")
    wd = F.coalesce("w_rev", F.lit(0)).cast("double") / F.col("window_days")
    bd = F.coalesce("b_rev", F.lit(0)).cast("double") / baseline_days
    return out.select("promo_key", "promo_type", "window_days", wd.alias("window_daily"), bd.alias("baseline_daily")) \
        .withColumn("lift", F.when(F.col("baseline_daily") != 0,
                                   F.col("window_daily") / F.col("baseline_daily") - 1))


PROMOTION_LIFT_SQL = with_prelude("""
WITH pd AS (SELECT product_key, full_date, sum(coalesce(revenue, 0)) AS rev FROM lines GROUP BY 1, 2),
pp AS (SELECT DISTINCT promo_key, product_key FROM lines WHERE promo_key IS NOT NULL),
w AS (SELECT promo_key, promo_type, start_date, greatest(start_date, DATE '2024-01-01') AS w_first,
             least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') AS w_last
      FROM dim_promotion WHERE start_date IS NOT NULL),
w2 AS (SELECT *, CAST(w_last - w_first + 1 AS INTEGER) AS window_days FROM w WHERE w_last >= w_first
       AND promo_key IN (SELECT promo_key FROM pp))
SELECT w2.promo_key, w2.promo_type, w2.window_days,
  CAST(coalesce((SELECT sum(pd.rev) FROM pp JOIN pd ON pp.product_key = pd.product_key
     WHERE pp.promo_key = w2.promo_key AND pd.full_date BETWEEN w2.w_first AND w2.w_last), 0) AS DOUBLE)
     / w2.window_days AS window_daily,
  CAST(coalesce((SELECT sum(pd.rev) FROM pp JOIN pd ON pp.product_key = pd.product_key
     WHERE pp.promo_key = w2.promo_key AND pd.full_date BETWEEN w2.start_date - INTERVAL 28 DAY
       AND w2.start_date - INTERVAL 1 DAY), 0) AS DOUBLE) / 28 AS baseline_daily,
  CASE WHEN coalesce((SELECT sum(pd.rev) FROM pp JOIN pd ON pp.product_key = pd.product_key
     WHERE pp.promo_key = w2.promo_key AND pd.full_date BETWEEN w2.start_date - INTERVAL 28 DAY
       AND w2.start_date - INTERVAL 1 DAY), 0) <> 0 THEN
  (CAST(coalesce((SELECT sum(pd.rev) FROM pp JOIN pd ON pp.product_key = pd.product_key
     WHERE pp.promo_key = w2.promo_key AND pd.full_date BETWEEN w2.w_first AND w2.w_last), 0) AS DOUBLE)
     / w2.window_days)
  / (CAST((SELECT sum(pd.rev) FROM pp JOIN pd ON pp.product_key = pd.product_key
     WHERE pp.promo_key = w2.promo_key AND pd.full_date BETWEEN w2.start_date - INTERVAL 28 DAY
       AND w2.start_date - INTERVAL 1 DAY) AS DOUBLE) / 28) - 1 END AS lift
FROM w2
""")

# --------------------------------------------------------------------------
# Customer identity
# --------------------------------------------------------------------------


def customer_identity_resolution(dim_customer: DataFrame) -> DataFrame:
    """Group customer rows linked, transitively, by a shared customer_id or email.

    Emails are compared trimmed and lower-cased, and only when they have
    exactly one '@' with text on both sides. Every row gets the least
    customer_key of its group and the group's size.
    """
    by_id = dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_key", F.concat(F.lit("id:"), F.col("customer_id")).alias("value"))
    by_email = dim_customer.select("customer_key", text.normalized_email().alias("email")) \
        .where(F.col("email").isNotNull()).select("customer_key", F.concat(F.lit("email:"), F.col("email"))
                                                  .alias("value"))
    return connected_components(dim_customer.select("customer_key"), "customer_key", by_id.unionByName(by_email))


CUSTOMER_IDENTITY_RESOLUTION_SQL = r"""
WITH RECURSIVE v AS (
  SELECT customer_key, 'id:' || customer_id AS value FROM dim_customer WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT customer_key, 'email:' || e FROM (
    SELECT customer_key, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM dim_customer)
  WHERE regexp_full_match(e, '[^@]+@[^@]+')
),
link AS (
  SELECT a.customer_key AS a, b.customer_key AS b FROM v a JOIN v b ON a.value = b.value
  UNION SELECT customer_key, customer_key FROM dim_customer
),
reach(a, b) AS (
  SELECT a, b FROM link
  UNION
  SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a
),
g AS (SELECT a AS customer_key, min(b) AS group_key FROM reach GROUP BY a)
SELECT customer_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM g
"""

# --------------------------------------------------------------------------
# Channel mix and weekday profile
# --------------------------------------------------------------------------

CHANNELS = ("Online", "Retail")


def category_channel_mix(star: Star, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """Monthly revenue per category with one column per sales channel and the online share.

    One aggregation pass with a conditional sum per listed channel (the
    channel values are given, so no extra pass looks them up); lines of other
    channels count only in ``total_revenue``.
    """
    lines = enriched_lines(star)
    per_channel = [F.sum(F.when(F.col("channel") == c, F.col("revenue"))).cast("decimal(35,2)")
                   .alias(f"{c.lower()}_revenue") for c in channels]
    out = lines.groupBy("category", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num")) \
        .agg(*per_channel, F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"))
    return out.withColumn("online_share", measures.ratio(F.col("online_revenue"), F.col("total_revenue")))


CATEGORY_CHANNEL_MIX_SQL = with_prelude("""
SELECT category, CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
       CAST(sum(revenue) FILTER (WHERE channel = 'Online') AS DECIMAL(35,2)) AS online_revenue,
       CAST(sum(revenue) FILTER (WHERE channel = 'Retail') AS DECIMAL(35,2)) AS retail_revenue,
       CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue,
       CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) FILTER (WHERE channel = 'Online') AS DOUBLE)
            / CAST(sum(revenue) AS DOUBLE) END AS online_share
FROM lines GROUP BY 1, 2, 3
""")


def weekday_revenue_profile(star: Star) -> DataFrame:
    """Per channel and ISO weekday (1 = Monday): lines, revenue and mean revenue per trading day.

    Trading days are the calendar days of that weekday with at least one line
    in the channel.
    """
    lines = enriched_lines(star).withColumn("weekday", ((F.dayofweek("full_date") + 5) % 7 + 1).cast("int"))
    daily = lines.groupBy("channel", "weekday", "full_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    return daily.groupBy("channel", "weekday").agg(
        F.sum("n").alias("lines"),
        F.sum("rev").cast("decimal(35,2)").alias("revenue"),
        F.count(F.lit(1)).alias("trading_days"),
    ).withColumn("avg_daily_revenue", measures.ratio(F.col("revenue"), F.col("trading_days")))


WEEKDAY_REVENUE_PROFILE_SQL = with_prelude("""
SELECT channel, CAST(isodow(full_date) AS INTEGER) AS weekday, count(*) AS lines,
       CAST(sum(revenue) AS DECIMAL(35,2)) AS revenue, count(DISTINCT full_date) AS trading_days,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT full_date) AS avg_daily_revenue
FROM lines GROUP BY 1, 2
""")
