"""The thirty business reports over a star.

Each report is a function of a ``Star`` returning a lazy DataFrame. Parameters
default to the values the reports were written with. Beside each report lives
its reference SQL (DuckDB dialect, over the raw tables registered as views),
written independently, against which the tests check the DataFrame version.

Revenue has three meanings and each report uses its own:
``gross`` = qty * unit_price, ``net_exact`` = gross * (1 - discount) unrounded,
``revenue`` = net_exact rounded per line (see ``functions.measures``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import calendar, measures, text
from retailstar.operators.ordering import rank_within
from retailstar.operators.scalars import scalar_row
from retailstar.plans.star import Star, enriched_lines, with_prelude
from retailstar.sources.tables import materialize

# --------------------------------------------------------------------------
# Select, filter, sort
# --------------------------------------------------------------------------


def customer_email_domains(star: Star) -> DataFrame:
    """Every customer with signup date, segment and the domain part of the email."""
    return star.dim_customer.select(
        "first_name", "last_name", "signup_date", "segment", text.email_domain().alias("email_domain")
    )


CUSTOMER_EMAIL_DOMAINS_SQL = """
SELECT first_name, last_name, signup_date, segment,
       CASE WHEN email IS NULL THEN NULL
            WHEN position('@' IN email) = 0 THEN ''
            ELSE split_part(email, '@', 2) END AS email_domain
FROM dim_customer
"""


def active_products(star: Star) -> DataFrame:
    """Active products by category, then by descending list price."""
    return (
        star.dim_product.where(F.col("active"))
        .select("product_name", "category", "subcategory", "unit_price", "active")
        .orderBy(F.col("category").asc_nulls_last(), F.col("unit_price").desc_nulls_last())
    )


ACTIVE_PRODUCTS_SQL = """
SELECT product_name, category, subcategory, unit_price, active
FROM dim_product WHERE active
ORDER BY category ASC NULLS LAST, unit_price DESC NULLS LAST
"""


def active_promotions(star: Star, as_of: str | None = None) -> DataFrame:
    """Promotions whose window contains ``as_of`` (today by default), both ends included."""
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    return star.dim_promotion.where(
        (F.col("start_date") <= day) & (day <= F.col("end_date"))
    ).select("promo_id", "promo_type", "discount_pct", "start_date", "end_date")


def active_promotions_sql(as_of: str) -> str:
    return f"""
SELECT promo_id, promo_type, discount_pct, start_date, end_date
FROM dim_promotion WHERE DATE '{as_of}' BETWEEN start_date AND end_date
"""


def stores_in_regions(star: Star, regions: Sequence[str] = ("Alberta", "Ontario")) -> DataFrame:
    """Stores whose region is exactly one of ``regions``."""
    return star.dim_store.where(F.col("region").isin(list(regions))).select("store_name", "city", "region")


def stores_in_regions_sql(regions: Sequence[str]) -> str:
    listed = ", ".join("'" + r.replace("'", "''") + "'" for r in regions)
    return f"SELECT store_name, city, region FROM dim_store WHERE region IN ({listed})"


def first_calendar_days(spark: SparkSession, n: int = 10) -> DataFrame:
    """The earliest ``n`` days of the calendar."""
    return (
        calendar.build_dim_date(spark)
        .select("date_key", "full_date", "month_name", F.col("year"))
        .orderBy("full_date")
        .limit(n)
    )


# --------------------------------------------------------------------------
# Aggregates and KPIs
# --------------------------------------------------------------------------


def sales_kpis(star: Star) -> DataFrame:
    """One row: total revenue, total quantity and the unweighted mean discount."""
    return enriched_lines(star).agg(
        F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"),
        F.sum("qty").cast("decimal(20,2)").alias("total_quantity"),
        measures.mean("discount_pct").alias("avg_discount"),
    )


SALES_KPIS_SQL = with_prelude("""
SELECT CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue,
       CAST(sum(qty) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(discount_pct) AS DOUBLE) / count(discount_pct) AS avg_discount
FROM lines
""")


def category_price_profile(star: Star) -> DataFrame:
    """Mean list price and product count per (category, subcategory), inactive included."""
    return star.dim_product.groupBy("category", "subcategory").agg(
        measures.mean("unit_price").alias("avg_price"),
        F.count(F.lit(1)).alias("product_count"),
    )


CATEGORY_PRICE_PROFILE_SQL = """
SELECT category, subcategory,
       CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
       count(*) AS product_count
FROM dim_product GROUP BY category, subcategory
"""


def top_categories(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` categories with the highest total revenue."""
    return (
        enriched_lines(star)
        .groupBy("category")
        .agg(F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
        .limit(n)
    )


TOP_CATEGORIES_SQL = with_prelude("""
SELECT category, CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue
FROM lines GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST
LIMIT 3
""")


def _promoted_sales(star: Star) -> DataFrame:
    promos = star.promotions.select("promo_key", "promo_type")
    return star.sales.join(promos, "promo_key")


def best_promo_type(star: Star, n: int = 1) -> DataFrame:
    """Promotion type with the highest mean unrounded net revenue per sale line."""
    return (
        _promoted_sales(star)
        .groupBy("promo_type")
        .agg(measures.mean(measures.net_exact()).alias("avg_revenue"))
        .orderBy(F.col("avg_revenue").desc_nulls_last(), F.col("promo_type").asc_nulls_last())
        .limit(n)
    )


BEST_PROMO_TYPE_SQL = with_prelude("""
SELECT p.promo_type,
       CAST(sum(s.qty * s.unit_price * (1 - s.discount_pct)) AS DOUBLE)
         / count(s.qty * s.unit_price * (1 - s.discount_pct)) AS avg_revenue
FROM sales s JOIN dim_promotion p ON s.promo_key = p.promo_key
GROUP BY p.promo_type
ORDER BY avg_revenue DESC NULLS LAST, promo_type ASC NULLS LAST
LIMIT 1
""")


def customers_per_segment(star: Star) -> DataFrame:
    """Customers per segment as stored, largest first."""
    return (
        star.dim_customer.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("segment").asc_nulls_last())
    )


CUSTOMERS_PER_SEGMENT_SQL = """
SELECT segment, count(*) AS customer_count FROM dim_customer GROUP BY segment
ORDER BY customer_count DESC, segment ASC NULLS LAST
"""

# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def sales_detail(star: Star) -> DataFrame:
    """Every sale with known customer, product and store, and its gross amount."""
    customers = star.dim_customer.select("customer_key", text.full_name().alias("customer_name"))
    products = star.dim_product.select("product_key", "product_name")
    stores = star.stores.select("store_key", "store_name")
    return (
        star.sales.join(customers, "customer_key")
        .join(products, "product_key")
        .join(stores, "store_key")
        .select("customer_name", "product_name", "store_name", measures.gross().alias("revenue"))
    )


SALES_DETAIL_SQL = with_prelude("""
SELECT c.first_name || ' ' || c.last_name AS customer_name, p.product_name, st.store_name,
       CAST(s.qty * s.unit_price AS DECIMAL(21,4)) AS revenue
FROM sales s
JOIN dim_customer c ON s.customer_key = c.customer_key
JOIN dim_product p ON s.product_key = p.product_key
JOIN dim_store st ON s.store_key = st.store_key
""")


def customers_without_purchases(star: Star) -> DataFrame:
    """Customers whose key appears in no sale row."""
    return star.dim_customer.join(star.sale_rows.select("customer_key").distinct(), "customer_key", "left_anti") \
        .select("first_name", "last_name", "email")


CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT c.first_name, c.last_name, c.email FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.customer_key = c.customer_key)
"""


def products_never_sold(star: Star) -> DataFrame:
    """Products whose key appears in no sale row, active or not."""
    return star.dim_product.join(star.sale_rows.select("product_key").distinct(), "product_key", "left_anti") \
        .select("product_name", "category", "unit_price")


PRODUCTS_NEVER_SOLD_SQL = """
SELECT p.product_name, p.category, p.unit_price FROM dim_product p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.product_key = p.product_key)
"""


def entity_directory(star: Star) -> DataFrame:
    """Distinct store names and customer full names, labelled by type."""
    stores = star.dim_store.select(F.col("store_name").alias("entity_name"), F.lit("Store").alias("entitytype"))
    customers = star.dim_customer.select(text.full_name().alias("entity_name"),
                                         F.lit("Customer").alias("entitytype"))
    return stores.unionByName(customers).distinct()


ENTITY_DIRECTORY_SQL = """
SELECT store_name AS entity_name, 'Store' AS entitytype FROM dim_store
UNION
SELECT first_name || ' ' || last_name, 'Customer' FROM dim_customer
"""


def store_sales_summary(star: Star) -> DataFrame:
    """Gross sales and distinct buying customers per store name, highest first."""
    stores = star.stores.select("store_key", "store_name")
    return (
        star.sales.join(stores, "store_key")
        .groupBy("store_name")
        .agg(
            F.sum(measures.gross()).cast("decimal(31,4)").alias("total_sales"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("store_name").asc_nulls_last())
    )


STORE_SALES_SUMMARY_SQL = with_prelude("""
SELECT st.store_name, CAST(sum(s.qty * s.unit_price) AS DECIMAL(31,4)) AS total_sales,
       count(DISTINCT s.customer_key) AS unique_customers
FROM sales s JOIN dim_store st ON s.store_key = st.store_key
GROUP BY st.store_name
ORDER BY total_sales DESC NULLS LAST, store_name ASC NULLS LAST
""")

# --------------------------------------------------------------------------
# Conditional logic and subqueries
# --------------------------------------------------------------------------


def revenue_bands(star: Star, low: float = 50, high: float = 100) -> DataFrame:
    """Label each enriched line High (> high), Medium (low..high) or Low (else, NULL included)."""
    r = F.col("revenue")
    label = F.when(r > F.lit(high), "High").when((r >= F.lit(low)) & (r <= F.lit(high)), "Medium") \
        .otherwise("Low")
    return enriched_lines(star).select("product_name", "revenue", label.alias("revenue_label"))


def revenue_bands_sql(low: float = 50, high: float = 100) -> str:
    return with_prelude(f"""
SELECT product_name, revenue,
       CASE WHEN revenue > {high} THEN 'High'
            WHEN revenue BETWEEN {low} AND {high} THEN 'Medium'
            ELSE 'Low' END AS revenue_label
FROM lines
""")


def customers_by_email(star: Star, text_part: str = "gmail.com") -> DataFrame:
    """Customers whose email contains ``text_part`` anywhere (case-sensitive)."""
    return star.dim_customer.where(F.col("email").contains(text_part)) \
        .select("first_name", "last_name", "email")


def customers_by_email_sql(text_part: str) -> str:
    return f"SELECT first_name, last_name, email FROM dim_customer WHERE contains(email, '{text_part}')"


def products_by_name(star: Star, prefix: str = "S", suffix: str = "er") -> DataFrame:
    """Products whose name starts with ``prefix`` or ends with ``suffix`` (case-sensitive)."""
    name = F.col("product_name")
    return star.dim_product.where(name.startswith(prefix) | name.endswith(suffix)) \
        .select("product_name", "unit_price")


def products_by_name_sql(prefix: str = "S", suffix: str = "er") -> str:
    return f"""
SELECT product_name, unit_price FROM dim_product
WHERE starts_with(product_name, '{prefix}') OR ends_with(product_name, '{suffix}')
"""


def products_above_avg_price(star: Star) -> DataFrame:
    """Products priced strictly above the mean list price (compared exactly)."""
    p = star.dim_product
    stats = scalar_row(p, total=F.sum("unit_price"), count=F.count("unit_price"))
    return p.where(F.col("unit_price") * stats["count"] > stats["total"]).select("product_name", "unit_price")


PRODUCTS_ABOVE_AVG_PRICE_SQL = """
SELECT product_name, unit_price FROM dim_product
WHERE unit_price * (SELECT count(unit_price) FROM dim_product)
      > (SELECT sum(unit_price) FROM dim_product)
"""


def customers_above_avg_revenue(star: Star) -> DataFrame:
    """Customers whose gross purchases exceed the mean per-customer total.

    The mean is over customer totals including the one group of anonymous
    lines; ``total * groups > sum of totals`` compares exactly.
    """
    totals = star.sales.groupBy("customer_key").agg(F.sum(measures.gross()).alias("total"))
    # One row per customer, read by the mean and by the filter: written once.
    totals = materialize(totals, "customers_above_avg_revenue")
    stats = scalar_row(totals, grand=F.sum("total"), groups=F.count(F.lit(1)))
    qualifying = totals.where(F.col("customer_key").isNotNull() & (F.col("total") * stats["groups"] > stats["grand"]))
    return star.dim_customer.join(qualifying.select("customer_key"), "customer_key", "left_semi") \
        .select("first_name", "last_name")


CUSTOMERS_ABOVE_AVG_REVENUE_SQL = with_prelude("""
WITH totals AS (SELECT customer_key, sum(qty * unit_price) AS total FROM sales GROUP BY customer_key)
SELECT c.first_name, c.last_name FROM dim_customer c
WHERE c.customer_key IN (
  SELECT customer_key FROM totals
  WHERE total * (SELECT count(*) FROM totals) > (SELECT sum(total) FROM totals))
""")

# --------------------------------------------------------------------------
# Windows
# --------------------------------------------------------------------------


def customer_order_values(star: Star) -> DataFrame:
    """Each sale's gross amount beside its customer's total and mean line amount.

    Per-customer figures are aggregated (partially, before the shuffle) and
    joined back, rather than computed in a window: the anonymous lines form
    one group that may hold a large share of all sales, so its figures are two
    scalars instead of one oversized window partition.
    """
    lines = star.sales.select("customer_key", "order_id", measures.gross().alias("revenue"))
    known = lines.where(F.col("customer_key").isNotNull())
    per_customer = known.groupBy("customer_key").agg(
        F.sum("revenue").cast("decimal(31,4)").alias("total_revenue_per_customer"),
        measures.mean("revenue").alias("avg_order_value_per_customer"),
    )
    anonymous = lines.where(F.col("customer_key").isNull())
    anon = scalar_row(anonymous, total=F.sum("revenue").cast("decimal(31,4)"), mean=measures.mean("revenue"))
    anon_total, anon_mean = anon["total"], anon["mean"]
    cols = ["customer_key", "order_id", "revenue", "total_revenue_per_customer", "avg_order_value_per_customer"]
    return known.join(per_customer, "customer_key").select(*cols).unionByName(
        anonymous.select("customer_key", "order_id", "revenue",
                         anon_total.alias("total_revenue_per_customer"),
                         anon_mean.alias("avg_order_value_per_customer"))
    )


CUSTOMER_ORDER_VALUES_SQL = with_prelude("""
SELECT customer_key, order_id, CAST(qty * unit_price AS DECIMAL(21,4)) AS revenue,
       CAST(sum(qty * unit_price) OVER (PARTITION BY customer_key) AS DECIMAL(31,4)) AS total_revenue_per_customer,
       CAST(sum(qty * unit_price) OVER (PARTITION BY customer_key) AS DOUBLE)
         / count(*) OVER (PARTITION BY customer_key) AS avg_order_value_per_customer
FROM sales
""")


def product_rank_in_category(star: Star) -> DataFrame:
    """Rank product names by total revenue within each category; ties share a rank."""
    totals = enriched_lines(star).groupBy("category", "product_name").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("total_revenue")
    )
    ranked = rank_within(totals, ["category"], "total_revenue", tiebreak=["product_name"],
                         name="revenue_rank")
    return ranked.select("category", "product_name", "total_revenue", "revenue_rank")


PRODUCT_RANK_IN_CATEGORY_SQL = with_prelude("""
SELECT category, product_name, CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY sum(revenue) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM lines GROUP BY category, product_name
""")


def _daily_revenue(star: Star) -> DataFrame:
    return enriched_lines(star).groupBy("full_date").agg(
        F.sum("revenue").cast("decimal(35,2)").alias("daily_revenue")
    )


def running_daily_revenue(star: Star) -> DataFrame:
    """Daily revenue and its running total in date order.

    The ordered window runs after the daily aggregate, over at most one row
    per calendar day, so its single partition is bounded by the calendar.
    """
    upto = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _daily_revenue(star)
        .withColumn("running_total_revenue", F.sum("daily_revenue").over(upto).cast("decimal(38,2)"))
        .orderBy("full_date")
    )


RUNNING_DAILY_REVENUE_SQL = with_prelude("""
SELECT full_date, CAST(sum(revenue) AS DECIMAL(35,2)) AS daily_revenue,
       CAST(sum(sum(revenue)) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total_revenue
FROM lines GROUP BY full_date ORDER BY full_date
""")


def sale_diff_from_avg(star: Star) -> DataFrame:
    """Each enriched line's revenue minus the mean revenue of all enriched lines."""
    lines = enriched_lines(star)
    avg = lines.select(measures.mean("revenue")).scalar()
    return lines.select("sales_id", "revenue", (F.col("revenue").cast("double") - avg).alias("diff_from_avg"))


SALE_DIFF_FROM_AVG_SQL = with_prelude("""
SELECT sales_id, revenue,
       CAST(revenue AS DOUBLE) - (SELECT CAST(sum(revenue) AS DOUBLE) / count(revenue) FROM lines) AS diff_from_avg
FROM lines
""")


def first_order_per_customer(star: Star) -> DataFrame:
    """Each customer's earliest sale line; anonymous lines form one customer.

    Earliest is the smallest (date_key, order_id, sales_id) with NULL order ids
    last. A min over a struct is a partial aggregate, so a customer with very
    many lines is reduced before the shuffle instead of sorted in one task.
    """
    first = star.sales.groupBy("customer_key").agg(
        F.min(F.struct("date_key", F.col("order_id").isNull().alias("no_order"), "order_id", "sales_id"))
        .alias("first")
    )
    return first.select("customer_key", F.col("first.order_id").alias("order_id"),
                        F.col("first.date_key").alias("date_key"), F.lit(1).alias("rn"))


FIRST_ORDER_PER_CUSTOMER_SQL = with_prelude("""
SELECT customer_key, order_id, date_key, CAST(rn AS INTEGER) AS rn FROM (
  SELECT customer_key, order_id, date_key,
         row_number() OVER (PARTITION BY customer_key ORDER BY date_key, order_id NULLS LAST, sales_id) AS rn
  FROM sales) WHERE rn = 1
""")

# --------------------------------------------------------------------------
# Combined
# --------------------------------------------------------------------------


def top_customers(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` customer names with the highest gross purchases, namesakes merged."""
    customers = star.dim_customer.select("customer_key", "first_name", "last_name")
    return (
        star.sales.join(customers, "customer_key")
        .groupBy("first_name", "last_name")
        .agg(F.sum(measures.gross()).cast("decimal(31,4)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("first_name").asc_nulls_last(),
                 F.col("last_name").asc_nulls_last())
        .limit(n)
    )


TOP_CUSTOMERS_SQL = with_prelude("""
SELECT c.first_name, c.last_name, CAST(sum(s.qty * s.unit_price) AS DECIMAL(31,4)) AS total_revenue
FROM sales s JOIN dim_customer c ON s.customer_key = c.customer_key
GROUP BY c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST
LIMIT 5
""")


def biggest_discount_promo_type(star: Star, n: int = 1) -> DataFrame:
    """Promotion type that gave away the largest total discount amount."""
    return (
        _promoted_sales(star)
        .groupBy("promo_type")
        .agg(F.sum(measures.discount_amount()).cast("decimal(37,6)").alias("total_discount"))
        .orderBy(F.col("total_discount").desc_nulls_last(), F.col("promo_type").asc_nulls_last())
        .limit(n)
    )


BIGGEST_DISCOUNT_PROMO_TYPE_SQL = with_prelude("""
SELECT p.promo_type, CAST(sum(s.qty * s.unit_price * s.discount_pct) AS DECIMAL(37,6)) AS total_discount
FROM sales s JOIN dim_promotion p ON s.promo_key = p.promo_key
GROUP BY p.promo_type
ORDER BY total_discount DESC NULLS LAST, promo_type ASC NULLS LAST
LIMIT 1
""")


def best_store_product_pair(star: Star, n: int = 1) -> DataFrame:
    """The (store name, product name) pair with the highest total revenue."""
    return (
        enriched_lines(star)
        .groupBy("store_name", "product_name")
        .agg(F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("store_name").asc_nulls_last(),
                 F.col("product_name").asc_nulls_last())
        .limit(n)
    )


BEST_STORE_PRODUCT_PAIR_SQL = with_prelude("""
SELECT store_name, product_name, CAST(sum(revenue) AS DECIMAL(35,2)) AS total_revenue
FROM lines GROUP BY store_name, product_name
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT 1
""")


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month, in month order."""
    return (
        enriched_lines(star)
        .groupBy(F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num"))
        .agg(F.sum("revenue").cast("decimal(35,2)").alias("monthly_revenue"))
        .orderBy("year_num", "month_num")
    )


MONTHLY_REVENUE_SQL = with_prelude("""
SELECT CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
       CAST(sum(revenue) AS DECIMAL(35,2)) AS monthly_revenue
FROM lines GROUP BY 1, 2 ORDER BY 1, 2
""")


def revenue_drop_days(star: Star) -> DataFrame:
    """Days whose revenue fell below that of the previous day with sales."""
    prev = F.lag("daily_revenue").over(Window.orderBy("full_date"))
    return (
        _daily_revenue(star)
        .withColumn("prev_day_revenue", prev)
        .where(F.col("daily_revenue") < F.col("prev_day_revenue"))
        .orderBy("full_date")
    )


REVENUE_DROP_DAYS_SQL = with_prelude("""
WITH daily AS (SELECT full_date, CAST(sum(revenue) AS DECIMAL(35,2)) AS daily_revenue FROM lines GROUP BY full_date)
SELECT * FROM (
  SELECT full_date, daily_revenue, lag(daily_revenue) OVER (ORDER BY full_date) AS prev_day_revenue FROM daily)
WHERE daily_revenue < prev_day_revenue ORDER BY full_date
""")
