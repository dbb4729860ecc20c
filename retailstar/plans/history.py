"""Dimension change jobs and reports over dimension history.

Merges apply a change feed to a dimension; histories keep type 2 versions;
the as-of reports look a sale up in the version valid on its day. The
scheduled revenue-drop alerting also lives here: it appends one day's alerts
per run behind a high-water mark.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import measures
from retailstar.operators import changes as ch
from retailstar.plans.analytics import revenue_drop_alerts
from retailstar.plans.star import Star, with_prelude
from retailstar.sources.tables import TableStore

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "segment"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory", "unit_price", "active"]
PRICE_ATTRS = ["unit_price", "active"]

# --------------------------------------------------------------------------
# Merges
# --------------------------------------------------------------------------


def merge_customer_changes(dim_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer dimension after the latest change per customer_id."""
    return ch.merge_dimension(dim_customer, changes, "customer_id", "customer_key", CUSTOMER_ATTRS,
                              {"signup_date": F.to_date("changed_at")})


def merge_product_changes(dim_product: DataFrame, changes: DataFrame) -> DataFrame:
    """The product dimension after the latest change per product_id."""
    return ch.merge_dimension(dim_product, changes, "product_id", "product_key", PRODUCT_ATTRS)


def merge_into_table(store: TableStore, table: str, initial: DataFrame, changes: DataFrame, merge,
                     schema) -> DataFrame:
    """Merge ``changes`` into the committed dimension ``table`` and commit the result.

    The first run starts from ``initial``. The merged rows become the new
    version only when their commit is recorded, so a stopped run leaves the
    previous version in place and a rerun merges it again to the same rows.
    """
    current = store.read_latest(table, schema) if store.exists(table) else initial
    store.commit(table, merge(current, changes))
    return store.read_latest(table, schema)


_MERGE_SQL = """
WITH once AS (SELECT DISTINCT ON (change_id) * FROM {changes} WHERE op IN ('U', 'D')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {id} ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM once) WHERE rn = 1),
kept AS (
  SELECT d.{key}, d.{id}, {updated}{extra_keep}
  FROM {dim} d LEFT JOIN latest l ON d.{id} = l.{id}
  WHERE l.op IS NULL OR l.op <> 'D'),
ins AS (
  SELECT (SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY l.{id}) AS {key}, l.{id},
         {inserted}{extra_insert}
  FROM latest l WHERE l.op = 'U' AND l.{id} NOT IN (SELECT {id} FROM {dim} WHERE {id} IS NOT NULL))
SELECT * FROM kept UNION ALL SELECT * FROM ins
"""

MERGE_CUSTOMER_CHANGES_SQL = _MERGE_SQL.format(
    changes="customer_changes", dim="dim_customer", id="customer_id", key="customer_key",
    updated=", ".join(f"CASE WHEN l.op = 'U' THEN l.{a} ELSE d.{a} END AS {a}" for a in CUSTOMER_ATTRS),
    extra_keep=", d.signup_date",
    inserted=", ".join(f"l.{a}" for a in CUSTOMER_ATTRS), extra_insert=", CAST(l.changed_at AS DATE)",
)

MERGE_PRODUCT_CHANGES_SQL = _MERGE_SQL.format(
    changes="product_changes", dim="dim_product", id="product_id", key="product_key",
    updated=", ".join(f"CASE WHEN l.op = 'U' THEN l.{a} ELSE d.{a} END AS {a}" for a in PRODUCT_ATTRS),
    extra_keep="", inserted=", ".join(f"l.{a}" for a in PRODUCT_ATTRS), extra_insert="",
)

# --------------------------------------------------------------------------
# Type 2 histories
# --------------------------------------------------------------------------

CUSTOMER_HISTORY_COLUMNS = ["customer_id", "version", *CUSTOMER_ATTRS, "valid_from", "valid_to", "is_current"]
PRICE_HISTORY_COLUMNS = ["product_id", "version", *PRICE_ATTRS, "valid_from", "valid_to", "is_current"]


def customer_segment_history(dim_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 versions of customer name, email and segment per customer_id."""
    return ch.build_history(dim_customer, changes, "customer_id", "customer_key", CUSTOMER_ATTRS) \
        .select(*CUSTOMER_HISTORY_COLUMNS)


def product_price_history(dim_product: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 versions of product list price and active flag per product_id."""
    return ch.build_history(dim_product, changes, "product_id", "product_key", PRICE_ATTRS) \
        .select(*PRICE_HISTORY_COLUMNS)


def history_table(store: TableStore, table: str, dim: DataFrame, changes: DataFrame, id_col: str,
                  key_col: str, attrs: list[str], columns: list[str]) -> DataFrame:
    """Keep a committed history table: built on the first run, extended afterwards.

    Changes are told by their ``change_id``: those that an earlier run applied
    are passed over, so feeds may overlap or come twice. They are stored beside
    the history, whose commit names the stored changes that it holds; what a
    stopped run stored without a history is read again from the feed.
    """
    feed, last = f"{table}_changes", store.latest(table)
    held = json.loads(last["mark"]) if last else []
    applied = store.read_versions(feed, held, changes.schema)
    fresh = changes.where(F.col("op").isin("U", "D")).join(applied.select("change_id"), "change_id", "left_anti")
    stored = store.commit(feed, fresh.select(*changes.columns))["version"]
    new = store.read_versions(feed, [stored], changes.schema)
    if last is None:
        hist = ch.build_history(dim, new, id_col, key_col, attrs)
    elif new.isEmpty():
        return store.read_latest(table)
    else:
        hist = ch.extend_history(store.read_latest(table), applied, new, id_col, attrs)
    store.commit(table, hist.select(*columns), mark=json.dumps([*held, stored]))
    return store.read_latest(table)


def _history_sql(dim: str, changes: str, id_col: str, key: str, attrs: list[str]) -> str:
    a = ", ".join(attrs)
    differs = " OR ".join(f"{x} IS DISTINCT FROM p_{x}" for x in attrs)
    lag_cols = ", ".join(f"lag({x}) OVER w AS p_{x}" for x in attrs)
    return f"""
WITH once AS (SELECT DISTINCT ON (change_id) * FROM {changes} WHERE op IN ('U', 'D')),
feed AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {id_col}, changed_at ORDER BY change_id DESC) AS rn
                        FROM once) WHERE rn = 1),
init AS (SELECT {id_col}, {a} FROM (SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY {key}) AS rn
                                     FROM {dim} WHERE {id_col} IS NOT NULL) WHERE rn = 1),
ev AS (SELECT {id_col}, 'I' AS op, {a}, CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS BIGINT) AS change_id, 0 AS seq
       FROM init
       UNION ALL SELECT {id_col}, op, {a}, changed_at, change_id, 1 FROM feed),
p AS (SELECT *, lag(op) OVER w AS p_op, {lag_cols} FROM ev
      WINDOW w AS (PARTITION BY {id_col} ORDER BY seq, ts NULLS FIRST, change_id)),
b AS (SELECT *, (op = 'I' OR (op = 'U' AND (p_op IS NULL OR p_op = 'D' OR {differs}))) AS opens
      FROM p WHERE op = 'I' OR (op = 'U' AND (p_op IS NULL OR p_op = 'D' OR {differs}))
                OR (op = 'D' AND p_op IS NOT NULL AND p_op <> 'D')),
v AS (SELECT *, lead(ts) OVER w2 AS valid_to,
             sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (w2 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
      FROM b WINDOW w2 AS (PARTITION BY {id_col} ORDER BY seq, ts NULLS FIRST, change_id))
SELECT {id_col}, CAST(version AS INTEGER) AS version, {a}, ts AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE opens
"""


CUSTOMER_SEGMENT_HISTORY_SQL = _history_sql("dim_customer", "customer_changes", "customer_id", "customer_key",
                                            CUSTOMER_ATTRS)
PRODUCT_PRICE_HISTORY_SQL = _history_sql("dim_product", "product_changes", "product_id", "product_key",
                                         PRICE_ATTRS)

# --------------------------------------------------------------------------
# As-of lookups
# --------------------------------------------------------------------------


def _valid_at(day_start, hist: DataFrame):
    return (hist["valid_from"].isNull() | (hist["valid_from"] <= day_start)) & \
        (hist["valid_to"].isNull() | (hist["valid_to"] > day_start))


def revenue_by_segment_as_of_sale(star: Star, history: DataFrame) -> DataFrame:
    """Monthly revenue by the customer segment in force on each sale's day.

    The sale joins its customer's versions on customer_id (an equi-join; an
    id has few versions) and keeps the one valid at the day's start.
    """
    customers = star.dim_customer.select("customer_key", "customer_id")
    lines = star.with_day(star.sales).join(customers, "customer_key").select(
        "sales_id", "customer_key", "customer_id", "full_date", measures.revenue().alias("revenue"),
        F.to_timestamp_ntz(F.date_format("full_date", "yyyy-MM-dd")).alias("_day_start"))
    h = history.select(F.col("customer_id").alias("_hid"), "segment", "valid_from", "valid_to")
    joined = lines.join(h, (lines["customer_id"] == h["_hid"]) & _valid_at(lines["_day_start"], h), "left")
    return joined.groupBy("segment", F.year("full_date").alias("year_num"), F.month("full_date").alias("month_num")) \
        .agg(F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
             F.count_distinct("customer_key").alias("customers"))


REVENUE_BY_SEGMENT_AS_OF_SALE_SQL = with_prelude(
    "WITH hist AS (" + CUSTOMER_SEGMENT_HISTORY_SQL.strip() + """)
SELECT h.segment, CAST(year(c.full_date) AS INTEGER) AS year_num, CAST(month(c.full_date) AS INTEGER) AS month_num,
       CAST(sum(round(s.qty * s.unit_price * (1 - s.discount_pct), 2)) AS DECIMAL(35,2)) AS revenue,
       count(DISTINCT s.customer_key) AS customers
FROM sales s JOIN calendar c ON s.date_key = c.date_key
JOIN dim_customer d ON s.customer_key = d.customer_key
LEFT JOIN hist h ON h.customer_id = d.customer_id
  AND (h.valid_from IS NULL OR h.valid_from <= CAST(c.full_date AS TIMESTAMP))
  AND (h.valid_to IS NULL OR h.valid_to > CAST(c.full_date AS TIMESTAMP))
GROUP BY 1, 2, 3
""")


def sale_price_vs_list_price(star: Star, price_history: DataFrame) -> DataFrame:
    """Sale lines whose charged price differs from the list price valid on the sale day."""
    products = star.dim_product.select("product_key", "product_id")
    lines = star.with_day(star.sales.select("sales_id", "date_key", "product_key", "unit_price")) \
        .join(products, "product_key") \
        .withColumn("_day_start", F.to_timestamp_ntz(F.date_format("full_date", "yyyy-MM-dd")))
    h = price_history.select(F.col("product_id").alias("_hid"), F.col("unit_price").alias("list_price"),
                             "valid_from", "valid_to")
    joined = lines.join(h, (lines["product_id"] == h["_hid"]) & _valid_at(lines["_day_start"], h))
    return joined.where(F.col("list_price").isNotNull() & (F.col("unit_price") != F.col("list_price"))).select(
        "sales_id", "product_key", "full_date", "unit_price", "list_price",
        (F.col("unit_price") - F.col("list_price")).cast("decimal(11,2)").alias("diff"))


SALE_PRICE_VS_LIST_PRICE_SQL = with_prelude(
    "WITH hist AS (" + PRODUCT_PRICE_HISTORY_SQL.strip() + """)
SELECT s.sales_id, s.product_key, c.full_date, s.unit_price, h.unit_price AS list_price,
       CAST(s.unit_price - h.unit_price AS DECIMAL(11,2)) AS diff
FROM sales s JOIN calendar c ON s.date_key = c.date_key
JOIN dim_product p ON s.product_key = p.product_key
JOIN hist h ON h.product_id = p.product_id
  AND (h.valid_from IS NULL OR h.valid_from <= CAST(c.full_date AS TIMESTAMP))
  AND (h.valid_to IS NULL OR h.valid_to > CAST(c.full_date AS TIMESTAMP))
WHERE h.unit_price IS NOT NULL AND s.unit_price <> h.unit_price
""")

# --------------------------------------------------------------------------
# Scheduled revenue-drop alerts
# --------------------------------------------------------------------------

ALERTS_SCHEMA = "store_key bigint, full_date date, daily_revenue decimal(35,2), prev_day_revenue decimal(35,2)"


def alert_run(star: Star, store: TableStore, day: str, since: str | None = None,
              table: str = "revenue_drop_alerts") -> dict | None:
    """One scheduled run: append the alerts of ``day``, or of all days from ``since`` to ``day`` to catch up.

    Each commit records its days. Days that an earlier run has done are left
    out, in whatever order the runs come, so no alert is written twice.
    """
    since = since or day
    wanted = F.col("full_date").between(F.lit(since).cast("date"), F.lit(day).cast("date"))
    for first, last in (c["mark"].split("/") for c in store.commits(table)):
        if first <= since and day <= last:
            return None
        wanted &= ~F.col("full_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    alerts = revenue_drop_alerts(star).where(wanted)
    return store.commit(table, alerts.select("store_key", "full_date", "daily_revenue", "prev_day_revenue"),
                        mark=f"{since}/{day}")


def run_daily_alerts(spark: SparkSession, star: Star, store: TableStore, table: str = "revenue_drop_alerts") -> DataFrame:
    """Catch up the alert table to the day before the last sale day, run that day, and return the table."""
    days = star.with_day(star.sales.select("date_key")).agg(F.min("full_date"), F.max("full_date")).first()
    if days[0] is not None:
        alert_run(star, store, (days[1] - dt.timedelta(days=1)).isoformat(), days[0].isoformat(), table)
        alert_run(star, store, days[1].isoformat(), table=table)
    return store.read_all(table, spark.createDataFrame([], ALERTS_SCHEMA).schema)
