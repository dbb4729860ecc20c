"""Warehouse data jobs: conform, deduplicate, quarantine, audit, key, rebuild, load.

These take raw tables (as DataFrames) and produce or write star tables. The
writing jobs commit through ``TableStore`` so a stopped run can simply be
started again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import model
from retailstar.functions import calendar
from retailstar.operators.dedupe import first_delivery
from retailstar.operators.ordering import global_running
from retailstar.operators.sizing import broadcast_if_small, spread_by
from retailstar.plans.checks import table_row_counts
from retailstar.plans.star import Star
from retailstar.sources.raw import RawTables
from retailstar.sources.tables import TableStore

RAW_SALES_COLUMNS = [f.name for f in model.RAW_SALES.fields]


# --------------------------------------------------------------------------
# Conform and deduplicate
# --------------------------------------------------------------------------


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Cast ``df`` to ``schema``'s column order and types.

    A declared column missing from the input takes its default (NULL when it
    has none); an explicit NULL in a present column stays NULL. Casts run in
    ANSI mode, so a value that does not fit its declared type fails the job.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_sales(delivered: DataFrame) -> DataFrame:
    """Delivered sale lines in the fact's declared columns; an omitted discount is 0."""
    return conform(delivered, model.FACT_SALES, {"discount_pct": 0})


CONFORM_SALES_SQL = """
SELECT CAST(sales_id AS BIGINT) AS sales_id, CAST(date_key AS INTEGER) AS date_key,
       CAST(customer_key AS BIGINT) AS customer_key, CAST(product_key AS BIGINT) AS product_key,
       CAST(store_key AS BIGINT) AS store_key, CAST(promo_key AS BIGINT) AS promo_key,
       CAST(order_id AS VARCHAR) AS order_id, CAST(qty AS DECIMAL(10,2)) AS qty,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct
FROM fact_sales
"""


def load_table(store: TableStore, table: str, rows: DataFrame) -> dict:
    """Append a query's result to a star table, conformed to the table's declared columns.

    Columns are matched by name, cast to the declared types (an omitted sale
    discount becomes 0) and committed as one more version of an append-only
    table, so readers see all or none of the rows.
    """
    defaults = {"discount_pct": 0} if table == "fact_sales" else {}
    return store.commit(table, conform(rows, model.STAR_SCHEMAS[table], defaults))


def dedupe_sales(delivered: DataFrame) -> DataFrame:
    """One row per sales_id: the earliest delivery, all eleven columns."""
    return first_delivery(delivered, columns=RAW_SALES_COLUMNS)


DEDUPE_SALES_SQL = """
SELECT sales_id, date_key, customer_key, product_key, store_key, promo_key, order_id,
       qty, unit_price, discount_pct, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS rn FROM fact_sales)
WHERE rn = 1
"""

# --------------------------------------------------------------------------
# Quarantine
# --------------------------------------------------------------------------

# Quarantine reasons, in the order the rules are checked (a row gets the first it breaks).
QUARANTINE_RULES = ("duplicate", "unknown_date", "unknown_store", "unknown_product",
                    "unknown_customer", "unknown_promotion")


def _flag_known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    return df.join(dim.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")


def label_sales(spark: SparkSession, delivered: DataFrame, star: Star) -> DataFrame:
    """Every delivered row with ``reason``: its first broken rule, or NULL when clean.

    Within a sales_id the copy with the earliest arrival is the original; a
    window over one sales_id holds only its few copies.
    """
    copy_no = F.row_number().over(Window.partitionBy("sales_id").orderBy("loaded_at"))
    rows = delivered.withColumn("_copy", copy_no).withColumn("_day", calendar.sale_day("date_key"))
    rows = _flag_known(rows, star.stores, "store_key", "_store")
    rows = _flag_known(rows, star.dim_product, "product_key", "_product")
    rows = _flag_known(rows, star.dim_customer, "customer_key", "_customer")
    rows = _flag_known(rows, star.promotions, "promo_key", "_promo")
    reason = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(F.col("_day").isNull(), "unknown_date")
        .when(F.col("_store").isNull(), "unknown_store")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("customer_key").isNotNull() & F.col("_customer").isNull(), "unknown_customer")
        .when(F.col("promo_key").isNotNull() & F.col("_promo").isNull(), "unknown_promotion")
    )
    return rows.select(*RAW_SALES_COLUMNS, reason.alias("reason"))


def quarantine_sales(spark: SparkSession, delivered: DataFrame, star: Star, store: TableStore,
                     clean_table: str = "fact_sales_clean",
                     quarantine_table: str = "fact_sales_quarantine") -> DataFrame:
    """Write clean rows to the fact table and broken rows, with reason, to quarantine.

    Returns the committed quarantine table. The labelled rows are persisted
    once and split into the two writes.
    """
    labelled = label_sales(spark, delivered, star).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.commit(clean_table, labelled.where(F.col("reason").isNull()).drop("reason"))
        store.commit(quarantine_table, labelled.where(F.col("reason").isNotNull()))
    finally:
        labelled.unpersist()
    return store.read_latest(quarantine_table)


QUARANTINE_INVALID_SALES_SQL = """
WITH calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY loaded_at) AS copy_no FROM fact_sales
)
SELECT sales_id, date_key, customer_key, product_key, store_key, promo_key, order_id, qty, unit_price,
       discount_pct, loaded_at, reason FROM (
  SELECT n.*, CASE
    WHEN copy_no > 1 THEN 'duplicate'
    WHEN date_key NOT IN (SELECT date_key FROM calendar) THEN 'unknown_date'
    WHEN store_key NOT IN (SELECT store_key FROM dim_store) THEN 'unknown_store'
    WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 'unknown_product'
    WHEN customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
      THEN 'unknown_customer'
    WHEN promo_key IS NOT NULL AND promo_key NOT IN (SELECT promo_key FROM dim_promotion)
      THEN 'unknown_promotion'
  END AS reason FROM numbered n)
WHERE reason IS NOT NULL
"""

# --------------------------------------------------------------------------
# Key audit
# --------------------------------------------------------------------------

_DIM_KEYS = [("dim_customer", "customer_key"), ("dim_product", "product_key"),
             ("dim_store", "store_key"), ("dim_promotion", "promo_key")]
_SALES_REQUIRED = ["date_key", "product_key", "store_key", "qty", "unit_price"]
_TRAFFIC_REQUIRED = ["date_key", "store_key"]
_SALES_REFS = [("customer_key", "dim_customer"), ("product_key", "dim_product"),
               ("store_key", "dim_store"), ("promo_key", "dim_promotion")]
_TRAFFIC_REFS = [("store_key", "dim_store"), ("product_key", "dim_product")]


def _stack(df: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one row of counts into one row per (tbl, col, check)."""
    parts = ", ".join(f"'{t}', '{c}', '{k}', CAST(`{alias}` AS BIGINT)" for t, c, k, alias in entries)
    return df.selectExpr(f"stack({len(entries)}, {parts}) AS (tbl, col, check, violations)")


def _repeats(table: DataFrame, name: str, key: str) -> DataFrame:
    """Rows of a table minus its distinct non-null keys."""
    # Keys are nearly unique: shuffled first, they are counted once, in tasks of a bounded size.
    copies = spread_by(table.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return _stack(copies.agg((F.coalesce(F.sum("n"), F.lit(0)) - F.count(key)).alias("dup")), [(name, key, "duplicate_key", "dup")])


def _orphans(fact: DataFrame, name: str, col: str, dim: DataFrame) -> DataFrame:
    """Rows of a fact table whose key has no row in the dimension; the dimension is searched once per distinct key."""
    keys = fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    unknown = keys.join(dim.select(col), col, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan"))
    return _stack(unknown, [(name, col, "orphan", "orphan")])


def _fact_audit(fact: DataFrame, name: str, key: str, required: list[str],
                refs: list[tuple[str, str]], dims: dict[str, DataFrame]) -> list[DataFrame]:
    aggs = [F.count_if(F.col("date_key").isNotNull() & calendar.sale_day("date_key").isNull()).alias("orphan_date_key")]
    entries = [(name, "date_key", "orphan", "orphan_date_key")]
    for c in required:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        entries.append((name, c, "null_required", f"null_{c}"))
    return [_repeats(fact, name, key), _stack(fact.agg(*aggs), entries), *(_orphans(fact, name, c, dims[d]) for c, d in refs)]


def audit_keys(spark: SparkSession, raw: RawTables) -> DataFrame:
    """Violation counts of declared keys, required columns and relationships.

    Every check yields a row, zero included. Rows are counted per key before a
    dimension is searched, so no fact row is joined and each step reads the
    columns of its check alone. Dimension lookups are broadcast only within a
    proven size, otherwise joined by shuffle.
    """
    dims = {"dim_customer": raw.dim_customer, "dim_product": raw.dim_product,
            "dim_store": broadcast_if_small(raw.dim_store),
            "dim_promotion": broadcast_if_small(raw.dim_promotion)}
    parts = [_repeats(dims[name], name, key) for name, key in _DIM_KEYS]
    parts += _fact_audit(raw.fact_sales, "fact_sales", "sales_id", _SALES_REQUIRED, _SALES_REFS, dims)
    parts += _fact_audit(raw.fact_web_traffic, "fact_web_traffic", "traffic_id", _TRAFFIC_REQUIRED, _TRAFFIC_REFS, dims)
    return reduce(DataFrame.unionByName, parts)


def write_audit(spark: SparkSession, raw: RawTables, store: TableStore, table: str = "key_audit") -> DataFrame:
    """Run the key audit and commit it as an audit table; returns the committed table."""
    store.commit(table, audit_keys(spark, raw).coalesce(1))
    return store.read_latest(table)


def _audit_sql() -> str:
    cal = ("(SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key FROM "
           "range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d))")
    parts = []
    for t, k in _DIM_KEYS + [("fact_sales", "sales_id"), ("fact_web_traffic", "traffic_id")]:
        parts.append(f"SELECT '{t}' AS tbl, '{k}' AS col, 'duplicate_key' AS \"check\", "
                     f"CAST(count(*) - count(DISTINCT {k}) AS BIGINT) AS violations FROM {t}")
    for t, cols in (("fact_sales", _SALES_REQUIRED), ("fact_web_traffic", _TRAFFIC_REQUIRED)):
        for c in cols:
            parts.append(f"SELECT '{t}', '{c}', 'null_required', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
                         f"FROM {t}")
    for t, refs in (("fact_sales", _SALES_REFS + [("date_key", None)]),
                    ("fact_web_traffic", _TRAFFIC_REFS + [("date_key", None)])):
        for c, dim in refs:
            src = cal if dim is None else dim
            parts.append(f"SELECT '{t}', '{c}', 'orphan', CAST(count(*) AS BIGINT) FROM {t} f "
                         f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {src} d WHERE d.{c} = f.{c})")
    return "\nUNION ALL\n".join(parts)


AUDIT_KEYS_SQL = _audit_sql()

# --------------------------------------------------------------------------
# Surrogate keys
# --------------------------------------------------------------------------


def assign_surrogate_keys(df: DataFrame, business_key: str, tiebreak: str, name: str = "new_key") -> DataFrame:
    """Dense keys 1..N in (business_key ascending, NULLs last; tiebreak ascending) order.

    Numbered over a range-partitioned table with per-partition offsets, so the
    result does not depend on how the input is split and no single task sees
    every row.
    """
    order = [F.col(business_key).asc_nulls_last(), F.col(tiebreak).asc()]
    return global_running(df, order, row_number=name)


def customer_surrogate_keys(dim_customer: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(dim_customer.select("customer_key", "customer_id"), "customer_id", "customer_key")
    return keyed.select("customer_key", "customer_id", "new_key")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT customer_key, customer_id,
       row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_key ASC) AS new_key
FROM dim_customer
"""

# --------------------------------------------------------------------------
# Full rebuild
# --------------------------------------------------------------------------

STAR_TABLE_ORDER = ["fact_sales", "fact_web_traffic", "dim_date", "dim_customer", "dim_product",
                    "dim_store", "dim_promotion"]


def rebuild_star(spark: SparkSession, raw: RawTables, store: TableStore,
                 database: str | None = "retail_star") -> DataFrame:
    """Rebuild the seven star tables from the raw tables and report rows read and written.

    Raw tables are read with declared schemas. Each star table is replaced by
    committing a new version (facts first); the calendar is generated; sales
    keep one row per sales_id. When ``database`` is given it is created if
    missing and each table is (re)registered in it as an external table over
    its new version, facts dropped first, and both enriched views are created
    in it for later sessions. Then the row-count check runs. Rerunning
    over the same input commits identical versions and reports the same counts.
    """
    sources = {
        "fact_sales": raw.fact_sales,
        "fact_web_traffic": raw.fact_web_traffic,
        "dim_customer": raw.dim_customer,
        "dim_product": raw.dim_product,
        "dim_store": raw.dim_store,
        "dim_promotion": raw.dim_promotion,
    }
    targets = {
        "fact_sales": conform_sales(first_delivery(raw.fact_sales, columns=RAW_SALES_COLUMNS)),
        "fact_web_traffic": conform(raw.fact_web_traffic, model.FACT_WEB_TRAFFIC),
        "dim_date": calendar.build_dim_date(spark),
        "dim_customer": conform(raw.dim_customer, model.DIM_CUSTOMER),
        "dim_product": conform(raw.dim_product, model.DIM_PRODUCT),
        "dim_store": conform(raw.dim_store, model.DIM_STORE),
        "dim_promotion": conform(raw.dim_promotion, model.DIM_PROMOTION),
    }
    reads = {name: (sources[name].count() if name in sources else 0) for name in STAR_TABLE_ORDER}
    for name in STAR_TABLE_ORDER:
        store.commit(name, targets[name])
    if database:
        register_tables(spark, store, database)
        publish_views(spark, database)
    counts = {r["tbl"]: r["cnt"] for r in table_row_counts(read_star(spark, store)).collect()}
    rows = [(name.upper(), reads[name], counts[name.upper()]) for name in STAR_TABLE_ORDER]
    return spark.createDataFrame(rows, "tbl string, rows_read bigint, rows_written bigint")


def register_table(spark: SparkSession, store: TableStore, database: str, name: str, schema: T.StructType) -> None:
    """Point a table of ``database`` at the latest version of the stored table ``name``.

    The table is external: replacing it removes only catalog metadata, never
    committed files.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", path=store.latest(name)["folder"], source="parquet", schema=schema)


def register_tables(spark: SparkSession, store: TableStore, database: str) -> None:
    """Create ``database`` if missing and point its star tables at the latest versions, facts first."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store.root}/_catalog'")
    for name in STAR_TABLE_ORDER:
        register_table(spark, store, database, name, model.STAR_SCHEMAS[name])


SALES_VIEW, TRAFFIC_VIEW = "v_sales_enriched", "v_traffic_enriched"

# The enriched views over the tables of a database, for every session that can read it.
STORED_VIEWS = {
    SALES_VIEW: """
SELECT s.sales_id, d.full_date, st.store_name, st.channel, p.product_name, p.category, s.qty, s.unit_price,
       s.discount_pct, round(s.qty * s.unit_price * (1 - s.discount_pct), 2) AS revenue
FROM {db}.fact_sales s JOIN {db}.dim_date d ON s.date_key = d.date_key
JOIN {db}.dim_store st ON s.store_key = st.store_key JOIN {db}.dim_product p ON s.product_key = p.product_key
""",
    TRAFFIC_VIEW: """
SELECT t.traffic_id, d.full_date, st.store_name, p.product_name,
       t.sessions, t.page_views, t.add_to_carts, t.checkouts, t.orders
FROM {db}.fact_web_traffic t JOIN {db}.dim_date d ON t.date_key = d.date_key
JOIN {db}.dim_store st ON t.store_key = st.store_key LEFT JOIN {db}.dim_product p ON t.product_key = p.product_key
""",
}


def publish_views(spark: SparkSession, database: str) -> None:
    """Create or replace both enriched views in ``database``, where later sessions find them."""
    for name, query in STORED_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query.format(db=f'`{database}`')}")


def read_star(spark: SparkSession, store: TableStore) -> Star:
    """The star as last committed by ``rebuild_star``."""
    tables = {name: store.read_latest(name, model.STAR_SCHEMAS[name]) for name in STAR_TABLE_ORDER}
    return Star.from_tables(spark, tables)


REBUILD_STAR_SQL = """
SELECT 'FACT_SALES' AS tbl, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT sales_id) AS BIGINT) AS rows_written FROM fact_sales
UNION ALL SELECT 'FACT_WEB_TRAFFIC', count(*), count(*) FROM fact_web_traffic
UNION ALL SELECT 'DIM_DATE', 0, 731
UNION ALL SELECT 'DIM_CUSTOMER', count(*), count(*) FROM dim_customer
UNION ALL SELECT 'DIM_PRODUCT', count(*), count(*) FROM dim_product
UNION ALL SELECT 'DIM_STORE', count(*), count(*) FROM dim_store
UNION ALL SELECT 'DIM_PROMOTION', count(*), count(*) FROM dim_promotion
"""

# --------------------------------------------------------------------------
# Incremental load by arrival time
# --------------------------------------------------------------------------


def incremental_sales_load(delivered: DataFrame, store: TableStore, cutoff: str,
                           table: str = "fact_sales_incremental") -> dict:
    """Append the lines that arrived after the last committed mark, up to ``cutoff``.

    Among new copies of a sales_id only the earliest is kept, and ids already
    in the table are never added again. Rows and the new high-water mark are
    committed together in one commit record; a run stopped before its commit
    leaves nothing visible, so the rerun starts from the same mark.
    """
    last = store.latest(table)
    mark = last["mark"] if last else None
    new = delivered.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    if mark is not None:
        new = new.where(F.col("loaded_at") > F.lit(mark).cast("timestamp_ntz"))
    batch = first_delivery(new, columns=RAW_SALES_COLUMNS)
    if last is not None:
        existing = store.read_all(table, model.RAW_SALES).select("sales_id")
        batch = batch.join(existing, "sales_id", "left_anti")
    return store.commit(table, batch.select(*RAW_SALES_COLUMNS), mark=cutoff)


def incremental_load_until_done(delivered: DataFrame, store: TableStore, cutoffs: list[str],
                                table: str = "fact_sales_incremental") -> DataFrame:
    """Run the incremental load once per cut-off after the last mark, in order; return the loaded table."""
    last = store.latest(table)
    for c in cutoffs:
        if last is None or c > last["mark"]:
            incremental_sales_load(delivered, store, c, table)
    return store.read_all(table, model.RAW_SALES)


INCREMENTAL_SALES_LOAD_SQL = DEDUPE_SALES_SQL
