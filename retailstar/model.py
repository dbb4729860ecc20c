"""Declared schemas of the raw inputs and of the star warehouse.

Every table is read with one of these fixed schemas, never an inferred one, so
a drifted input file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = T.LongType()
MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DIM_CUSTOMER = _schema(
    ("customer_key", KEY),
    ("customer_id", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("segment", T.StringType()),
    ("signup_date", T.DateType()),
)

DIM_PRODUCT = _schema(
    ("product_key", KEY),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("unit_price", MONEY),
    ("active", T.BooleanType()),
)

DIM_STORE = _schema(
    ("store_key", KEY),
    ("store_id", T.StringType()),
    ("store_name", T.StringType()),
    ("region", T.StringType()),
    ("city", T.StringType()),
    ("channel", T.StringType()),
)

DIM_PROMOTION = _schema(
    ("promo_key", KEY),
    ("promo_id", T.StringType()),
    ("promo_type", T.StringType()),
    ("discount_pct", PCT),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

DIM_DATE = _schema(
    ("date_key", T.IntegerType()),
    ("full_date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
)

# The sale fact as the warehouse declares it (ten columns, no arrival time).
FACT_SALES = _schema(
    ("sales_id", KEY),
    ("date_key", T.IntegerType()),
    ("customer_key", KEY),
    ("product_key", KEY),
    ("store_key", KEY),
    ("promo_key", KEY),
    ("order_id", T.StringType()),
    ("qty", MONEY),
    ("unit_price", MONEY),
    ("discount_pct", PCT),
)

# Sale lines as delivered: the declared fact plus their arrival time.
RAW_SALES = T.StructType(FACT_SALES.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)])

TRAFFIC_COUNTERS = ("sessions", "page_views", "add_to_carts", "checkouts", "orders")

FACT_WEB_TRAFFIC = _schema(
    ("traffic_id", KEY),
    ("date_key", T.IntegerType()),
    ("store_key", KEY),
    ("product_key", KEY),
    *[(c, T.LongType()) for c in TRAFFIC_COUNTERS],
)

RAW_TRAFFIC = T.StructType(
    FACT_WEB_TRAFFIC.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

CUSTOMER_CHANGES = _schema(
    ("change_id", KEY),
    ("customer_id", T.StringType()),
    ("op", T.StringType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("segment", T.StringType()),
    ("changed_at", T.TimestampNTZType()),
)

PRODUCT_CHANGES = _schema(
    ("change_id", KEY),
    ("product_id", T.StringType()),
    ("op", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("unit_price", MONEY),
    ("active", T.BooleanType()),
    ("changed_at", T.TimestampNTZType()),
)

# Raw input tables by file name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_promotion": DIM_PROMOTION,
    "fact_sales": RAW_SALES,
    "fact_web_traffic": RAW_TRAFFIC,
    "customer_changes": CUSTOMER_CHANGES,
    "product_changes": PRODUCT_CHANGES,
}

# The seven star tables, in the order a rebuild writes them (dimensions first).
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_promotion": DIM_PROMOTION,
    "fact_sales": FACT_SALES,
    "fact_web_traffic": FACT_WEB_TRAFFIC,
}

# Primary key of each star table.
STAR_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_promotion": "promo_key",
    "fact_sales": "sales_id",
    "fact_web_traffic": "traffic_id",
}

# The calendar the star covers: every day of 2024 and 2025.
CALENDAR_START = "2024-01-01"
CALENDAR_DAYS = 731
CALENDAR_END = "2025-12-31"
