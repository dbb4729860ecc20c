"""Small hand-built stars for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from retailstar import model
from retailstar.plans.star import Star

T0 = dt.datetime(2024, 1, 2, 1, 0, 0)


def frame(spark: SparkSession, schema, rows) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def customer(key, cid=None, first="Ann", last="Lee", email=None, segment="Consumer", signup=dt.date(2023, 5, 1)):
    return (key, cid if cid is not None else f"C{key:05d}", first, last, email, segment, signup)


def product(key, name="Lamp", category="Home", sub="Lighting", price="10.00", active=True, pid=None):
    return (key, pid or f"P{key:05d}", name, category, sub, Decimal(price) if price is not None else None, active)


def store(key, name=None, region="Lakeland", city="Greyhaven", channel="Retail"):
    return (key, f"S{key:05d}", name or f"Store {key}", region, city, channel)


def promotion(key, ptype="Markdown", pct="0.10", start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 10)):
    return (key, f"PR{key:05d}", ptype, Decimal(pct) if pct is not None else None, start, end)


def sale(sid, date_key=20240102, customer_key=1, product_key=1, store_key=1, promo_key=None, order_id="auto",
         qty="1.00", price="10.00", discount="0.00", loaded_at=T0):
    return (sid, date_key, customer_key, product_key, store_key, promo_key,
            f"O{sid}" if order_id == "auto" else order_id, Decimal(qty), Decimal(price),
            Decimal(discount) if discount is not None else None, loaded_at)


def traffic(tid, date_key=20240102, store_key=1, product_key=1, counters=(10, 20, 5, 3, 2), loaded_at=T0):
    return (tid, date_key, store_key, product_key, *counters, loaded_at)


def make_star(spark: SparkSession, customers=(), products=(), stores=(), promotions=(), sales=(),
              traffic_rows=()) -> Star:
    return Star.from_deliveries(
        spark,
        frame(spark, model.DIM_CUSTOMER, list(customers)),
        frame(spark, model.DIM_PRODUCT, list(products)),
        frame(spark, model.DIM_STORE, list(stores)),
        frame(spark, model.DIM_PROMOTION, list(promotions)),
        frame(spark, model.RAW_SALES, list(sales)),
        frame(spark, model.RAW_TRAFFIC, list(traffic_rows)),
    )
