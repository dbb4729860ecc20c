"""Cross-report properties on the small and odd tables."""

import datetime as dt

import pytest
from support import data_dir

from retailstar.plans import build, reports
from retailstar.plans.star import Star
from retailstar.sources.raw import RawTables
from retailstar.sources.tables import TableStore
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_agree_across_reports(spark, folder):
    star = Star.from_raw(spark, data_dir(folder))
    total = reports.sales_kpis(star).first()["total_revenue"]
    months = sum(r["monthly_revenue"] for r in reports.monthly_revenue(star).collect())
    running = reports.running_daily_revenue(star).collect()[-1]["running_total_revenue"]
    assert total == months == running


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_non_buyers_and_buyers_partition_the_customers(spark, folder):
    star = Star.from_raw(spark, data_dir(folder))
    non_buyers = reports.customers_without_purchases(star).count()
    buyers = star.dim_customer.join(star.sale_rows.select("customer_key"), "customer_key", "left_semi").count()
    assert non_buyers + buyers == star.dim_customer.count()


def test_rebuild_gives_the_same_rows_at_any_partition_count(spark, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            store = TableStore(spark, str(tmp_path / f"p{parts}"))
            build.rebuild_star(spark, raw, store, database=None)
            fact = store.read_latest("fact_sales")
            results.append(sorted(tuple(r) for r in fact.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_first_calendar_days(spark):
    rows = reports.first_calendar_days(spark).collect()
    assert [r["date_key"] for r in rows] == list(range(20240101, 20240111))
    assert rows[0]["month_name"] == "January" and rows[0]["full_date"] == dt.date(2024, 1, 1)


def test_quarantine_and_clean_rows_equal_the_input(spark, tmp_path):
    root = data_dir("odd")
    raw = RawTables(spark, root)
    store = TableStore(spark, str(tmp_path / "q"))
    quarantined = build.quarantine_sales(spark, raw.fact_sales, Star.from_raw(spark, root), store)
    clean = store.read_latest("fact_sales_clean")
    assert quarantined.count() + clean.count() == raw.fact_sales.count()
    assert clean.groupBy("sales_id").count().where(F.col("count") > 1).count() == 0
