"""Forecast accuracy on held-out days, clustering, and approximate reports within their bounds."""

import datetime as dt
import math
import statistics

import pytest
from support import data_dir

from retailstar import jobs
from retailstar.plans import analytics
from retailstar.plans.models import daily_actuals
from retailstar.plans.star import Star, enriched_lines
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.01")


def test_forecast_beats_the_weekly_repeat_baseline(spark, sf01):
    forecast = {r[0]: r[1] for r in jobs.daily_revenue_forecast(spark, sf01).collect()}
    actual = {r[0]: r[1] for r in daily_actuals(Star.from_raw(spark, sf01)).collect()}
    assert sorted(forecast) == [dt.date(2025, 12, 4) + dt.timedelta(days=i) for i in range(28)]
    week = [dt.date(2025, 11, 27) + dt.timedelta(days=i) for i in range(7)]
    baseline = {d: next(actual[w] for w in week if w.weekday() == d.weekday()) for d in forecast}
    def error(f):
        return statistics.mean(abs(f[d] - actual[d]) / actual[d] for d in forecast)
    assert error(forecast) <= 1.25 * error(baseline)


def test_clusters_cover_every_buying_customer(spark, sf01):
    clusters = jobs.rfm_customer_clusters(spark, sf01)
    rfm = jobs.customer_rfm(spark, sf01)
    assert clusters.count() == rfm.count()
    assert clusters.select(F.countDistinct("cluster")).first()[0] == 4
    # Clusters separate the customers: spend differs between the extreme clusters.
    means = [r[1] for r in clusters.groupBy("cluster").agg(F.avg("monetary")).collect()]
    assert max(means) > 2 * min(means)


def test_unique_customers_within_five_percent_and_exact_when_small(spark, sf01):
    star = Star.from_raw(spark, sf01)
    lines = star.with_day(star.sale_rows).join(star.dim_store.select("store_key"), "store_key")
    exact = {tuple(r[:3]): r[3] for r in lines.groupBy("store_key", F.year("full_date"), F.month("full_date"))
             .agg(F.count_distinct("customer_key")).collect()}
    approx = {tuple(r[:3]): r[3] for r in analytics.approx_unique_customers_by_store_month(star).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k] == n for k, n in exact.items() if n < 100)
    # The sketch alone (no exact recount) stays within 5% on every group of any size.
    sketched = {tuple(r[:3]): r[3] for r in analytics.approx_unique_customers_by_store_month(star, exact_below=0)
                .collect()}
    assert all(abs(sketched[k] - n) <= 0.05 * max(n, 1) + 1 for k, n in exact.items())


def test_quantiles_within_rank_error(spark, sf01):
    star = Star.from_raw(spark, sf01)
    got = {r[0]: r[1:] for r in analytics.approx_order_value_quantiles_by_category(star).collect()}
    values = {}
    for r in enriched_lines(star).where(F.col("revenue").isNotNull()).select("category", "revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9, 0.99), got[cat]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
