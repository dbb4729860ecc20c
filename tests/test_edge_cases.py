"""Edge cases of the reports on small stars built by hand (all rows made up)."""

import datetime as dt
from decimal import Decimal

from builders import customer, make_star, product, promotion, sale, store, traffic

from retailstar.plans import checks, reports
from retailstar.plans.star import sales_enriched, traffic_enriched


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_is_rounded_per_line_before_summing(spark):
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)],
                     promotions=[promotion(1, pct="0.50")],
                     sales=[sale(1, promo_key=1, qty="3.00", price="0.35", discount="0.50"),
                            sale(2, promo_key=1, qty="3.00", price="0.35", discount="0.50")])
    assert [r[-1] for r in rows(sales_enriched(star))] == [Decimal("0.53")] * 2
    assert rows(reports.sales_kpis(star))[0][0] == Decimal("1.06")
    assert rows(reports.best_promo_type(star))[0][1] == 0.525


def test_revenue_band_labels(spark):
    prices = ["49.99", "50.00", "100.00", "100.01", "10.00"]
    sales = [sale(i + 1, price=p) for i, p in enumerate(prices)]
    sales[-1] = sale(5, price="10.00", discount=None)
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales)
    got = {r[1]: r[2] for r in rows(reports.revenue_bands(star))}
    assert got == {Decimal("49.99"): "Low", Decimal("50.00"): "Medium", Decimal("100.00"): "Medium",
                   Decimal("100.01"): "High", None: "Low"}


def test_above_average_counts_the_anonymous_group(spark):
    star = make_star(spark, customers=[customer(1), customer(2)], products=[product(1)], stores=[store(1)],
                     sales=[sale(1, customer_key=1, price="10.00"), sale(2, customer_key=2, price="30.00"),
                            sale(3, customer_key=None, price="200.00")])
    assert rows(reports.customers_above_avg_revenue(star)) == []


def test_anonymous_and_orphan_lines(spark):
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)],
                     sales=[sale(1, customer_key=None), sale(2, customer_key=1), sale(3, store_key=99)])
    assert sorted(r[0] for r in rows(sales_enriched(star))) == [1, 2]
    values = rows(reports.customer_order_values(star))
    assert len(values) == 3 and sum(1 for r in values if r[0] is None) == 1
    assert len(rows(reports.sales_detail(star))) == 1
    firsts = {r[0] for r in rows(reports.first_order_per_customer(star))}
    assert firsts == {None, 1}
    summary = rows(reports.store_sales_summary(star))
    assert summary == [("Store 1", Decimal("20.0000"), 1)]


def test_traffic_with_unknown_product_keeps_the_row(spark):
    star = make_star(spark, stores=[store(1)], products=[product(1)],
                     traffic_rows=[traffic(1, product_key=None), traffic(2, product_key=42), traffic(3, store_key=7)])
    got = sorted(rows(traffic_enriched(star)))
    assert [(r[0], r[3]) for r in got] == [(1, None), (2, None)]


def test_namesakes_and_null_names(spark):
    star = make_star(spark, customers=[customer(1, first="Bo", last="Ek"), customer(2, first="Bo", last="Ek"),
                                       customer(3, last=None, email="no-at-sign")],
                     stores=[store(1, name="Bo Ek")], products=[product(1)],
                     sales=[sale(1, customer_key=1, price="5.00"), sale(2, customer_key=2, price="7.00")])
    directory = sorted(rows(reports.entity_directory(star)), key=str)
    assert ("Bo Ek", "Customer") in directory and ("Bo Ek", "Store") in directory
    assert (None, "Customer") in directory and len(directory) == 3
    assert rows(reports.top_customers(star))[0] == ("Bo", "Ek", Decimal("12.0000"))
    domains = {r[0]: r[4] for r in rows(reports.customer_email_domains(star)) if r[1] is None}
    assert domains == {"Ann": ""}


def test_rank_ties_leave_gaps(spark):
    products = [product(1, name="a"), product(2, name="b"), product(3, name="c")]
    sales = [sale(1, product_key=1, price="10.00"), sale(2, product_key=2, price="10.00"),
             sale(3, product_key=3, price="5.00")]
    star = make_star(spark, customers=[customer(1)], products=products, stores=[store(1)], sales=sales)
    got = {r[1]: r[3] for r in rows(reports.product_rank_in_category(star))}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_drop_days_compare_with_previous_day_with_sales(spark):
    sales = [sale(1, date_key=20240101, price="10.00"), sale(2, date_key=20240102, price="10.00"),
             sale(3, date_key=20240104, price="7.00")]
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales)
    assert rows(reports.revenue_drop_days(star)) == [(dt.date(2024, 1, 4), Decimal("7.00"), Decimal("10.00"))]
    running = rows(reports.running_daily_revenue(star))
    assert [r[2] for r in running] == [Decimal("10.00"), Decimal("20.00"), Decimal("27.00")]


def test_first_order_breaks_ties_by_order_id(spark):
    sales = [sale(1, order_id="O-2"), sale(2, order_id="O-1"), sale(3, date_key=20240101, order_id=None)]
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales[:2])
    assert rows(reports.first_order_per_customer(star)) == [(1, "O-1", 20240102, 1)]
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales)
    assert rows(reports.first_order_per_customer(star)) == [(1, None, 20240101, 1)]


def test_promotion_window_ends_are_inclusive(spark):
    star = make_star(spark, promotions=[promotion(1, start=dt.date(2024, 1, 5), end=dt.date(2024, 1, 9)),
                                        promotion(2, start=dt.date(2024, 1, 9), end=dt.date(2024, 1, 1)),
                                        promotion(3, start=None)])
    assert [r[0] for r in rows(reports.active_promotions(star, "2024-01-05"))] == ["PR00001"]
    assert [r[0] for r in rows(reports.active_promotions(star, "2024-01-09"))] == ["PR00001"]


def test_no_sales_at_all(spark):
    star = make_star(spark, customers=[customer(1), customer(2)], products=[product(1)], stores=[store(1)])
    assert rows(reports.sales_kpis(star)) == [(None, None, None)]
    assert len(rows(reports.customers_without_purchases(star))) == 2


def test_invalid_day_keys_are_dropped_without_error(spark):
    keys = [20240102, 20240230, 20241301, 20240000, 19000101, 20260101, 20240229, -5, 2024010]
    sales = [sale(i + 1, date_key=k) for i, k in enumerate(keys)]
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales)
    days = sorted(r[1] for r in rows(sales_enriched(star)))
    assert days == [dt.date(2024, 1, 2), dt.date(2024, 2, 29)]


def test_dedupe_keeps_the_earliest_copy(spark):
    later = dt.datetime(2024, 2, 1)
    sales = [sale(1, price="10.00", loaded_at=later), sale(1, price="11.00"), sale(1, price="11.00")]
    star = make_star(spark, customers=[customer(1)], products=[product(1)], stores=[store(1)], sales=sales)
    assert rows(star.sales.select("sales_id", "unit_price")) == [(1, Decimal("11.00"))]


def test_row_counts_and_rollup_order(spark):
    star = make_star(spark, customers=[customer(1)], products=[product(1, category="B"), product(2, category="A")],
                     stores=[store(1)], sales=[sale(1, product_key=1), sale(2, product_key=2), sale(2)])
    counts = dict(rows(checks.table_row_counts(star)))
    assert counts["FACT_SALES"] == 2 and counts["DIM_DATE"] == 731
    assert [r[2] for r in rows(checks.sales_rollup(star))] == ["A", "B"]
