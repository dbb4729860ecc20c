"""Column expressions against plain Python on generated (made-up) values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.functions import calendar, measures, text


def _python_day(key: int):
    s = str(key)
    try:
        d = dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None
    if d.strftime("%Y%m%d") != s or not (dt.date(2024, 1, 1) <= d <= dt.date(2025, 12, 31)):
        return None
    return d


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(20231201, 20260131), st.integers(-10**9, 10**9)), min_size=50, max_size=200))
def test_sale_day_matches_the_calendar(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "date_key int")
    got = [r[0] for r in df.select(calendar.sale_day("date_key")).collect()]
    assert got == [_python_day(k) for k in keys]


def test_calendar_has_every_day_once(spark):
    days = calendar.build_dim_date(spark).collect()
    assert len(days) == 731 and len({r["date_key"] for r in days}) == 731
    assert all(_python_day(r["date_key"]) == r["full_date"] for r in days)
    assert {r["quarter"] for r in days} == {1, 2, 3, 4}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.decimals("-50", "999", places=2), st.decimals("0", "9999", places=2),
                          st.decimals("0", "1", places=2)), min_size=1, max_size=50))
def test_revenue_rounds_half_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "qty decimal(10,2), unit_price decimal(10,2), discount_pct decimal(5,2)")
    got = [r[0] for r in df.select(measures.revenue()).collect()]
    expected = []
    for q, p, d in rows:
        exact = q * p * (1 - d)
        rounded = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected.append(rounded if exact >= 0 else -rounded)
    assert got == expected


def test_email_expressions(spark):
    # Made-up addresses.
    rows = [("  A@Example.COM ",), ("no-at",), ("a@b@c",), ("@x.org",), (None,), ("x@y.org",)]
    df = spark.createDataFrame(rows, "email string")
    got = [tuple(r) for r in df.select(text.email_domain(), text.normalized_email()).collect()]
    assert got == [("Example.COM ", "a@example.com"), ("", None), ("b", None), ("x.org", None), (None, None),
                   ("y.org", "x@y.org")]
    names = spark.createDataFrame([("A", "B"), ("A", None)], "first_name string, last_name string")
    assert [r[0] for r in names.select(text.full_name()).collect()] == ["A B", None]
