"""Profile of delivered tables, and web orders beside sale orders, on made-up rows and on the small tables."""

import datetime as dt

import pytest
from builders import frame, make_star, product, sale, store, traffic
from support import data_dir, duckdb_rows

from retailstar import jobs, model
from retailstar.plans import deliveries
from retailstar.plans.traffic import online_orders_reconciliation


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_direct_counts(spark, folder):
    root = data_dir(folder)
    found = {(r.tbl, r.col): tuple(r)[2:] for r in jobs.profile_raw_tables(spark, root).collect()}
    assert len(found) == sum(len(schema.fields) for schema in model.RAW_SCHEMAS.values())
    for name, schema in model.RAW_SCHEMAS.items():
        parts = []
        for field in schema.fields:
            c, kind = field.name, field.dataType.typeName()
            text = f"strftime({{}}({c}), '%Y-%m-%d %H:%M:%S.%f')" if kind.startswith("timestamp") else f"CAST({{}}({c}) AS VARCHAR)"
            padded = f"count(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ')" if kind == "string" else "NULL"
            parts.append(f"SELECT '{c}', count(*), count(*) - count({c}), count(DISTINCT {c}), {text.format('min')}, {text.format('max')}, {padded} FROM {name}")
        for column, *expected in duckdb_rows(" UNION ALL ".join(parts), root):
            got = list(found[name, column])
            exact, estimate = expected.pop(2), got.pop(2)
            assert got == expected, (name, column)
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact, (name, column)


def test_profile_of_odd_columns(spark):
    rows = [("", 1, True), (" a", 1, False), ("b ", None, None), (None, 3, True)]
    found = deliveries.profile_table("t", frame(spark, "Name string, `a.b` int, flag boolean", rows)).collect()
    assert [tuple(r) for r in found] == [
        ("t", "name", 4, 1, 3, "", "b ", 2), ("t", "a.b", 4, 1, 2, "1", "3", None), ("t", "flag", 4, 1, 2, "false", "true", None),
    ]
    empty = deliveries.profile_table("t", frame(spark, "name string", [])).collect()
    assert [tuple(r) for r in empty] == [("t", "name", 0, 0, 0, None, None, 0)]


def test_orders_count_once_and_with_unknown_products(spark):
    star = make_star(
        spark, products=[product(1)], stores=[store(1, channel="Online"), store(2)],
        sales=[sale(1, order_id="A"), sale(2, order_id="A"), sale(3, order_id="B", product_key=99), sale(4, store_key=2)],
        traffic_rows=[traffic(1, product_key=None, counters=(9, 9, 9, 9, 3)), traffic(2, counters=(9, 9, 9, 9, 2))],
    )
    assert [tuple(r) for r in online_orders_reconciliation(star).collect()] == [(1, dt.date(2024, 1, 2), 3, 2, 1)]
