"""Helpers shared by the tests: a DuckDB runner over the raw Parquet tables and
an order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["dim_customer", "dim_product", "dim_store", "dim_promotion", "fact_sales",
          "fact_web_traffic", "customer_changes", "product_changes"]


def data_dir(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9):
    a = norm_rows(actual)
    e = norm_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re_}"
            else:
                if isinstance(x, decimal.Decimal) and isinstance(y, decimal.Decimal):
                    assert x == y, f"row {i}: {ra} != {re_}"
                else:
                    assert x == y, f"row {i}: {ra} != {re_}"
