"""Operators against brute-force versions, on small made-up inputs the tests build."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from builders import customer, frame

from retailstar import model
from retailstar.operators import changes as ch
from retailstar.operators.components import connected_components
from retailstar.operators.ordering import global_running, ntile_of, rank_within
from retailstar.operators.sizing import spread_by
from retailstar.plans import build
from retailstar.sources.tables import TableStore
from pyspark.sql import functions as F


def test_global_row_numbers_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    data = [(i, rng.choice(["b", "a", None, "c"]), rng.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(data, "k long, g string, v int")
    expected = sorted(data, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    expected_rn = {r[0]: i + 1 for i, r in enumerate(expected)}
    for parts in (1, 3, 7):
        got = global_running(df.repartition(parts), [F.col("g").asc_nulls_last(), F.col("k").asc()],
                             sums=["v"], num_partitions=5)
        got_rows = got.collect()
        assert {r["k"]: r["row_number"] for r in got_rows} == expected_rn
        running = 0
        by_rn = {r["row_number"]: r for r in got_rows}
        for i in range(1, len(data) + 1):
            running += by_rn[i]["v"]
            assert by_rn[i]["running_v"] == running


def test_tasks_hold_a_bounded_number_of_rows(spark):
    rows = spark.range(2000)
    spread = spread_by(rows, "id", task_rows=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 20 and max(sizes) < 200


def test_rank_within_matches_sql_rank(spark):
    rng = random.Random(5)
    data = [(i, rng.choice(["x", "y", None]), rng.choice([None, 1, 2, 2, 3, 5])) for i in range(300)]
    df = spark.createDataFrame(data, "k long, g string, v int")
    got = {r["k"]: r["rank"] for r in rank_within(df, ["g"], "v", tiebreak=["k"], num_partitions=4).collect()}
    for k, g, v in data:
        same = [r for r in data if r[1] == g]
        higher = sum(1 for r in same if (r[2] is not None and (v is None or r[2] > v)))
        assert got[k] == 1 + higher


@pytest.mark.parametrize("n", [1, 4, 5, 6, 11, 23])
def test_ntile_bucket_sizes(spark, n):
    df = spark.range(1, n + 1).select(ntile_of(F.col("id"), F.lit(n), 5).alias("b"))
    buckets = [r["b"] for r in df.orderBy("id").collect() for _ in [0]]
    sizes = [buckets.count(b) for b in sorted(set(buckets))]
    assert buckets == sorted(buckets)
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def _union_find(n_nodes, pairs):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(i) for i in range(n_nodes)]


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    n = 120
    links = [(k, f"v{rng.randint(0, 90)}") for k in range(n) for _ in range(rng.randint(0, 2))]
    # A long chain, so that several propagation rounds are needed.
    links += [(k, f"chain{k}") for k in range(0, 30)] + [(k + 1, f"chain{k}") for k in range(0, 30)]
    by_value = {}
    for k, v in links:
        by_value.setdefault(v, []).append(k)
    pairs = [(ks[0], k) for ks in by_value.values() for k in ks[1:]]
    roots = _union_find(n, pairs)
    records = spark.range(n).withColumnRenamed("id", "k")
    got = {r["k"]: (r["group_key"], r["group_size"]) for r in
           connected_components(records, "k", spark.createDataFrame(links, "k long, value string")).collect()}
    for k in range(n):
        size = sum(1 for x in roots if x == roots[k])
        assert got[k] == (min(i for i in range(n) if roots[i] == roots[k]), size)


def test_conform_defaults_a_missing_discount_and_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(1, 20240102, None, 1, 1, None, "O1", Decimal("1.00"), Decimal("2.00"))],
                               "sales_id long, date_key int, customer_key long, product_key long, store_key long, "
                               "promo_key long, order_id string, qty decimal(10,2), unit_price decimal(10,2)")
    out = build.conform_sales(df).collect()[0]
    assert out["discount_pct"] == Decimal("0.00")
    with_null = df.withColumn("discount_pct", F.lit(None).cast("decimal(5,2)"))
    assert build.conform_sales(with_null).collect()[0]["discount_pct"] is None


def test_conform_fails_on_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1, 20240102, None, 1, 1, None, "O1", Decimal("1.00"), Decimal("2.00"),
                                 Decimal("1234.56"))],
                               "sales_id long, date_key long, customer_key long, product_key long, store_key long, "
                               "promo_key long, order_id string, qty decimal(12,2), unit_price decimal(12,2), "
                               "discount_pct decimal(6,2)")
    with pytest.raises(Exception):
        build.conform_sales(df).collect()


def test_surrogate_keys_are_dense_and_ordered(spark):
    rows = [customer(k, cid=c) for k, c in [(5, "B"), (2, "A"), (9, None), (1, "B"), (7, "A")]]
    dim = frame(spark, model.DIM_CUSTOMER, rows).repartition(3)
    got = sorted((r["new_key"], r["customer_key"]) for r in build.customer_surrogate_keys(dim).collect())
    assert got == [(1, 2), (2, 7), (3, 1), (4, 5), (5, 9)]


def _changes(spark, rows):
    return spark.createDataFrame(rows, model.CUSTOMER_CHANGES)


def test_merge_is_idempotent_and_takes_the_latest_change(spark):
    t = dt.datetime(2024, 3, 1)
    dim = frame(spark, model.DIM_CUSTOMER, [customer(1, cid="A"), customer(2, cid="B"), customer(3, cid="A")])
    feed = _changes(spark, [
        (1, "A", "U", "Al", "Lee", None, "SMB", t), (2, "A", "U", "Old", "Lee", None, "SMB", t - dt.timedelta(1)),
        (3, "B", "D", None, None, None, None, t), (4, "Z", "U", "Zed", "Ng", "z@x.org", "Consumer", t),
        (4, "Z", "U", "Zed", "Ng", "z@x.org", "Consumer", t),
    ])
    merged = ch.merge_dimension(dim, feed, "customer_id", "customer_key", ["first_name", "last_name", "email",
                                                                           "segment"],
                                {"signup_date": F.to_date("changed_at")})
    got = sorted(tuple(r) for r in merged.collect())
    assert [r[0] for r in got] == [1, 3, 4]
    assert got[0][2] == "Al" and got[1][2] == "Al" and got[2][1:3] == ("Z", "Zed")
    again = ch.merge_dimension(merged, feed, "customer_id", "customer_key", ["first_name", "last_name", "email",
                                                                             "segment"],
                               {"signup_date": F.to_date("changed_at")})
    assert sorted(tuple(r) for r in again.collect()) == got


def test_history_extended_in_two_runs_equals_one_build(spark):
    t = dt.datetime(2024, 3, 1)
    attrs = ["first_name", "last_name", "email", "segment"]
    dim = frame(spark, model.DIM_CUSTOMER, [customer(1, cid="A"), customer(2, cid="B")])
    rows = [
        (1, "A", "U", "Ann", "Lee", None, "Consumer", t),             # same values: no new version
        (2, "A", "U", "Ann", "Lee", None, "SMB", t + dt.timedelta(1)),
        (3, "B", "D", None, None, None, None, t + dt.timedelta(2)),
        (4, "B", "D", None, None, None, None, t + dt.timedelta(3)),   # nothing open: no effect
        (5, "B", "U", "Bo", "Ek", None, "SMB", t + dt.timedelta(4)),
        (6, "C", "U", "Cy", "Oh", None, "SMB", t + dt.timedelta(5)),
        (7, "A", "U", "Ann", "Lee", "a@x.org", "SMB", t + dt.timedelta(6)),
    ]
    full = ch.build_history(dim, _changes(spark, rows), "customer_id", "customer_key", attrs)
    first = ch.build_history(dim, _changes(spark, rows[:3]), "customer_id", "customer_key", attrs)
    extended = ch.extend_history(first, _changes(spark, rows[:3]), _changes(spark, rows[3:]), "customer_id", attrs)
    cols = ["customer_id", "version", *attrs, "valid_from", "valid_to", "is_current"]
    a = sorted(tuple(r) for r in full.select(*cols).collect())
    b = sorted(tuple(r) for r in extended.select(*cols).collect())
    assert a == b
    versions = {(r[0], r[1]): r for r in a}
    assert len([k for k in versions if k[0] == "A"]) == 3
    assert versions[("B", 1)][-2] == t + dt.timedelta(2) and versions[("B", 2)][-1] is True


def test_uncommitted_versions_are_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.commit("t", spark.range(3))
    # A write without its commit record, as a stopped job would leave it.
    spark.range(10).write.parquet(str(tmp_path / "tables" / "t" / "v00000002-stopped"))
    assert store.read_latest("t").count() == 3
    store.commit("t", spark.range(5))
    assert store.read_latest("t").count() == 5 and store.latest("t")["version"] == 2


def test_load_table_appends_conformed_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "star"))
    rows = spark.createDataFrame([(1, 20240102, 1, 1, "O1", Decimal("2.00"), Decimal("3.00"))],
                                 "sales_id int, date_key int, product_key int, store_key int, order_id string, "
                                 "qty decimal(10,2), unit_price decimal(10,2)")
    build.load_table(store, "fact_sales", rows)
    build.load_table(store, "fact_sales", rows.withColumn("sales_id", F.lit(2)))
    got = sorted(tuple(r) for r in store.read_all("fact_sales", model.FACT_SALES).collect())
    assert [r[0] for r in got] == [1, 2] and got[0][-1] == Decimal("0.00") and got[0][2] is None
