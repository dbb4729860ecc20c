"""Jobs over the built warehouse on small made-up stars: lasting views, versions, erasure, repurchase scores."""

import datetime as dt
import uuid

from builders import T0, customer, frame, make_star, product, sale, store, traffic

from retailstar import model
from retailstar.plans import build, models, recommend, warehouse
from retailstar.sources.tables import TableStore


def tables(spark):
    return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/test-warehouse/{uuid.uuid4().hex}")


class Raw:
    """Raw tables held in memory."""

    def __init__(self, spark, **rows):
        for name, schema in model.RAW_SCHEMAS.items():
            setattr(self, name, frame(spark, schema, rows.get(name, [])))


def change(cid, key, op="U", at=1, last="Lee", email="a@example.org", segment="SMB"):
    return (cid, key, op, "Ann", last, email, segment, T0 + dt.timedelta(days=at))


def test_views_outlive_the_session_and_the_mart_reads_only_the_stored_star(spark):
    raw = Raw(spark, dim_store=[store(1)], dim_product=[product(1), product(2, name=None)],
              fact_sales=[sale(1), sale(1, loaded_at=T0 + dt.timedelta(days=3)), sale(2, product_key=2), sale(3, store_key=9)],
              fact_web_traffic=[traffic(1), traffic(2, product_key=None), traffic(3, date_key=20240103)])
    kept, database = tables(spark), "mart_test"
    first = build.rebuild_star(spark, raw, kept, database).collect()
    mart = [tuple(r) for r in warehouse.warehouse_performance_mart(spark, kept, database).collect()]
    assert build.rebuild_star(spark, raw, kept, database).collect() == first
    assert sorted(map(str, mart)) == sorted(str(tuple(r)) for r in warehouse.warehouse_performance_mart(spark, kept, database).collect())
    # Names that are null on both sides are one row; site-wide traffic has no product name either.
    assert sorted((r[0].day, r[2] or "", r[3], r[6]) for r in mart) == [(2, "", 1, 10), (2, "Lamp", 1, 10), (3, "Lamp", 0, 10)]
    later = spark.newSession()
    assert later.sql("SELECT count(*), sum(revenue) FROM mart_test.v_sales_enriched").first()[:] == (2, 20)
    assert later.table("mart_test.v_traffic_enriched").count() == 3
    assert later.table("mart_test.warehouse_performance_mart").count() == 3


def test_lines_carry_the_versions_of_their_day(spark):
    raw = Raw(spark, dim_customer=[customer(1, segment="SMB"), customer(2, cid="C00001")], dim_product=[product(1)],
              customer_changes=[change(1, "C00001", at=5, segment="Enterprise"), change(1, "C00001", at=5, segment="Enterprise")],
              fact_sales=[sale(1), sale(2, date_key=20240120, customer_key=2), sale(3, customer_key=None), sale(4, customer_key=77),
                          sale(5, date_key=20240230)])
    kept = tables(spark)
    found = {r.sales_id: tuple(r)[1:3] for r in warehouse.version_keyed_star(spark, raw, kept).collect()}
    assert found == {1: ("C00001", 1), 2: ("C00001", 2), 3: (None, None), 4: (None, None), 5: ("C00001", None)}
    versions = {r.customer_version_key: r.version for r in kept.read_latest("dim_customer_version").collect()}
    lines = kept.read_latest("fact_sales_versioned").where("customer_version is not null").collect()
    assert versions == {1: 1, 2: 2} and all(versions[r.customer_version_key] == r.customer_version for r in lines)


def test_lines_are_deduplicated_once_for_both_dimensions(spark, capsys):
    class Explaining(TableStore):
        def commit(self, name, df, mark=None):
            if name == "fact_sales_versioned":
                df.explain()
            return super().commit(name, df, mark)

    raw = Raw(spark, dim_customer=[customer(1)], dim_product=[product(1)], fact_sales=[sale(1), sale(2)])
    warehouse.version_keyed_star(spark, raw, Explaining(spark, tables(spark).root))
    assert capsys.readouterr().out.count("Window [row_number") == 1


def test_key_audit_counts_rows_per_key_before_it_searches_dimensions(spark, capsys):
    raw = Raw(spark, dim_customer=[customer(1), customer(1)], dim_product=[product(1)], dim_store=[store(1)],
              fact_sales=[sale(1), sale(1), sale(2, customer_key=None), sale(3, customer_key=9), sale(4, customer_key=9, date_key=20240230)])
    audit = build.audit_keys(spark, raw)
    found = {(r.tbl, r.col, r.check): r.violations for r in audit.collect() if r.violations}
    assert found == {("dim_customer", "customer_key", "duplicate_key"): 1, ("fact_sales", "sales_id", "duplicate_key"): 1,
                     ("fact_sales", "customer_key", "orphan"): 2, ("fact_sales", "date_key", "orphan"): 1}
    audit.explain()
    assert "LeftOuter" not in capsys.readouterr().out


def test_erased_customers_leave_no_trace_and_erasing_again_changes_nothing(spark):
    dims = frame(spark, model.DIM_CUSTOMER, [customer(1), customer(2), customer(3, cid="C00001"), customer(4)])
    feed = frame(spark, model.CUSTOMER_CHANGES, [
        change(1, "C00001"), change(2, "C00001", "D", 2), change(3, "C00002", "D"), change(4, "C00002", at=3), change(5, None, "D"),
    ])
    sales = frame(spark, model.RAW_SALES, [sale(1), sale(2, customer_key=2), sale(3, customer_key=3), sale(4, customer_key=None), sale(5, customer_key=77)])
    first, second = tables(spark), tables(spark)
    lines = warehouse.erase_deleted_customers(dims, feed, sales, first)
    assert {r.sales_id: r.customer_key for r in lines.collect()} == {1: None, 2: 2, 3: None, 4: None, 5: 77}
    assert {r.customer_key for r in first.read_latest("dim_customer").collect()} == {2, 4}
    assert first.read_latest("customer_history").where("customer_id = 'C00001'").isEmpty()
    left = first.read_latest("customer_changes").where("customer_id = 'C00001'")
    assert left.count() == 2 and left.where("first_name is not null or last_name is not null or email is not null").isEmpty()
    again = [first.read_latest(n) for n in ("dim_customer", "customer_changes", "fact_sales")]
    warehouse.erase_deleted_customers(*again, second)
    for name in ("dim_customer", "customer_changes", "customer_history", "fact_sales"):
        assert sorted(map(str, first.read_latest(name).collect())) == sorted(map(str, second.read_latest(name).collect()))


def test_repurchase_scores_rank_regular_buyers_first_and_ignore_later_sales(spark):
    def line(sid, key, day):
        return sale(sid, date_key=int(day.strftime("%Y%m%d")), customer_key=key)

    start, rows = dt.date(2024, 6, 1), []
    for key in range(1, 41):
        # Odd customers buy every month, even ones bought three times long ago.
        days = [start + dt.timedelta(days=30 * m + key % 7) for m in (range(16) if key % 2 else range(3))]
        rows += [line(1000 * key + n, key, day) for n, day in enumerate(days)]
    later = [line(1, 2, dt.date(2025, 11, 1)), line(2, 99, dt.date(2025, 9, 1)), line(3, None, dt.date(2025, 9, 1))]
    people = [customer(key) for key in range(1, 60)]
    found = [{r.customer_key: r.score for r in models.repurchase_propensity(make_star(spark, customers=people, sales=s)).collect()}
             for s in (rows, rows + later)]
    assert found[0] == found[1] and len(found[0]) == 40 and all(0 <= s <= 1 for s in found[0].values())
    assert min(s for k, s in found[0].items() if k % 2) > max(s for k, s in found[0].items() if not k % 2)
    assert models.repurchase_propensity(make_star(spark, customers=people)).count() == 0


def test_recommendations_are_new_to_the_buyer_and_follow_similar_buyers(spark):
    goods = [product(key, category="Bath" if key % 2 else "Outdoor") for key in range(1, 31)]
    rows, sid = [], 0
    for key in range(1, 61):
        # Odd customers buy odd products, even ones even products; number 60 has bought all but three.
        for item in (range(1, 28) if key == 60 else range(key % 2 or 2, 25, 2)):
            sid += (key + item) % 3 > 0 or key == 60
            if (key + item) % 3 or key == 60:
                rows.append(sale(sid, customer_key=key, product_key=item))
    rows += [sale(9000 + item, customer_key=61, product_key=item) for item in (28, 29, 30)]
    later = [sale(9100, date_key=20251101, customer_key=1, product_key=2), sale(9101, customer_key=None), sale(9102, customer_key=99)]
    people = [customer(key) for key in range(1, 70)]
    found = [{(r.customer_key, r.position): r.product_key for r in recommend.recommend_products(
        make_star(spark, customers=people, products=goods, sales=s), shrinkage=5).collect()} for s in (rows, rows + later)]
    owned = {(r[2], r[3]) for r in rows}
    assert found[0] == found[1] and not {(c, p) for (c, _), p in found[0].items()} & owned
    assert {c: sum(k[0] == c for k in found[0]) for c in (1, 60, 61)} == {1: 10, 60: 3, 61: 10}
    assert sorted(p for (c, _), p in found[0].items() if c == 60) == [28, 29, 30]
    # The first product for each comes from what similar customers buy.
    assert all(found[0][c, 1] % 2 == c % 2 for c in range(1, 60))
    assert recommend.recommend_products(make_star(spark, customers=people, products=goods)).count() == 0
