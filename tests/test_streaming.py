"""Streaming jobs (on made-up rows): results equal the batch answers, across restarts and replays."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from builders import T0, customer, frame, sale, store, traffic

from retailstar import model
from retailstar.sources.tables import TableStore
from retailstar.streaming import ingest


def _folder(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/test-streams/{name}/{uuid.uuid4().hex}"


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_sales_ingest_drops_repeats_across_batches_and_restarts(spark):
    later = T0 + dt.timedelta(days=20)
    first = [sale(1), sale(2), sale(2, loaded_at=T0 + dt.timedelta(hours=1)), sale(3, date_key=20240230)]
    second = [sale(2, loaded_at=later), sale(4, loaded_at=later), sale(1, loaded_at=later)]
    src, ck = _folder(spark, "src"), _folder(spark, "ck")
    store = TableStore(spark, _folder(spark, "tables"))
    _land(frame(spark, model.RAW_SALES, first), src)
    ingest.ingest_sales(spark, src, store, ck)
    _land(frame(spark, model.RAW_SALES, second), src)
    out = ingest.ingest_sales(spark, src, store, ck)
    got = sorted((r["sales_id"], r["loaded_at"]) for r in out.collect())
    assert got == [(1, T0), (2, T0), (3, T0), (4, later)]
    # A rerun with nothing new adds nothing.
    again = ingest.ingest_sales(spark, src, store, ck)
    assert again.count() == 4


def test_replayed_batch_writes_nothing_twice(spark):
    store = TableStore(spark, _folder(spark, "tables"))
    store.commit("fact_sales", spark.range(2), mark="0")
    assert ingest._already_committed(store, "fact_sales", "0")
    assert not ingest._already_committed(store, "fact_sales", "1")


@pytest.mark.parametrize("stopped_after", ["seen_ids", "late_lines", "totals"])
def test_daily_store_revenue_survives_a_stop_between_its_tables(spark, stopped_after):
    class Stopping(TableStore):
        def commit(self, name, df, mark=None):
            record = super().commit(name, df, mark)
            if name == stopped_after:
                raise RuntimeError("stopped")
            return record

    rows = [sale(1, price="10.00"), sale(2, price="5.00", loaded_at=dt.datetime(2024, 1, 6)), sale(3, price="7.00")]
    src, ck, tables = (_folder(spark, name) for name in ("src", "ck", "tables"))
    _land(frame(spark, model.RAW_SALES, rows), src)
    stores = frame(spark, model.DIM_STORE, [store_row()])
    with pytest.raises(StreamingQueryException):
        ingest.daily_store_revenue(spark, src, stores, Stopping(spark, tables), ck)
    store = TableStore(spark, tables)
    out = ingest.daily_store_revenue(spark, src, stores, store, ck)
    assert [tuple(r) for r in out.collect()] == [(1, dt.date(2024, 1, 2), Decimal("17.00"), 2, 1)]
    assert store.read_all("late_lines", model.RAW_SALES).count() == 1


def test_a_new_checkpoint_skips_no_lines(spark):
    store = TableStore(spark, _folder(spark, "tables"))
    for sales in ([sale(1)], [sale(1), sale(2)]):
        src = _folder(spark, "src")
        _land(frame(spark, model.RAW_SALES, sales), src)
        out = ingest.ingest_sales(spark, src, store, _folder(spark, "ck"))
    assert sorted(r["sales_id"] for r in out.collect()) == [1, 2]


def test_daily_store_revenue_counts_late_lines_apart(spark):
    on_time = dt.datetime(2024, 1, 5, 23, 59)
    late = dt.datetime(2024, 1, 6, 0, 0)
    rows = [sale(1, price="10.00", loaded_at=on_time), sale(2, price="5.00", loaded_at=late),
            sale(3, price="7.00", store_key=9), sale(1, price="10.00", loaded_at=late)]
    src, ck = _folder(spark, "src"), _folder(spark, "ck")
    store = TableStore(spark, _folder(spark, "tables"))
    _land(frame(spark, model.RAW_SALES, rows[:2]), src)
    ingest.daily_store_revenue(spark, src, frame(spark, model.DIM_STORE, [store_row()]), store, ck)
    _land(frame(spark, model.RAW_SALES, rows[2:]), src)
    out = ingest.daily_store_revenue(spark, src, frame(spark, model.DIM_STORE, [store_row()]), store, ck)
    got = [tuple(r) for r in out.collect()]
    assert got == [(1, dt.date(2024, 1, 2), Decimal("10.00"), 1, 1)]
    assert store.read_all("late_lines", model.RAW_SALES).count() == 1


def store_row():
    return store(1)


def test_traffic_totals_add_late_rows(spark):
    rows = [traffic(1, counters=(1, 2, 3, 4, 5)), traffic(2, product_key=None, counters=(10, None, 0, 0, 0)),
            traffic(3, date_key=20240230, counters=(1, 1, 1, 1, 1))]
    src, ck = _folder(spark, "src"), _folder(spark, "ck")
    store = TableStore(spark, _folder(spark, "tables"))
    _land(frame(spark, model.RAW_TRAFFIC, rows[:1]), src)
    ingest.traffic_daily_totals(spark, src, store, ck)
    _land(frame(spark, model.RAW_TRAFFIC, rows[1:]), src)
    out = sorted(tuple(r) for r in ingest.traffic_daily_totals(spark, src, store, ck).collect())
    assert out == [(1, 20240102, 11, 2, 3, 4, 5, 2), (1, 20240230, 1, 1, 1, 1, 1, 1)]


def test_customer_upserts_ignore_older_changes_arriving_late(spark):
    t = dt.datetime(2024, 3, 1)
    dim = frame(spark, model.DIM_CUSTOMER, [customer(1, cid="A"), customer(2, cid="B")])
    newer = [(2, "A", "U", "New", "Lee", None, "SMB", t + dt.timedelta(1)),
             (3, "B", "D", None, None, None, None, t), (5, "Z", "U", "Zed", "Ng", None, "SMB", t)]
    older = [(1, "A", "U", "Old", "Lee", None, "SMB", t), (4, "B", "U", "Back", "X", None, "SMB",
                                                         t - dt.timedelta(1)),
             (2, "A", "U", "New", "Lee", None, "SMB", t + dt.timedelta(1))]
    src, ck = _folder(spark, "src"), _folder(spark, "ck")
    store = TableStore(spark, _folder(spark, "tables"))
    _land(spark.createDataFrame(newer, model.CUSTOMER_CHANGES), src)
    ingest.upsert_customers(spark, src, dim, store, ck)
    _land(spark.createDataFrame(older, model.CUSTOMER_CHANGES), src)
    out = sorted(tuple(r) for r in ingest.upsert_customers(spark, src, dim, store, ck).collect())
    assert [(r[0], r[1], r[2]) for r in out] == [(1, "A", "New"), (3, "Z", "Zed")]
    assert out[1][6] == t.date()


def test_files_that_arrived_together_can_make_one_batch(spark):
    """The first delivery counts, in whichever of the files it stands."""
    src = _folder(spark, "src")
    _land(frame(spark, model.RAW_SALES, [sale(1, loaded_at=T0 + dt.timedelta(hours=1))]), src)
    _land(frame(spark, model.RAW_SALES, [sale(1), sale(2)]), src)
    store = TableStore(spark, _folder(spark, "tables"))
    out = ingest.ingest_sales(spark, src, store, _folder(spark, "ck"), max_files=None)
    assert sorted((r["sales_id"], r["loaded_at"]) for r in out.collect()) == [(1, T0), (2, T0)]
    assert len(store.commits("fact_sales")) == 1


def test_sales_ingest_finds_late_repeats(spark):
    later = T0 + dt.timedelta(days=20)
    src, ck = _folder(spark, "src"), _folder(spark, "ck")
    store = TableStore(spark, _folder(spark, "tables"))
    _land(frame(spark, model.RAW_SALES, [sale(1), sale(2)]), src)
    ingest.ingest_sales(spark, src, store, ck)
    _land(frame(spark, model.RAW_SALES, [sale(1, loaded_at=later), sale(3, loaded_at=later)]), src)
    out = ingest.ingest_sales(spark, src, store, ck)
    assert sorted(r["sales_id"] for r in out.collect()) == [1, 2, 3]
