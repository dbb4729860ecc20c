"""Jobs that keep tables from run to run, on made-up rows: repeats, late changes and stops leave the right tables."""

import datetime as dt
import uuid

from builders import T0, customer, frame, make_star, product, sale, store

from retailstar import model
from retailstar.operators import changes as ch
from retailstar.plans import build, history
from retailstar.sources.tables import TableStore


def tables(spark):
    return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/test-repeats/{uuid.uuid4().hex}")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_history_with_overlapping_and_late_feeds_equals_one_build(spark):
    def change(cid, key, day, segment, op="U"):
        return (cid, key, op, "Ann", "Lee", None, segment, T0 + dt.timedelta(days=day))

    dim = frame(spark, model.DIM_CUSTOMER, [customer(1, cid="A"), customer(2, cid="B"), customer(3, cid="D")])
    rows = [change(1, "A", 1, "SMB"), change(2, "B", 2, None, "D"), change(3, "A", 9, "Consumer"), change(4, "C", 4, "SMB"),
            change(5, "A", 5, "Enterprise"), change(6, "C", 3, "Consumer"), change(7, "B", 8, "SMB")]
    kept = tables(spark)

    def run(feed):
        return history.history_table(kept, "h", dim, frame(spark, model.CUSTOMER_CHANGES, feed), "customer_id", "customer_key",
                                     history.CUSTOMER_ATTRS, history.CUSTOMER_HISTORY_COLUMNS)

    # The changes 5 and 6 arrive after later ones; feeds repeat changes, and one comes twice as a whole.
    for feed in (rows[:4], rows[:4], rows[2:6] + rows[4:6], rows[5:], []):
        found = run(feed)
    whole = ch.build_history(dim, frame(spark, model.CUSTOMER_CHANGES, rows), "customer_id", "customer_key", history.CUSTOMER_ATTRS)
    assert rows_of(found) == rows_of(whole.select(*history.CUSTOMER_HISTORY_COLUMNS))
    # A run that stopped after it had stored its changes, before it wrote the history.
    late = [change(8, "D", 6, "SMB")]
    kept.commit("h_changes", frame(spark, model.CUSTOMER_CHANGES, late))
    whole = ch.build_history(dim, frame(spark, model.CUSTOMER_CHANGES, rows + late), "customer_id", "customer_key", history.CUSTOMER_ATTRS)
    assert rows_of(run(late)) == rows_of(whole.select(*history.CUSTOMER_HISTORY_COLUMNS))


def test_an_alert_run_adds_the_alerts_of_its_day_only_and_once(spark):
    prices = {2: "50", 3: "40", 4: "30", 5: "20", 6: "10"}
    star = make_star(spark, products=[product(1)], stores=[store(1)],
                     sales=[sale(d, date_key=20240100 + d, price=p) for d, p in prices.items()])
    kept = tables(spark)

    def days():
        return sorted(r.full_date.day for r in kept.read_all("revenue_drop_alerts", spark.createDataFrame([], history.ALERTS_SCHEMA).schema).collect())

    for day, expected in (("2024-01-05", [5]), ("2024-01-03", [3, 5]), ("2024-01-05", [3, 5])):
        history.alert_run(star, kept, day)
        assert days() == expected
    for _ in range(2):
        history.run_daily_alerts(spark, star, kept)
        assert days() == [3, 4, 5, 6]


def test_incremental_load_goes_on_from_its_last_mark(spark):
    delivered = frame(spark, model.RAW_SALES, [sale(1), sale(2, loaded_at=T0 + dt.timedelta(days=1)), sale(1, loaded_at=T0 + dt.timedelta(days=2)),
                                               sale(3, loaded_at=T0 + dt.timedelta(days=3))])
    root = tables(spark).root
    cutoffs = [str(T0 + dt.timedelta(days=n)) for n in range(4)]
    for some in (cutoffs[:2], cutoffs, cutoffs):
        found = build.incremental_load_until_done(delivered, TableStore(spark, root), some)
    assert rows_of(found) == rows_of(build.dedupe_sales(delivered))
    assert [c["mark"] for c in TableStore(spark, root).commits("fact_sales_incremental")] == cutoffs
