"""Structured Streaming jobs over arriving sale lines, traffic rows and changes.

Every job reads its source folder as a file stream with the declared schema
(files are picked up oldest first, so a folder filled in arrival order is
read in arrival order) and keeps a Spark checkpoint for restarts.

Exactly-once output: each micro-batch is committed to a ``TableStore`` table
with the stream's identity and the batch id as its mark. Spark replays a batch
whose commit it did not record; the replay finds its mark already committed and
writes nothing, so no row is ever written twice and a restart from the
checkpoint resumes without loss. A new checkpoint is a new stream: its batches
are not taken for those of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import model
from retailstar.functions import calendar, measures
from retailstar.operators.changes import latest_changes
from retailstar.operators.dedupe import first_delivery
from retailstar.operators.ordering import global_running
from retailstar.sources.tables import TableStore, materialize

RAW_SALES_COLUMNS = [f.name for f in model.RAW_SALES.fields]


def _mark(spark: SparkSession, batch_id: int) -> str:
    """Identity of a batch: that of its stream, which Spark keeps in the checkpoint, and its number."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


def _already_committed(store: TableStore, table: str, mark: str) -> bool:
    return any(c["mark"] == mark for c in store.commits(table))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _source(spark: SparkSession, schema: T.StructType, folder: str, max_files: int | None) -> DataFrame:
    """Files of a folder, ``max_files`` in a batch; with None, all that have arrived make one batch."""
    reader = spark.readStream.schema(schema)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(folder)


# --------------------------------------------------------------------------
# Sales ingest with repeat removal
# --------------------------------------------------------------------------


def ingest_sales(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                 table: str = "fact_sales", max_files: int | None = 1) -> DataFrame:
    """Append each newly arrived sale line once, keeping the first delivery of each sales_id.

    Within a micro-batch the earliest copy of an id is kept; ids already in
    the fact table are dropped by an anti-join on the table's sales_id
    column, however late a repeat arrives.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = _mark(spark, batch_id)
        if _already_committed(store, table, mark):
            return
        fresh = first_delivery(batch, columns=RAW_SALES_COLUMNS)
        if store.exists(table):
            loaded = store.read_all(table, model.RAW_SALES)
            fresh = fresh.join(loaded.select("sales_id"), "sales_id", "left_anti")
        store.commit(table, fresh.select(*RAW_SALES_COLUMNS), mark=mark)

    _run(_source(spark, model.RAW_SALES, source, max_files), handle, checkpoint)
    return store.read_all(table, model.RAW_SALES)


# --------------------------------------------------------------------------
# Daily store revenue with late lines counted apart
# --------------------------------------------------------------------------

STORE_DAY_SCHEMA = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("revenue", T.DecimalType(35, 2)),
    T.StructField("lines", T.LongType()),
    T.StructField("late_lines", T.LongType()),
])


def daily_store_revenue(spark: SparkSession, source: str, dim_store: DataFrame, store: TableStore,
                        checkpoint: str, close_after_days: int = 3, max_files: int | None = 1) -> DataFrame:
    """Revenue per (store, day) from arriving lines; lines after the day's close are counted apart.

    A day closes ``close_after_days`` days after it ends: a line is on time
    when it arrives before 00:00 of day + 1 + close_after_days. Only the first
    delivery of a sales_id counts (ids seen in earlier batches are kept in a
    seen-ids table). Each batch adds its per-(store, day) deltas to the totals
    table and appends its late lines to a side table. The totals come last: a
    batch stopped before them is done again, without the tables it has written.
    """
    stores = dim_store.select("store_key")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = _mark(spark, batch_id)
        if _already_committed(store, "totals", mark):
            return
        fresh = first_delivery(batch, columns=RAW_SALES_COLUMNS)
        # Ids that this batch itself left before a stop are not repeats.
        earlier = [c["version"] for c in store.commits("seen_ids") if c["mark"] != mark]
        seen = store.read_versions("seen_ids", earlier, T.StructType([T.StructField("sales_id", T.LongType())]))
        fresh = materialize(fresh.join(seen, "sales_id", "left_anti"), "fresh_lines")
        if not _already_committed(store, "seen_ids", mark):
            store.commit("seen_ids", fresh.select("sales_id"), mark=mark)
        lines = calendar.with_sale_day(fresh).join(stores, "store_key")
        close = F.to_timestamp_ntz(F.date_format(F.date_add("full_date", 1 + close_after_days), "yyyy-MM-dd"))
        lines = lines.withColumn("_on_time", F.col("loaded_at") < close)
        if not _already_committed(store, "late_lines", mark):
            store.commit("late_lines", lines.where(~F.col("_on_time")).select(*RAW_SALES_COLUMNS), mark=mark)
        deltas = lines.groupBy("store_key", "full_date").agg(
            F.sum(F.when(F.col("_on_time"), measures.revenue())).alias("revenue"),
            F.count_if(F.col("_on_time")).alias("lines"),
            F.count_if(~F.col("_on_time")).alias("late_lines"),
        )
        previous = store.read_latest("totals", STORE_DAY_SCHEMA) if store.exists("totals") \
            else spark.createDataFrame([], STORE_DAY_SCHEMA)
        totals = previous.unionByName(deltas.select(*STORE_DAY_SCHEMA.names)).groupBy("store_key", "full_date").agg(
            F.sum("revenue").cast("decimal(35,2)").alias("revenue"),
            F.sum("lines").cast("long").alias("lines"),
            F.sum("late_lines").cast("long").alias("late_lines"),
        )
        store.commit("totals", totals, mark=mark)

    _run(_source(spark, model.RAW_SALES, source, max_files), handle, checkpoint)
    return store.read_latest("totals", STORE_DAY_SCHEMA) if store.exists("totals") \
        else spark.createDataFrame([], STORE_DAY_SCHEMA)


# --------------------------------------------------------------------------
# Traffic totals: Spark's own stateful aggregation, upserted per batch
# --------------------------------------------------------------------------

TRAFFIC_TOTALS_SCHEMA = T.StructType([
    T.StructField("store_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()),
    *[T.StructField(c, T.LongType()) for c in model.TRAFFIC_COUNTERS],
    T.StructField("source_rows", T.LongType()),
])


def traffic_daily_totals(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                         max_files: int | None = 1, table: str = "traffic_totals") -> DataFrame:
    """Per (store_key, date_key) counter totals over all traffic rows, however late.

    The running totals live in Spark's state store (update mode); each batch
    emits the keys it changed with their new totals, which replace those keys
    in the committed totals table.
    """
    stream = _source(spark, model.RAW_TRAFFIC, source, max_files)
    totals = stream.groupBy("store_key", "date_key").agg(
        *[F.sum(c).alias(c) for c in model.TRAFFIC_COUNTERS], F.count(F.lit(1)).alias("source_rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = _mark(spark, batch_id)
        if _already_committed(store, table, mark):
            return
        changed = batch.select(*TRAFFIC_TOTALS_SCHEMA.names)
        if store.exists(table):
            kept = store.read_latest(table, TRAFFIC_TOTALS_SCHEMA).join(
                changed.select("store_key", "date_key"),
                ["store_key", "date_key"], "left_anti")
            changed = kept.unionByName(changed)
        store.commit(table, changed, mark=mark)

    query = (totals.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read_latest(table, TRAFFIC_TOTALS_SCHEMA) if store.exists(table) \
        else spark.createDataFrame([], TRAFFIC_TOTALS_SCHEMA)


# --------------------------------------------------------------------------
# Customer upserts from the change feed
# --------------------------------------------------------------------------

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "segment"]
UPSERT_STATE = T.StructType(model.DIM_CUSTOMER.fields + [
    T.StructField("applied_at", T.TimestampNTZType()),
    T.StructField("applied_change_id", T.LongType()),
    T.StructField("from_feed", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
])


def _apply_upserts(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to the dimension-with-markers table.

    Each row carries the (changed_at, change_id) last applied to its id.
    Deleted rows stay in the table flagged ``deleted`` (and a 'D' for an
    unknown id leaves a keyless marker row), so that an older change arriving
    later cannot bring an id back, and a newer 'U' revives the same rows the
    way a single merge of the whole feed would update them.
    """
    latest = latest_changes(batch, "customer_id")
    markers = state.where(F.col("applied_at").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("applied_at", "applied_change_id")).alias("_m"))
    newer = latest.join(markers, "customer_id", "left").where(
        F.col("_m").isNull() | (F.struct("changed_at", "change_id") > F.col("_m"))).drop("_m")
    ch = newer.select("customer_id", "op", "changed_at", "change_id",
                      *[F.col(a).alias(f"_new_{a}") for a in CUSTOMER_ATTRS])
    joined = state.join(ch, "customer_id", "left")
    hit = F.col("op").isNotNull()
    upsert = hit & (F.col("op") == "U")
    rows = joined.where(~(upsert & F.col("customer_key").isNull())).select(
        "customer_key", "customer_id",
        *[F.when(upsert, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in CUSTOMER_ATTRS],
        F.when(upsert & F.col("from_feed"), F.to_date("changed_at")).otherwise(F.col("signup_date"))
        .alias("signup_date"),
        F.when(hit, F.col("changed_at")).otherwise(F.col("applied_at")).alias("applied_at"),
        F.when(hit, F.col("change_id")).otherwise(F.col("applied_change_id")).alias("applied_change_id"),
        "from_feed",
        F.when(hit, F.col("op") == "D").otherwise(F.col("deleted")).alias("deleted"),
    )
    keyed_ids = state.where(F.col("customer_key").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id").distinct()
    known_ids = state.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    markers_only = ch.where(F.col("op") == "D").join(known_ids, "customer_id", "left_anti").select(
        F.lit(None).cast("long").alias("customer_key"), "customer_id",
        *[F.lit(None).cast("string").alias(a) for a in CUSTOMER_ATTRS],
        F.lit(None).cast("date").alias("signup_date"), F.col("changed_at").alias("applied_at"),
        F.col("change_id").alias("applied_change_id"), F.lit(False).alias("from_feed"), F.lit(True).alias("deleted"))
    inserts = ch.where(F.col("op") == "U").join(keyed_ids, "customer_id", "left_anti")
    max_key = state.select(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    numbered = global_running(inserts, [F.col("customer_id").asc()], row_number="_n")
    new_rows = numbered.select(
        (max_key + F.col("_n")).cast("long").alias("customer_key"), "customer_id",
        *[F.col(f"_new_{a}").alias(a) for a in CUSTOMER_ATTRS], F.to_date("changed_at").alias("signup_date"),
        F.col("changed_at").alias("applied_at"), F.col("change_id").alias("applied_change_id"),
        F.lit(True).alias("from_feed"), F.lit(False).alias("deleted"))
    return rows.unionByName(markers_only).unionByName(new_rows).select(*UPSERT_STATE.names)


def upsert_customers(spark: SparkSession, source: str, dim_customer: DataFrame, store: TableStore,
                     checkpoint: str, max_files: int | None = 1, table: str = "dim_customer") -> DataFrame:
    """Stream the customer change feed into the customer dimension, exactly once.

    Per customer_id only the newest change (changed_at, then change_id) ever
    applied decides; a change older than the one already applied is ignored,
    repeated messages change nothing. Returns the dimension's current rows.
    """
    initial = dim_customer.select(
        *model.DIM_CUSTOMER.names, F.lit(None).cast("timestamp_ntz").alias("applied_at"),
        F.lit(None).cast("long").alias("applied_change_id"), F.lit(False).alias("from_feed"),
        F.lit(False).alias("deleted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        mark = _mark(spark, batch_id)
        if _already_committed(store, table, mark):
            return
        state = store.read_latest(table, UPSERT_STATE) if store.exists(table) else initial
        store.commit(table, _apply_upserts(state, batch), mark=mark)

    _run(_source(spark, model.CUSTOMER_CHANGES, source, max_files), handle, checkpoint)
    current = store.read_latest(table, UPSERT_STATE) if store.exists(table) else initial
    return current.where(~F.col("deleted") & F.col("customer_key").isNotNull()).select(*model.DIM_CUSTOMER.names)
