"""Change-feed operators: clean a feed, merge it into a dimension, and keep
type 2 history.

A feed row is (change id, business id, op 'U' or 'D', attributes, changed_at).
Feeds arrive out of order and with repeated messages, so every operator first
cleans the feed: one row per change id, and per (business id, changed_at) only
the greatest change id. No step gathers one business id's changes into one
task: per-id figures are partial aggregates and the history replay runs over a
global ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.dedupe import latest_per_key
from retailstar.operators.ordering import global_running


def clean_feed(changes: DataFrame, id_col: str) -> DataFrame:
    """One row per change id, then one change per (business id, changed_at)."""
    once = changes.where(F.col("op").isin("U", "D")).dropDuplicates(["change_id"])
    return latest_per_key(once, [id_col, "changed_at"], ["change_id"])


def latest_changes(changes: DataFrame, id_col: str) -> DataFrame:
    """Per business id, the change with the greatest (changed_at, change_id)."""
    once = changes.where(F.col("op").isin("U", "D")).dropDuplicates(["change_id"])
    return latest_per_key(once, id_col, ["changed_at", "change_id"])


def merge_dimension(dim: DataFrame, changes: DataFrame, id_col: str, key_col: str,
                    attrs: list[str], insert_defaults: dict[str, Column] | None = None) -> DataFrame:
    """Apply the latest change per business id to ``dim``.

    'D' removes every row of the id; 'U' overwrites ``attrs`` (NULLs included)
    on every row of the id, or inserts one row when the id is absent, with a
    new key above every existing key. Merging the same feed again changes
    nothing.
    """
    latest = latest_changes(changes, id_col).select(
        id_col, "op", "changed_at", *[F.col(a).alias(f"_new_{a}") for a in attrs])
    joined = dim.join(latest, id_col, "left")
    kept = joined.where(F.col("op").isNull() | (F.col("op") != "D"))
    updated = kept.select(*[
        (F.when(F.col("op") == "U", F.col(f"_new_{c}")).otherwise(F.col(c)) if c in attrs else F.col(c)).alias(c)
        for c in dim.columns
    ])
    inserts = latest.where(F.col("op") == "U").join(dim.select(id_col).where(F.col(id_col).isNotNull()),
                                                    id_col, "left_anti")
    max_key = dim.select(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    numbered = global_running(inserts, [F.col(id_col).asc()], row_number="_n")
    defaults = insert_defaults or {}
    new_rows = numbered.select(*[
        (max_key + F.col("_n")).cast(dim.schema[c].dataType).alias(c) if c == key_col
        else F.col(f"_new_{c}").alias(c) if c in attrs
        else F.col(id_col).alias(c) if c == id_col
        else (defaults[c] if c in defaults else F.lit(None)).cast(dim.schema[c].dataType).alias(c)
        for c in dim.columns
    ])
    return updated.unionByName(new_rows)


def _differs(attrs: list[str], left: str, right: str) -> Column:
    out = F.lit(False)
    for a in attrs:
        out = out | ~F.col(f"{left}{a}").eqNullSafe(F.col(f"{right}{a}"))
    return out


def replay_history(initial: DataFrame, changes: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """Type 2 versions from an initial open version per id and a cleaned feed.

    ``initial`` has (id, attrs, valid_from) for ids open before the feed; the
    feed has (id, op, attrs, changed_at, change_id). The state after any event
    is fixed by that event alone (a 'U' leaves the version holding its values
    open, a 'D' leaves none open), so comparing each event with the previous
    one finds the boundaries: a 'U' opens a version when nothing is open or
    the values differ; a 'D' closes one when one is open. A version lasts
    until the next boundary of its id.

    Events are numbered in one global (id, time) order over range partitions,
    so "previous event" and "next boundary" are equi-joins on row numbers and
    version numbers are a global running count of openings minus the count
    before the id: an id with any number of changes is spread over tasks.
    """
    start = initial.select(id_col, F.lit("I").alias("op"), *attrs, F.col("valid_from").alias("ts"),
                           F.lit(None).cast("long").alias("change_id"), F.lit(0).alias("_seq"))
    feed = changes.select(id_col, "op", *attrs, F.col("changed_at").alias("ts"), "change_id",
                          F.lit(1).alias("_seq"))
    order = [F.col(id_col).asc(), F.col("_seq").asc(), F.col("ts").asc_nulls_first(),
             F.col("change_id").asc_nulls_first()]
    events = global_running(start.unionByName(feed), order, row_number="_n")
    before = events.select((F.col("_n") + 1).alias("_n"), F.col(id_col).alias("_prev_id"),
                           F.col("op").alias("_prev_op"), *[F.col(a).alias(f"_prev_{a}") for a in attrs])
    paired = events.join(before, "_n", "left")
    same_id = F.col("_prev_id").isNotNull() & (F.col("_prev_id") == F.col(id_col))
    open_before = same_id & (F.col("_prev_op") != "D")
    opens = (F.col("op") == "I") | ((F.col("op") == "U") & (~open_before | _differs(attrs, "", "_prev_")))
    closes = (F.col("op") == "D") & open_before
    bounds = paired.where(opens | closes).select(id_col, "op", *attrs, "ts", "_seq", "change_id",
                                                 opens.cast("int").alias("_opens"))
    numbered = global_running(bounds, order, sums=["_opens"], row_number="_b")
    following = numbered.select((F.col("_b") - 1).alias("_b"), F.col(id_col).alias("_next_id"),
                                F.col("ts").alias("_next_ts"))
    linked = numbered.join(following, "_b", "left").withColumn(
        "valid_to", F.when(F.col("_next_id") == F.col(id_col), F.col("_next_ts")))
    offsets = numbered.groupBy(id_col).agg(F.min(F.col("running__opens") - F.col("_opens")).alias("_before"))
    versions = linked.where(F.col("_opens") == 1).join(offsets, id_col)
    return versions.select(
        id_col, (F.col("running__opens") - F.col("_before")).cast("int").alias("version"), *attrs,
        F.col("ts").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


def build_history(dim: DataFrame, changes: DataFrame, id_col: str, key_col: str, attrs: list[str]) -> DataFrame:
    """Full type 2 history: version 1 from the dimension row with the smallest key."""
    first = dim.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min_by(F.struct(*attrs), F.col(key_col)).alias("_v"))
    initial = first.select(id_col, *[F.col(f"_v.{a}").alias(a) for a in attrs],
                           F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    return replay_history(initial, clean_feed(changes, id_col), id_col, attrs)


def extend_history(history: DataFrame, applied: DataFrame, new: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """``history`` of the changes ``applied`` so far, brought up to date with ``new`` changes.

    Only ids with new changes are replayed, from their first state and with
    all their changes, so a change that arrives late takes its place in time.
    The versions of all other ids are kept as they are.
    """
    touched = new.select(id_col).distinct()
    replayed = history.join(touched, id_col, "left_semi")
    initial = replayed.where("version = 1 and valid_from is null").select(id_col, *attrs, "valid_from")
    feed = applied.join(touched, id_col, "left_semi").unionByName(new)
    versions = replay_history(initial, clean_feed(feed, id_col), id_col, attrs)
    return history.join(touched, id_col, "left_anti").select(*history.columns).unionByName(versions.select(*history.columns))
