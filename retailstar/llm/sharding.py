"""Deal rows to shards on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring; a row belongs to the shard whose point follows its key clockwise.
A shard takes no more rows than its bound. What overflows moves on clockwise to the next shard with room,
so all shards end up equally full and only overflowing rows leave their place on the ring.

The ring is cut into cells. Spark counts the rows of each cell; the walk around the ring needs these counts
alone, a table whose size depends on the ring and not on the data. Its outcome, ranges of row positions in
each cell, is joined back to the rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.tables import materialize

#: Cells of the ring, and parts of a cell over which rows with one key are spread.
CELLS, PARTS = 2048, 16
#: Points of each shard on the ring.
VIRTUAL_NODES = 64


def ring_points(shards: int) -> list[tuple[int, int]]:
    """Cell and shard of all virtual nodes in ring order."""
    return sorted((zlib.crc32(f"shard {s} node {n}".encode()) % CELLS, s) for s in range(shards) for n in range(VIRTUAL_NODES))


def bounded_loads(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges of rows and their shards, from the number of rows in each part of a cell.

    Returns (part, first row, end row, shard, slot of the first row). Shard sizes differ by one at most.
    """
    points, total = ring_points(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, ranges, overflow = [0] * shards, [], []

    def place(part: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            ranges.append((part, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    cells = [cell for cell, _ in points]
    for part in sorted(counts):
        at = bisect_left(cells, part // PARTS) % len(points)
        first = place(part, 0, counts[part], points[at][1])
        if first < counts[part]:
            overflow.append((part, first, at))
    for part, first, at in overflow:
        while first < counts[part]:
            at = (at + 1) % len(points)
            first = place(part, first, counts[part], points[at][1])
    return ranges


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's number in its shard, counted from 0 without gaps.

    Shard sizes differ by one at most. Rows that share a key, nulls included, start at the same place on the
    ring; repeated rows are rows of their own. An empty table stays empty. The given columns are written once,
    so pass only those that are wanted with the result; columns named ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    place, own = "_ring_part", [F.col(f"`{c}`") for c in kept.columns]
    hashed = F.xxhash64(F.lit(17), F.col(f"`{key}`"))
    placed = materialize(kept.select(
        *own, (F.pmod(hashed, F.lit(CELLS)) * PARTS + F.pmod(F.monotonically_increasing_id(), F.lit(PARTS))).cast("int").alias(place),
        hashed.alias("_ring_hash"),
    ), "ring")
    counts = {r[0]: r[1] for r in placed.groupBy(place).count().collect()}
    ranges = rows.sparkSession.createDataFrame(
        bounded_loads(counts, shards), f"{place} int, _first long, _end long, shard int, _slot long"
    )
    numbered = placed.withColumn("_row", F.row_number().over(Window.partitionBy(place).orderBy("_ring_hash", *own)) - 1)
    # One row for each part of the ring that holds rows, and one more where a shard is full.
    dealt = numbered.join(F.broadcast(ranges), place).where("_row >= _first and _row < _end")
    return dealt.select(*own, "shard", (F.col("_slot") + F.col("_row") - F.col("_first")).alias("slot"))


def text_size(text: Column, overhead: int = 8) -> Column:
    """Stored size of a text: its UTF-8 bytes and a fixed overhead; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")
