"""Remove repeated lines from a corpus, also if they differ a little.

Equal lines are grouped by a hash. The least hashes of a line's runs of five characters in 32 orders are its MinHash signature,
and four of them make a band. Lines that agree in a band and in about half of their signatures are candidates. Chains of candidates
form families, and within a family the exact Jaccard similarity of all shingles decides. Linked lines form groups, and each group
keeps its first line by ``doc_id`` and position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm import ngram_join
from retailstar.llm.links import linked_groups
from retailstar.llm.shingles import small
from retailstar.sources.tables import materialize

#: Similarity in per cent from which lines count as repeated, and characters in the shingles that it is taken from.
SIMILAR, SHINGLE = 80, 5
#: Bands of a signature and hashes in a band. Lines of similarity 0.8 share a band with a probability of 98.5 %, of 0.85 with 99.8 %.
BANDS, ROWS = 8, 4
#: Candidates agree in at least so many of the 32 hashes; lines of similarity 0.8 agree in 25.6 on average.
AGREEING = 17
#: Lines in a block of a large band, and in a block of a large family.
BLOCK, FAMILY_BLOCK = 4096, 512
#: Small families are compared together, about so many lines at a time.
TOGETHER = 64
#: Characters that are hashed at a time, and members of bands that a task compares at a time.
CHARACTERS, MEMBERS = 1 << 15, 1 << 15
BAND, SKETCH = [f"band_{band}" for band in range(BANDS)], [f"sketch_{row}" for row in range(ROWS)]
#: The factors of xxHash64.
P1, P2, P3, P4, P5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)


def with_signatures(texts: DataFrame) -> DataFrame:
    """For each distinct line of ``texts`` (a, line) its ``bands``, and a byte of each hash in four ``sketch`` columns.

    A band takes the shingle hashes in an order of its own, by rotating their bits, and keeps the least hash from each quarter on.
    """
    signed = texts.select("a", F.make_valid_utf8("line").alias("line")).mapInArrow(
        _signed, ", ".join(f"{name} bigint" for name in ["a", *BAND, *SKETCH])
    )
    return signed.dropDuplicates(["a"]).select("a", F.array(*BAND).alias("bands"), *SKETCH)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, first = np.unique(batch["a"].to_numpy(), return_index=True)
        lines = batch["line"].take(pa.array(first)).to_pylist()
        least = np.concatenate([np.empty((0, ROWS, BANDS), np.int64), *(_least_hashes(*part) for part in _shingles(lines))])
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(keys), 1))
        for row in range(ROWS):
            bands = _rotated(bands ^ least[:, row].view(np.uint64), 27) * P1 + P4
        columns = [keys, *bands.view(np.int64).T, *least.astype(np.uint8).view(np.int64)[:, :, 0].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["a", *BAND, *SKETCH])


def _shingles(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of five characters, and the start and end of each line among them; some lines at a time.

    A shorter line is one run. What stands between the end of a line and the next start belongs to no line.
    """
    gap = "\0" * (SHINGLE - 1)
    parts = np.flatnonzero(np.diff(np.cumsum([len(line) for line in lines]) // CHARACTERS, prepend=0, append=-1))
    for first, last in zip([0, *parts], parts):
        if first == last:
            continue
        code = np.frombuffer((gap.join(lines[first:last]) + 2 * gap).encode("UTF-32-BE"), np.uint32).astype(np.uint64)
        sizes = np.array([len(line) for line in lines[first:last]])
        starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
        yield _hashes(code), np.stack([starts, starts + np.maximum(sizes - SHINGLE + 1, 1)], 1)


def _rotated(hashed: np.ndarray, bits: int) -> np.ndarray:
    return (hashed << np.uint64(bits)) | (hashed >> np.uint64(64 - bits)) if bits else hashed


def _hashes(code: np.ndarray) -> np.ndarray:
    """The xxHash64 of every five neighbouring characters, equal to that of Spark."""
    pairs = _rotated((code[:-1] | (code[1:] << np.uint64(32))) * P2, 31) * P1
    hashed = _rotated(pairs[:-3] ^ (P5 + np.uint64(42 + 4 * SHINGLE)), 27) * P1 + P4
    hashed = _rotated(hashed ^ pairs[2:-1], 27) * P1 + P4
    hashed = _rotated(hashed ^ (code[4:] * P1), 23) * P2 + P3
    hashed = (hashed ^ (hashed >> np.uint64(33))) * P2
    hashed = (hashed ^ (hashed >> np.uint64(29))) * P3
    return hashed ^ (hashed >> np.uint64(32))


def _least_hashes(hashed: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """The least hash of each line's shingles in each order: lines, rows, bands."""
    least = np.empty((len(ranges), ROWS, BANDS), np.int64)
    for band in range(BANDS):
        rotated = _rotated(hashed, 8 * band).view(np.int64)
        for row in range(ROWS):
            quarter = np.int64((row - ROWS // 2) * (2**64 // ROWS))
            least[:, row, band] = np.minimum.reduceat(rotated ^ quarter, ranges.ravel())[::2]
    return least


def _with_tokens(table: pa.Table) -> pa.Table:
    """The table with the distinct shingles of each line in place of the line."""
    sets = [np.unique(hashed[start:end]) for hashed, ranges in _shingles(table["tokens"].to_pylist()) for start, end in ranges]
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.table({"node": table["node"], "tokens": pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))})


def _candidates(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect the lines which share a ``part`` and agree in their sketches: no more links than rows."""
    table = table.sort_by("part")
    part, a = table["part"].to_numpy(), table["a"].to_numpy()
    sketch = np.stack([table[name].to_numpy() for name in SKETCH], 1).view(np.uint8)
    roots = np.arange(len(a))
    for apart in range(1, len(a)):
        one = np.flatnonzero(part[apart:] == part[:-apart])
        if not len(one):
            break
        one = one[roots[one] != roots[one + apart]]
        one = one[(sketch[one] == sketch[one + apart]).sum(1) >= AGREEING]
        while len(one):
            low, high = np.sort([roots[one], roots[one + apart]], axis=0)
            np.minimum.at(roots, high, low)
            while (roots != roots[roots]).any():
                roots = roots[roots]
            one = one[roots[one] != roots[one + apart]]
    linked = np.flatnonzero(roots != np.arange(len(a)))
    return pa.table({"a": a[roots[linked]], "b": a[linked]})


def similar_lines(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that hold together all distinct lines which a chain of similar candidates connects.

    ``signatures`` are those of the lines in ``texts`` (a hash ``a`` and the ``line``). Only links that connect leave the comparison
    of a band and that of a family, so many copies of a line make few rows.
    """
    signed = materialize(signatures, "line_signatures")
    banded = signed.select("a", F.explode("bands").alias("band"), *SKETCH)
    shared = materialize(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared_bands")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = banded.join(small(shared), "band").select(
        "a", "band", *SKETCH, F.pmod("a", blocks).cast("int").alias("one"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("two")
    ).select("a", F.xxhash64("band", F.least("one", "two"), F.greatest("one", "two")).alias("part"), *SKETCH)
    members = materialize(members, "band_members")
    tasks = members.count() // MEMBERS + 1
    near = members.groupBy(F.pmod("part", F.lit(tasks)).alias("task")).applyInArrow(_candidates, "a bigint, b bigint")
    families = linked_groups(near)
    sizes = families.groupBy("root").count()
    # Lines of different families are not similar, so it does no harm to compare some together.
    some = families.count() // TOGETHER + 1
    families = materialize(families.join(sizes, "root").select(
        F.col("node").alias("a"), F.when(F.col("count") > TOGETHER, F.col("root")).otherwise(F.pmod("root", F.lit(some))).alias("root")
    ), "compared_lines")
    found = texts.join(small(families), "a").dropDuplicates(["a"])
    # Lines travel as texts, which take a tenth of the room of their shingles. Their sizes are not told apart.
    sets = found.select(F.col("a").alias("node"), "root", F.make_valid_utf8("line").alias("tokens"), F.lit(1).alias("n"))
    links = ngram_join.similar_sets(materialize(sets, "compared_texts"), SIMILAR, FAMILY_BLOCK, _with_tokens)
    return materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "similar_lines")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without lines that repeat an earlier line, and the number of lines dropped as ``n_dropped``.

    Lines end at a line feed. Blank lines stay, also those with a carriage return. A null text stays null, an empty one empty, and a document may lose
    all its lines. Rows that repeat both ``doc_id`` and text count as one document and keep the same lines.
    """
    key = F.struct(F.xxhash64("doc_id", "text").alias("x"), F.xxhash64(F.lit(1), "doc_id", "text").alias("y"))
    # The key in a step of its own, before the lines: it would else be computed for every line.
    cut = documents.where("text is not null").select("doc_id", key.alias("document"), F.split("text", "\n").alias("lines"))
    lines = cut.select("doc_id", "document", F.posexplode("lines").alias("at", "line")).where(F.trim("line", F.lit(" \t\r")) != "").select("*", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    distinct = materialize(lines.groupBy("a", "b").agg(
        F.min(F.struct("doc_id", "at", "document")).alias("first"), F.count("*").alias("n")
    ), "distinct_lines")
    texts = lines.select("a", "line")
    groups = linked_groups(similar_lines(with_signatures(texts), texts))
    grouped = distinct.join(groups.withColumnRenamed("node", "a"), "a", "left")
    firsts = materialize(grouped.where("root is not null").groupBy("root").agg(F.min("first").alias("kept")), "first_lines")
    repeated = grouped.where("n > 1 or root is not null").join(small(firsts), "root", "left").select(
        "a", "b", F.coalesce("kept", "first").alias("kept")
    )
    repeated = materialize(repeated, "repeated_lines")
    dropped = lines.select("document", "at", "a", "b").join(small(repeated), ["a", "b"]).where(
        "document <> kept.document or at <> kept.at"
    ).groupBy("document").agg(F.collect_set("at").alias("dropped"))
    dropped = materialize(dropped, "dropped_lines")
    inner = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_dropped"))).alias("row"), "text", key.alias("document"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    cleaned = inner.join(small(dropped), "document", "left").select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("_text"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
    own = [F.col("_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "n_dropped"]
    return cleaned.select(*own, "n_dropped")
