"""Collocations: phrases whose words stand together more often than chance would have it.

Phrases are counted by prefix-free parsing. Where a text is cut depends on its words alone: certain word pairs end a
chunk, so copies of a passage are cut alike wherever they stand. Distinct chunks form a dictionary with their numbers
of occurrences, and phrases are counted in the dictionary, each chunk weighted by its number. A chunk goes on into
the next one, so that phrases across the border are seen whole; they count where they start, and so just once.

A phrase is no more frequent than its parts. Words are counted first, then pairs of frequent words, then longer
phrases of frequent pairs. What is frequent is marked in a table of fixed size that every task gets; two phrases may
share a mark, which costs some counting but loses nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.sources.tables import materialize

#: Most words of a phrase.
LONGEST = 5
#: One word pair in so many ends a chunk; words of a chunk at most.
SPACING, CHUNK = 32, 512
#: Bits of the table of frequent phrases.
MARKS = 1 << 26
#: Parts of a language that are ranked on their own before their best phrases are ranked together.
PARTS = 256
UNKNOWN = "und"

#: Stands for the end of a piece of text. No UTF-8 text has this byte.
_GAP = b"\xff"
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?" or 10 <= b <= 13 else 32 if b == 9 else b for b in range(256)
)


def chunks(text: bytes) -> Iterator[tuple[bytes, int]]:
    """Cut a text where its words say so: the words of each chunk, and how many of them are not in the next one too."""
    words = [w for w in text.translate(_PLAIN).replace(_GAP, b" \xff ").split(b" ") if w]
    codes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = (codes[:-1] * np.uint32(31) + codes[1:]) * np.uint32(2654435761)
    ends = [0, *(np.flatnonzero(pairs < 2 ** 32 // SPACING) + 2), len(words)]
    for begin, end in zip(ends, ends[1:]):
        for start in range(begin, end, CHUNK):
            stop = min(end, start + CHUNK)
            after = words[stop:stop + LONGEST - 1] if words[stop - 1] != _GAP else []
            after = after[:after.index(_GAP)] if _GAP in after else after
            yield b" ".join(words[start:stop] + after), stop - start


def phrase_counts(
    parsed: list[bytes], own: np.ndarray, times: np.ndarray, shortest: int, longest: int,
    frequent: Callable[[list[bytes]], np.ndarray],
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Distinct phrases of each length in some chunks, with their occurrences in the corpus.

    ``own`` has the words of each chunk in which a phrase may start, ``times`` the occurrences of the chunk. Only
    phrases whose parts of ``shortest - 1`` words are all ``frequent`` count.
    """
    split = [c.split(b" ") for c in parsed]
    sizes = np.array([len(w) for w in split])
    words = list(chain.from_iterable(split))
    numbers: dict[bytes, int] = {}
    index = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    ends = np.cumsum(sizes)
    end, starting = np.repeat(ends, sizes), np.arange(len(words)) < np.repeat(ends - sizes + own, sizes)
    weight, part = np.repeat(times, sizes), shortest - 1
    part_at = index != numbers.get(_GAP, -1)  # where a part begins that is long enough and frequent
    at = np.flatnonzero(part_at if part else part_at & starting)
    code = index[at]
    for length in range(1, longest + 1):
        if length > 1:
            whole = at + length <= end[at]
            at, code = at[whole], code[whole]
            whole = part_at[at + (length - part if length > part else length - 1)]
            at, code = at[whole], code[whole]
            code = code * len(numbers) + index[at + length - 1]
        _, first, code = np.unique(code, return_index=True, return_inverse=True)
        phrases = [b" ".join(words[i:i + length]) for i in at[first]]
        if length == part:
            kept = frequent(phrases)[code]
            part_at = np.zeros(len(words), bool)
            part_at[at[kept]] = True
            kept &= starting[at]
            at, code = at[kept], code[kept]
        elif length >= shortest:
            counts = np.zeros(len(phrases), np.int64)
            np.add.at(counts, code, weight[at])
            yield phrases, counts


def _marks(phrases: DataFrame) -> np.ndarray:
    """The table of frequent phrases, as 64-bit words: one bit for the hash of each phrase with its language."""
    at = F.crc32(F.concat(F.col("lang").cast("binary"), F.col("phrase").cast("binary"))) % MARKS
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    table = np.zeros(MARKS // 64, np.int64)
    found = phrases.groupBy(F.floor(at / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _counted(dictionary: DataFrame, shortest: int, longest: int, marks: np.ndarray) -> DataFrame:
    """(lang, phrase, size, n): occurrences of the phrases of these lengths whose parts are marked as frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                rows = table.filter(pc.equal(table["lang"], lang))
                seed = zlib.crc32(lang.encode())

                def frequent(phrases: list[bytes]) -> np.ndarray:
                    at = np.fromiter((zlib.crc32(p, seed) for p in phrases), np.uint64, len(phrases)) % np.uint64(MARKS)
                    return (marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

                found = phrase_counts(rows["chunk"].to_pylist(), rows["own"].to_numpy(), rows["n"].to_numpy(), shortest, longest, frequent)
                for size, (phrases, counts) in enumerate(found, shortest):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                        pa.array([size] * len(phrases), pa.int32()), pa.array(counts, pa.int64()),
                    ], ["lang", "phrase", "size", "n"])

    counts = dictionary.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases with ``least`` occurrences or more, and (lang, total) of all words."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found = [(lang, *c) for lang, text in zip(*(c.to_pylist() for c in rows.columns)) for c in chunks(text)]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int32()))], ["lang", "chunk", "own"])

    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    parsed = texts.mapInArrow(parse, "lang string, chunk binary, own int")
    dictionary = materialize(parsed.groupBy("lang", "chunk", "own").agg(F.count("*").alias("n")), "text_chunks")
    words = materialize(_counted(dictionary, 1, 1, np.zeros(0, np.uint64)), "word_counts")
    frequent = words.where(F.col("n") >= least)
    found = [frequent]
    for shortest, longest in ((2, 2), (3, LONGEST)):
        frequent = materialize(_counted(dictionary, shortest, longest, _marks(frequent)).where(F.col("n") >= least), "frequent_phrases")
        found.append(frequent)
    return found[0].unionAll(found[1]).unionAll(found[2]), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to five words of each language.

    Pieces of ``text`` end at ``.,;:!?`` and line ends, words at spaces and tabs; A-Z count as a-z. A phrase has ``a``
    occurrences, ``least`` or more. It is cut in two where that makes it least surprising: its parts have ``l`` and
    ``r`` occurrences, and ``score`` is a thousand times the ratio of ``a`` to what ``n`` words would give by chance.
    Phrases that never occur outside of a longer one are left to that one. Null texts have no words, a null ``lang``
    is ``und``, and repeated rows count each.
    """
    phrases, totals = frequent_phrases(documents, least)
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    lengths = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: joined(at, n))))
    covered = candidates.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest")
    )
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Products of counts can pass 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "total", "l", "r")}
    ratio = F.call_function("div", F.lit(1000) * wide["a"] * wide["total"], wide["l"] * wide["r"])
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang").withColumn("score", ratio)
    least_cut = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    ranked = least_cut.select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")
    best = ranked.withColumn("place", F.row_number().over(part)).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
