"""Ranked search for the documents that share terms with given items.

The search runs in reverse. The items are few and the documents many, so the inverted index is built over the terms
of the items and sent to every task. A task streams its documents through the index: the terms that a document shares
with items, with their counts, give its score for each of them, and each item keeps a bounded heap of its best
documents. The heaps of all tasks are merged in the end. No document is held, sorted or shuffled for the ranking.

Scores weigh rare terms higher and repeated terms less and less, and do not favour long documents:
``BM25`` in integers, so that equal documents tie exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of item texts whose index is sent to the tasks at once; more items are searched for in several turns.
INDEX_BYTES = 16 << 20
#: Scores that a task computes at once: documents times items.
SCORES = 1 << 21
#: How much of a term's saturation depends on the length of the document, in per cent.
LENGTH_SHARE = 90

#: A-Z as a-z, digits, lower-case letters and all bytes beyond ASCII as they are, everything else as a space.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII in a UTF-8 text."""
    return text.translate(_TERMS).split() if text else []


@dataclass(frozen=True)
class ItemIndex:
    """For each term its number; for each number the items with the term, ``starts[n]`` to ``starts[n + 1]``."""

    numbers: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    n_items: int

    @staticmethod
    def of(texts: list[bytes | None]) -> ItemIndex:
        numbers: dict[bytes, int] = {}
        found = [(numbers.setdefault(term, len(numbers)), item) for item, text in enumerate(texts) for term in set(terms(text))]
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        return ItemIndex(numbers, np.searchsorted(table[:, 0], np.arange(len(numbers) + 1)), table[:, 1], len(texts))

    def counts(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """Occurrences of the index's terms as (text, term, count), and the number of all terms of each text."""
        lengths, found = [], []
        for text in texts:
            words = terms(text)
            lengths.append(len(words))
            found.append([n for n in map(self.numbers.get, words) if n is not None])
        width = max(1, len(self.numbers))
        owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        keys, count = np.unique(owner * width + np.array([n for f in found for n in f], np.int64), return_counts=True)
        return keys // width, keys % width, count, lengths


@dataclass(frozen=True)
class Ranking:
    """An index with what the scores need to know of the whole corpus."""

    index: ItemIndex
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Score of each text for each item (texts x items); whole numbers, exact up to 2^53."""
        text, term, count, lengths = self.index.counts(texts)
        measure = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * self.n_documents // max(1, self.n_terms) for n in lengths], np.int64)
        share = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * measure[text]))
        first, n = self.index.starts[term], np.diff(self.index.starts)[term]
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        cell = np.repeat(text, n) * self.index.n_items + self.index.items[at]
        return np.bincount(cell, np.repeat(share, n), len(texts) * self.index.n_items).reshape(len(texts), -1)


def _ranking(index: ItemIndex, texts: DataFrame) -> Ranking:
    """Document frequencies of the index's terms, and the size of the corpus, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, words = np.zeros(len(index.numbers), np.int64), 0, 0
        for batch in batches:
            _, term, _, lengths = index.counts(batch.column(0).to_pylist())
            having += np.bincount(term, minlength=len(having))
            documents += sum(n > 0 for n in lengths)
            words += sum(lengths)
        found = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *found], pa.int64()), pa.array([documents, words, *having[found]], pa.int64())], ["term", "n"]
        )

    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    known = {r["term"]: r["n"] for r in counted}
    documents = known.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * known.get(n, 0) + 1))) for n in range(len(index.numbers))]
    return Ranking(index, np.array(weights, np.int64), documents, known.get(-1, 0))


def _best(ranking: Ranking, top: int, documents: DataFrame) -> DataFrame:
    """The best documents of each task for each item, as (item, doc_id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, float, int | None]]] = [[] for _ in range(ranking.index.n_items)]
        least = np.ones(len(heaps))
        rows = max(1, SCORES // len(heaps))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                ids, texts = (column.to_pylist() for column in batch.slice(start, rows).columns)
                scores = ranking.scores(texts)
                for at, item in zip(*np.nonzero(scores >= least)):
                    # A null id comes after all others among equal scores.
                    entry = (int(scores[at, item]), -math.inf if ids[at] is None else -ids[at], ids[at])
                    heap = heaps[item]
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    elif entry[:2] > heap[0][:2]:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == top:
                        least[item] = heap[0][0]
        found = [(item, doc_id, score) for item, heap in enumerate(heaps) for score, _, doc_id in heap]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return documents.mapInArrow(search, "item long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores for each item.

    ``documents`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``. Equal scores rank
    by ``doc_id``, a null one last; documents without a common term are never listed. Repeated documents are listed
    each; rows with the same ``item_id`` are one item with the terms of all of them. A null text has no terms.
    """
    spark = documents.sparkSession
    merged = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").cast("binary").alias("text"))
    size = merged.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // INDEX_BYTES + 1
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], T.StructType([
        items.schema["item_id"], T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())
    ]))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for turn in range(turns):
        here = merged.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect()
        if not here:
            continue
        index = ItemIndex.of([r["text"] for r in here])
        best = _best(_ranking(index, rows.select("text")), top, rows).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(here)], T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"]]))
        found = found.unionAll(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
