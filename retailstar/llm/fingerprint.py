"""Document fingerprints by I-Match over randomised lexicon subsets.

Terms that nearly every document has, or hardly any, say little about whether two documents are versions
of one text. The lexicon keeps the terms whose inverse document frequency lies in a band. It is split at
random into subsets of several sizes; the fingerprint holds, for each subset, a hash of the document's
sorted distinct terms in it. An edit changes only the subsets that its terms fall into, so versions of a
text share hashes in proportion to the terms they share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import text_function
from retailstar.llm.shingles import let

#: Share of documents that a term of the lexicon has at least and at most. At least one document in 2,000 has
#: each term, so the lexicon has at most 2,000 times as many terms as a document has on average.
RAREST, COMMONEST = 1 / 2000, 1 / 5
#: Subsets of each size, and the shares of the lexicon that they hold.
SUBSETS, SHARES = 16, (16, 64, 256, 1024, 4096)
#: Documents with fewer terms in the lexicon are described by all their words.
FEWEST = 6
EMPTY = "0000"
#: Distinct words counted in a task before their counts are passed on.
COUNTED = 200_000


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words between white space, without surrounding punctuation."""
    return {w.strip(".,;:!?\"'()|") for w in set(text.lower().split())} - {""} if text else set()


def lexicon(text: Column, documents: DataFrame) -> frozenset[str]:
    """Terms in the band of document frequency, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, int] = {}

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

        for batch in batches:
            for value in batch.column(0):
                for term in terms(value.as_py()):
                    found[term] = found.get(term, 0) + 1
                if len(found) >= COUNTED:
                    yield counted()
                    found.clear()
        yield counted()

    counts = documents.select(text).mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = F.lit(documents.count())
    kept = counts.where((F.col("n") >= F.greatest(F.lit(2), total * RAREST)) & (F.col("n") <= total * COMMONEST))
    return frozenset(r["term"] for r in kept.select("term").toLocalIterator())


@lru_cache(maxsize=100_000)
def _subsets(term: str) -> tuple[bytes, tuple[int, ...]]:
    """A term's bytes and the subsets that it belongs to."""
    data = term.encode("utf-8", "replace")
    place = zlib.crc32(data)
    own = ((size, (place >> 2 * size) % share) for size, share in enumerate(SHARES))
    return data, tuple(size * SUBSETS + subset for size, subset in own if subset < SUBSETS)


def fingerprint(words: set[str], known: frozenset[str]) -> str:
    """Four hexadecimal digits for each subset; ``0000`` where the document has no term."""
    chosen = words & known
    if len(chosen) < FEWEST:
        chosen = words
    hashes: dict[int, int] = {}
    for term in sorted(chosen):
        data, own = _subsets(term)
        for at in own:
            hashes[at] = zlib.crc32(data, hashes.get(at, at // SUBSETS + 1))
    return "".join(f"{hashes[i] % 65535 + 1:04x}" if i in hashes else EMPTY for i in range(SUBSETS * len(SHARES)))


def document_fingerprint(text: Column, known: Iterable[str]) -> Column:
    """Fingerprint of each text; equal texts have equal ones, null and empty texts that of no words."""
    known = frozenset(known)
    return text_function(text, {"fingerprint": "string"}, lambda: lambda value: (fingerprint(terms(value), known),))["fingerprint"]


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Share of equal subsets in two fingerprints, from 0 to 1; 1 if they are equal.

    Subsets that both documents leave empty don't count, nor do sizes of which all subsets are filled and none is equal:
    those are too large to tell.
    """

    def compared(size: int) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
            *(F.substring(c, 4 * (i + size * SUBSETS) + 1, F.lit(4)).alias(n) for c, n in ((a, "x"), (b, "y")))
        ))
        used = F.filter(pairs, lambda p: (p["x"] != EMPTY) | (p["y"] != EMPTY))
        return let(used, lambda u: F.struct(F.size(F.filter(u, lambda p: p["x"] == p["y"])).alias("same"), F.size(u).alias("used")))

    telling = F.filter(F.array(*map(compared, range(len(SHARES)))), lambda c: (c["same"] > 0) | (c["used"] < SUBSETS))
    total = F.aggregate(telling, F.struct(F.lit(0).alias("same"), F.lit(0).alias("used")), lambda t, c: F.struct(
        (t["same"] + c["same"]).alias("same"), (t["used"] + c["used"]).alias("used")
    ))
    return F.when(a == b, 1.0).otherwise(let(total, lambda t: F.coalesce(F.try_divide(t["same"], t["used"]), F.lit(0.0))))
