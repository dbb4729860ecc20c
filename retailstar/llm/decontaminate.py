"""Find benchmark passages in documents by winnowing.

Of every window of neighbouring word runs the least hash is kept, in documents and in benchmark items alike.
Two texts that share a passage as long as a window share such a fingerprint, so joining fingerprints finds
every document worth a closer look. From each fingerprint hit the match is extended: the passages around it
are compared with those of the items, and all words inside of equal passages count as hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.shingles import grams, hashed, let, lowered, small, split_words, text_key
from retailstar.sources.tables import materialize

#: What stands between words of ASCII digits, small letters and non-ASCII characters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a passage that counts as shared, and words in the runs that are hashed to find it.
PASSAGE, RUN = 13, 7


def _words(text: str) -> Column:
    return split_words(lowered(F.col(text)), SEPARATOR)


def _fingerprints(hashes: Column, length: int) -> Column:
    """Least hash of the word runs in each window of ``length`` words."""
    run = min(RUN, length)
    width = length - run + 1

    def least(found: Column) -> Column:
        windows = F.slice(found, F.lit(1), F.greatest(F.size(found) - width + 1, F.lit(0)))
        return F.transform(windows, lambda g, i: F.least(g, *(F.get(found, i + n) for n in range(1, width)))) if width > 1 else windows

    # Neighbouring windows mostly share their least hash; it is kept once.
    return let(let(grams(hashes, run), least), lambda kept: F.filter(
        kept, lambda g, i: (i == 0) | (g != F.get(kept, i - 1))
    ))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, columns: list[str]) -> DataFrame:
    """Benchmark passages in each document.

    ``documents`` has a ``text``, ``benchmark`` an ``item_id`` and a ``text``. A passage is 13 neighbouring words
    of an item, or all words of a shorter item. Returns ``columns`` of each document, with ``n_words``,
    ``hit_words`` (positions of words inside of passages, in order) and ``hit_items`` (their items' ids as sorted strings). Null and
    empty texts have no words; repeated rows are rows of their own; items without words or id match nothing.
    """
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), hashed(_words("text")).alias("hashes")
    ).withColumn("length", F.least(F.size("hashes"), F.lit(PASSAGE))).where("length > 0")
    items = materialize(items, "benchmark_items")
    lengths = [r[0] for r in items.select("length").distinct().orderBy("length").collect()]  # 13 at most
    if not lengths:
        return documents.select(
            *columns, F.size(_words("text")).alias("n_words"),
            F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("hit_items"),
        )
    texts = documents.select(text_key(F.col("text")).alias("key"), hashed(_words("text")).alias("hashes"))

    def fingerprints(table: DataFrame, *kept: str) -> DataFrame:
        found = let(F.col("hashes"), lambda h: F.concat(*(_fingerprints(h, n) for n in lengths)))
        return table.select(*kept, F.explode(found).alias("print"))

    known = materialize(fingerprints(items).distinct(), "benchmark_prints")
    shared = fingerprints(texts, "key").join(small(known), "print").groupBy("key").agg(F.collect_set("print").alias("prints"))
    shared = materialize(shared, "shared_prints")

    # The passages around each hit: (first word, length, hash), only for documents that have hits.
    def around(hashes: Column, length: int) -> Column:
        run = min(RUN, length)
        anchors = F.filter(
            F.transform(grams(hashes, run), lambda g, i: F.when(F.array_contains("prints", g), i)), lambda i: i.isNotNull()
        )
        starts = F.array_distinct(F.flatten(F.transform(anchors, lambda i: F.sequence(i - (length - run), i))))
        inside = F.filter(starts, lambda i: (i >= 0) & (i + length <= F.size(hashes)))
        return F.transform(inside, lambda i: F.struct(
            i.cast("int").alias("first"), F.lit(length).alias("length"),
            F.xxhash64(*(F.get(hashes, i + n) for n in range(length))).alias("passage"),
        ))

    wanted = list(dict.fromkeys(columns))
    row, place = "_passage_row", "_passages"
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in wanted)).alias("row"), F.col("text").alias("text")).select(
        "row", "text", text_key(F.col("text")).alias("key")
    ).join(small(shared), "key", "left").select(
        "row", F.size(split_words(F.col("text"), ANY_CASE)).alias("n_words"), F.monotonically_increasing_id().alias(row),
        F.when(F.col("prints").isNotNull(), let(hashed(_words("text")), lambda h: F.concat(*(around(h, n) for n in lengths)))).alias(place),
    )
    rows = materialize(rows, "document_passages")
    passages = items.select("item", "length", F.explode(F.concat(*(
        F.when(F.col("length") == n, grams(F.col("hashes"), n)).otherwise(F.array().cast("array<bigint>")) for n in lengths
    ))).alias("passage")).distinct()
    passages = materialize(passages.groupBy("length", "passage").agg(F.collect_set("item").alias("items")), "item_passages")
    hits = rows.where(F.size(place) > 0).select(row, F.inline(place)).join(small(passages), ["length", "passage"]).groupBy(row).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", F.col("first") + F.col("length") - 1))))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"),
    )
    return rows.drop(place).join(hits, row, "left").select(
        "row.*", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"),
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth of a document's words or more lies inside of benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
