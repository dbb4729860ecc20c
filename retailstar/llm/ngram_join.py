"""Groups of near-equal documents by an exact join on the Jaccard similarity of their word shingles.

Two sets that are similar enough share at least as many tokens in their prefixes, under any order of all
tokens, as the prefixes are longer than the smallest that must meet. The join uses that twice. A first prefix,
by token hash, is counted over the corpus: a document whose prefix nobody shares drops out. The rest order
their prefix by token frequency, rarest first, and lengthen it by the cost that its tokens promise: where they
lead to many candidates, more shared tokens are asked for before two documents are compared.

The documents that are left do the same once more with all their tokens, which tells those that only quote a
common passage from those that are alike. What still leads to one another forms a family, whose members are compared
in blocks. Tokens that very many documents share make no pairs; they only put their documents in one family. Equal
sets are represented by one document throughout.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.links import linked_groups
from retailstar.llm.shingles import grams, hashed, let, lowered, small, split_words
from retailstar.sources.tables import materialize

SEPARATOR = r"[\x20\x09-\x0D]+"
#: Usual words in a shingle, and the usual similarity in per cent from which documents are linked.
WORDS, PERCENT = 4, 85
#: One shared token is asked for in the first prefix for every so many shingles.
SPARE = 20
#: Documents that share a token in pairs; of more, the token makes a family. Documents in a block of a family.
PAIRED, BLOCK = 24, 256


def shingle_set(text: Column, length: int = WORDS) -> Column:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    return let(hashed(split_words(lowered(text), SEPARATOR)), lambda words: F.when(
        F.size(words).between(1, length - 1), F.array(F.xxhash64(F.lit(0), words))
    ).otherwise(F.sort_array(F.array_distinct(grams(words, length)))))


def _needed(size: Column, percent: int) -> Column:
    """Fewest shingles that a partner of a set of this size shares with it."""
    return F.ceil(size * percent / 100).cast("int")


def _asked(size: Column) -> Column:
    """Tokens that partners share in their first prefixes; grows with the size."""
    return F.floor(size / SPARE).cast("int") + 1


def shingle_groups(documents: DataFrame, length: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document with ``doc_id`` and ``text``.

    Documents are linked if their shingles of ``length`` words have a Jaccard similarity of ``percent`` or more.
    ``component_id`` is the least ``doc_id`` that links lead to, the document's own included. Null texts and texts
    without words have no shingles and no links. Repeated rows are rows of their own; a null ``doc_id`` counts as
    greater than any other.
    """
    sets = documents.select("doc_id", shingle_set(F.col("text"), length).alias("tokens"))
    prefix = F.slice("tokens", F.lit(1), F.least(F.size("tokens"), F.size("tokens") - _needed(F.size("tokens"), percent) + _asked(F.size("tokens"))))
    described = materialize(sets.select(
        "doc_id", F.size("tokens").alias("n"), F.xxhash64("tokens").alias("same"), prefix.alias("prefix"),
    ), "shingle_prefixes")
    grouped = described.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("least"))
    distinct = described.where("n > 0").select("same", "n", "prefix").dropDuplicates(["same"])
    links = _links(distinct, sets, percent)
    roots = linked_groups(links).withColumnRenamed("node", "same")
    classes = grouped.join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    classes = materialize(classes, "shingle_classes")
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "root").select("same", "component_id")
    linked = described.where("n > 0").select("doc_id", "n", "same").join(named, "same").select("doc_id", "n", "component_id")
    return linked.unionAll(described.where("n = 0").select("doc_id", "n", "doc_id")).select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id"
    )


def _links(distinct: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold together all distinct sets which a chain of similar sets connects."""
    # Sets down to the needed size can be partners, so this many shared tokens of the prefix are certain.
    certain = F.least(_asked(_needed(F.col("n"), percent)), F.size("prefix"))
    near = materialize(_candidates(distinct, certain, percent).where("a <> b"), "near_sets")
    partnered = materialize(near.select(F.col("a").alias("node")).unionAll(near.select("b")).distinct(), "partnered_sets")
    members = sets.select(F.xxhash64("tokens").alias("node"), "tokens").join(small(partnered), "node").dropDuplicates(["node"])
    members = materialize(members.select("node", "tokens", F.size("tokens").alias("n")), "partnered_members")
    whole = members.select(F.col("node").alias("same"), "n", F.col("tokens").alias("prefix"))
    families = materialize(linked_groups(_candidates(whole, _needed(F.col("n"), percent), percent)), "shingle_families")
    return _compare(members.join(small(families), "node").select("node", "root", "tokens", "n"), percent)


def _candidates(sets: DataFrame, certain: Column, percent: int) -> DataFrame:
    """Links (a, b) between those of the sets (same, n, prefix) that may be similar: a chain of links connects similar sets.

    Partners share at least ``certain`` tokens of their prefixes.
    """
    tokens = sets.select("same", "n", certain.alias("certain"), F.explode("prefix").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    shared = tokens.join(counts, "token").groupBy("same", "n", "certain").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared")
    )
    # Tokens of one set alone come first in the order, so the shortest prefix holds this many shared ones.
    first = F.size("shared") - F.col("certain") + 1
    # Mean candidates of a token in the shortest prefix; each doubling asks for one more shared token.
    cost = F.aggregate(F.slice("shared", F.lit(1), F.greatest(first, F.lit(1))), F.lit(0).cast("long"), lambda s, x: s + x["df"]) / F.greatest(first, F.lit(1))
    matches = F.least("certain", F.floor(F.log2(cost)).cast("int"))
    index = shared.where(first > 0).select(
        "same", "n", F.greatest(matches, F.lit(1)).alias("matches"), F.col("shared").alias("all"), first.alias("first")
    ).select("same", "n", "matches", F.explode(F.slice("all", F.lit(1), F.col("first") + F.col("matches") - 1)).alias("entry"))
    index = materialize(index.select("same", "n", "matches", F.col("entry.df").alias("df"), F.col("entry.token").alias("token")), "prefix_index")

    few = index.where(F.col("df") <= PAIRED)
    other = few.select("token", F.col("same").alias("b"), F.col("n").alias("m"), F.col("matches").alias("also"))
    pairs = few.withColumnRenamed("same", "a").join(other, "token").where(
        (F.col("a") < F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    ).groupBy("a", "b").agg(F.count("*").alias("found"), F.min(F.least("matches", "also")).alias("asked")).where("found >= asked").select("a", "b")
    many = index.where(F.col("df") > PAIRED)
    heads = many.groupBy("token").agg(F.min("same").alias("b"))
    return pairs.unionAll(many.join(heads, "token").select(F.col("same").alias("a"), "b"))


def _compare(members: DataFrame, percent: int) -> DataFrame:
    return similar_sets(members, percent, BLOCK)


def similar_sets(members: DataFrame, percent: int, block: int, prepare: Callable[[pa.Table], pa.Table] = lambda table: table) -> DataFrame:
    """Links between the similar sets of each family (node, root, tokens, n), compared in blocks of ``block`` sets.

    ``n`` is the size of a set, or 1 for all if it is not known. ``prepare`` makes the tokens where ``tokens`` holds something else.
    """
    # Blocks by size: only those whose sizes allow for similar sets meet.
    sizes = members.groupBy("root", "n").count()
    sized = sizes.select("root", "n", (F.sum("count").over(Window.partitionBy("root").orderBy("n")) - F.col("count")).alias("before"), "count")
    placed = members.join(sized, ["root", "n"]).select(
        "node", "root", "tokens", "n",
        F.floor((F.col("before") + F.pmod("node", F.col("count"))) / block).cast("int").alias("block"),
    )
    blocks = placed.groupBy("root", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    later = blocks.select("root", F.col("block").alias("second"), F.col("low").alias("next_low"), F.col("high").alias("next_high"))
    meetings = blocks.withColumnRenamed("block", "first").join(later, "root").where(
        (F.col("first") <= F.col("second")) & (100 * F.col("high") >= percent * F.col("next_low"))
    ).select("root", "first", "second")
    either = meetings.select("root", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    return placed.join(either, ["root", "block"]).select("root", "first", "second", "block", "node", "tokens").groupBy(
        "root", "first", "second"
    ).applyInArrow(lambda table: _similar(prepare(table), percent), "a bigint, b bigint")


def _similar(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar sets among those of one or two blocks: no more links than sets."""
    nodes = table["node"].to_numpy()
    column = table["tokens"].combine_chunks()
    tokens, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    shared = _intersections(tokens, np.repeat(np.arange(len(nodes)), sizes), len(nodes))
    similar = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    found, reached = [], np.zeros(len(nodes), bool)
    for start in range(len(nodes)):
        if reached[start]:
            continue
        reached[start], waiting = True, [start]
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(similar[at] & ~reached)
            reached[new] = True
            waiting.extend(new)
            found.extend((nodes[at], nodes[i]) for i in new)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _intersections(tokens: np.ndarray, owners: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """Number of tokens that each two of ``n`` sets share, a range of tokens at a time."""
    _, index, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    kept = counts[index] > 1
    _, index = np.unique(index[kept], return_inverse=True)
    owners, shared = owners[kept], np.zeros((n, n), np.float32)
    order = np.argsort(index, kind="stable")
    index, owners = index[order], owners[order]
    for start in range(0, int(index[-1]) + 1 if len(index) else 0, width):
        low, high = np.searchsorted(index, (start, start + width))
        present = np.zeros((n, width), np.float32)
        present[owners[low:high], index[low:high] - start] = 1
        shared += present @ present.T
    return np.rint(shared).astype(np.int64)
