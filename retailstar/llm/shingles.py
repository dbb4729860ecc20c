"""Expressions over the words of texts that several corpus operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most rows of a table that is sent to every executor; with a larger one, joins shuffle both sides.
BROADCAST_ROWS = 2_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, though ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separator: str) -> Column:
    """What stands between matches of the pattern ``separator``; nothing for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def lowered(text: Column) -> Column:
    """The text with A-Z as a-z and all else as it is."""
    return F.translate(text, UPPER, LOWER)


def hashed(words: Column) -> Column:
    """A 64-bit hash of each element."""
    return F.transform(words, lambda w: F.xxhash64(w))


def grams(hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` neighbouring elements, in order; none if there are fewer."""
    return let(hashes, lambda h: F.when(F.size(h) < length, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - length, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(h, i + n) for n in range(length))),
    )))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text: equal for equal texts."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def small(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if its rows, counted here, stay below the bound."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
