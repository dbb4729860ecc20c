"""Quality scores from hashed word n-grams and logistic regression.

Every word of a text stands for itself and for its shape: case, length, digits and punctuation around it. Runs of
neighbouring words and of neighbouring shapes are hashed into a fixed feature space; a word that repeats the one
before it says so in its run. The model is a sparse weight vector, fitted with follow-the-regularised-leader
updates, which leave rare and useless features at exactly zero. A score is the sparse dot product of both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Hashed features; the last one is the constant.
FEATURES = 1 << 18
#: Most labelled texts of each class that a model learns from.
SAMPLE_PER_CLASS = 3000
#: Passes over the sample; rate and smoothing of the updates; penalties on the size of weights.
PASSES, ALPHA, BETA, L1, L2 = 4, 0.3, 1.0, 0.3, 1.0
#: Weight of all texts with label 0 together, however many there are; those with label 1 have the rest.
LOW_SHARE = 0.2
#: Words whose codes one task keeps, and texts that are scored at once.
CACHED_WORDS, ROWS = 200_000, 200


@dataclass(frozen=True)
class QualityModel:
    """One weight for each hashed feature."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))


def _shape(word: str) -> str:
    """Case, length class, digits and outer punctuation of a word."""
    inner = word.strip(".,;:!?\"'()[]{}<>|*#=-_/\\")
    case = "A" if len(inner) > 1 and inner.isupper() else "a" if inner[:1].islower() else "Aa" if inner[:1].isupper() else "0"
    at = word.find(inner) if inner else 0
    return f"{case}{min(len(inner).bit_length(), 5)}{any(map(str.isdigit, inner))}{word[:at][:3]} {word[at + len(inner):][:3]}"


class Words(dict):
    """Codes of words: the lower-case word in the upper half, its shape in the lower half."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = zlib.crc32(word.lower().encode("utf-8", "replace")) << 32 | zlib.crc32(_shape(word).encode("utf-8", "replace"))
        self[word] = code
        return code


def _run(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Codes of runs of two codes, in order."""
    return first * np.uint64(0x9E3779B97F4A7C15) ^ (np.uint64(1) + second) * np.uint64(0xC2B2AE3D27D4EB4F)


def features(texts: list[str | None], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse vectors of some texts as (text, feature, value); every vector has length one, besides the constant."""
    split = [t.split() if t else [] for t in texts]
    sizes = np.array([len(s) for s in split])
    codes = np.fromiter((words[w] for s in split for w in s), np.uint64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    word, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    owners, runs = [owner, owner], [_run(word, np.zeros_like(word)), _run(shape, np.ones_like(shape))]
    for back in (1, 2):
        inside = owner[back:] == owner[:-back]
        repeated = inside & (word[back:] == word[:-back])
        owners += [owner[back:][inside], owner[back:][inside], owner[back:][repeated]]
        runs += [_run(word[back:], word[:-back])[inside], _run(shape[back:], shape[:-back])[inside], np.full(repeated.sum(), back, np.uint64)]
    hashed = ((np.concatenate(runs) * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(32)) % np.uint64(FEATURES - 1)
    keys, counts = np.unique(np.concatenate(owners) * FEATURES + hashed.astype(np.int64), return_counts=True)
    text, feature = keys // FEATURES, keys % FEATURES
    value = np.sqrt(counts / np.bincount(text, counts, len(texts))[text])
    every = np.arange(len(texts))
    return np.append(text, every), np.append(feature, np.full(len(texts), FEATURES - 1)), np.append(value, np.ones(len(texts)))


def train(rows: Iterable[tuple[str | None, int]]) -> QualityModel:
    """Fit a model to (text, 0 or 1) rows. Without rows every score is one half."""
    rows = list(rows)
    if not rows:
        return QualityModel()
    words, vectors = Words(), []
    for start in range(0, len(rows), ROWS):
        text, feature, value = features([t for t, _ in rows[start:start + ROWS]], words)
        vectors += [(feature[text == n].astype(np.int32), value[text == n].astype(np.float32)) for n in range(text.max() + 1)]
    labels = np.array([label for _, label in rows])
    weight = (np.array([LOW_SHARE, 1 - LOW_SHARE]) * len(rows) / np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    generator = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in generator.permutation(len(rows)):
            f, x = vectors[i]
            w = _weights(z[f], n[f])
            slope = weight[i] * (_probability(w @ x) - labels[i]) * x
            z[f] += slope - (np.sqrt(n[f] + slope ** 2) - np.sqrt(n[f])) / ALPHA * w
            n[f] += slope ** 2
    return QualityModel(_weights(z, n))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from the summed slopes ``z`` and squared slopes ``n``; small sums give zero."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def scores(texts: list[str | None], model: QualityModel, words: Words) -> np.ndarray:
    """Probability of label 1 for each text."""
    text, feature, value = features(texts, words)
    return _probability(np.bincount(text, model.weights[feature] * value, len(texts)))


def training_rows(documents: DataFrame, labels: DataFrame, usable: Column) -> list[tuple[str, int]]:
    """At most ``SAMPLE_PER_CLASS`` labelled texts of each class, by a hash of ``doc_id``.

    ``usable`` is a condition on ``doc_id`` that rows must meet to be learned from.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(usable).distinct()
    sample = known.where("quality = 1").orderBy(*order).limit(SAMPLE_PER_CLASS).unionAll(
        known.where("quality = 0").orderBy(*order).limit(SAMPLE_PER_CLASS)
    )
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    return [(r["text"], r["quality"]) for r in texts.distinct().orderBy("doc_id", "text", "quality").collect()]


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability between 0 and 1 that each text has label 1. Null and empty texts get that of a text without words."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words()
        for texts in batches:
            for at in range(0, max(1, len(texts)), ROWS):
                yield pd.Series(scores(texts.iloc[at:at + ROWS].tolist(), model, words), dtype="float64")

    return score(text)
