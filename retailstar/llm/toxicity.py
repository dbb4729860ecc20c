"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on a bounded sample of labelled texts, one on ordinary and one
on toxic text. Every text is cut into short overlapping windows. A window that compresses into fewer
bytes with the toxic dictionary than with the ordinary one speaks for toxicity; how many windows do,
and how much they save, becomes a probability by weights calibrated on the same sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bytes in a compressed window, and bytes that neighbouring windows share.
WINDOW, OVERLAP = 40, 12
#: Most labelled texts of each class that a model is trained on.
SAMPLE_PER_CLASS = 1500
#: Bytes of dictionary content for ordinary text.
DICTIONARY_BYTES = 2048
#: A word is typical of toxic text if this share of toxic texts has it, this many times the ordinary share.
SUPPORT, CONTRAST = 0.03, 5.0
#: Share of the calibration that toxic texts have, however few they are in the sample.
TOXIC_WEIGHT = 0.3

#: Upper-case ASCII letters become lower case and other ASCII characters spaces; other bytes stay.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the calibrated weights of the evidence."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


class Scorer:
    """The compressors of a model in one process."""

    def __init__(self, model: ToxicityModel) -> None:
        self._weights = np.array(model.weights)
        self._ordinary, self._toxic = (
            zstandard.ZstdCompressor(
                level=9, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            ).compress
            for d in (model.ordinary, model.toxic)
        )

    def evidence(self, text: str | None) -> tuple[float, float, float, float]:
        """One, windows with savings (log scale), and the roots of their share and of the bytes saved a window."""
        ordinary, toxic = self._ordinary, self._toxic
        found = saved = n = 0
        for window in windows(plain(text)):
            n += 1
            saving = len(ordinary(window)) - len(toxic(window))
            if saving > 0:
                found += 1
                saved += saving
        return 1.0, float(np.log1p(found)), float(np.sqrt(found / n)), float(np.sqrt(saved / n))

    def score(self, text: str | None) -> float:
        """Probability that the text is labelled toxic; an empty text gets that of a text without savings."""
        return float(1 / (1 + np.exp(-np.clip(self._weights @ np.array(self.evidence(text)), -30, 30))))


def plain(text: str | None) -> bytes:
    """Lower-case words between spaces, as UTF-8."""
    return b" " + (text or "").encode("utf-8", "replace").translate(_PLAIN) + b" "


def windows(data: bytes) -> Iterator[bytes]:
    """Overlapping windows over all bytes."""
    step = WINDOW - OVERLAP
    return (data[at:at + WINDOW] for at in range(0, max(1, len(data) - OVERLAP), step))


def train(rows: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Dictionaries and calibration from labelled texts (text, 0 or 1). Without toxic texts all scores are low."""
    texts = [(text, int(label)) for text, label in rows if text]
    words = [Counter(w for w in plain(text).split() if len(w) > 2) for text, _ in texts]
    ordinary = [w for w, (_, label) in zip(words, texts) if not label]
    toxic = [w for w, (_, label) in zip(words, texts) if label]
    base = _frequent_words(ordinary)
    model = ToxicityModel(base, _typical_words(toxic, ordinary) + base)
    scorer = Scorer(model)
    x = np.array([scorer.evidence(text) for text, _ in texts] or [(1.0, 0.0, 0.0, 0.0)])
    y = np.array([label for _, label in texts] or [0])
    return ToxicityModel(model.ordinary, model.toxic, _logistic(x, y))


def _frequent_words(texts: list[Counter]) -> bytes:
    """The most frequent words of ordinary text, the most frequent last, where matches are cheapest."""
    counts: Counter = Counter()
    for t in texts:
        counts.update(t)
    content, kept = 1, []
    for word, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0])):
        content += len(word) + 1
        if content > DICTIONARY_BYTES:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" " * 8


def _typical_words(toxic: list[Counter], ordinary: list[Counter]) -> bytes:
    """Words and word beginnings that a good share of toxic texts has and ordinary texts hardly have."""
    here, there = Counter(p for t in toxic for p in _beginnings(t)), Counter()
    n, m = max(1, len(toxic)), max(1, len(ordinary))
    here = Counter({p: c for p, c in here.items() if c >= max(2, SUPPORT * n)})
    for t in ordinary:
        there.update(p for p in _beginnings(t) if p in here)
    typical = sorted(
        (there[p] / m - c / n, -len(p), p) for p, c in here.items() if c / n >= CONTRAST * (there[p] + 0.5) / m
    )
    chosen: list[bytes] = []
    for _, _, p in typical:  # the most telling one of those that begin alike
        if not any(p.startswith(q) or q.startswith(p) for q in chosen):
            chosen.append(p)
    return b"".join(reversed(chosen))


def _beginnings(text: Counter) -> set[bytes]:
    """The words of a text between spaces, and their beginnings of 4 to 9 bytes after a space."""
    return {b" " + w[:n] for w in text for n in range(4, min(len(w), 10))} | {b" " + w + b" " for w in text}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; the classes weigh as set, a light penalty keeps weights finite."""
    share = np.where(y == 1, TOXIC_WEIGHT / max(1, y.sum()), (1 - TOXIC_WEIGHT) / max(1, (1 - y).sum())) * len(y)
    w, keep = np.zeros(x.shape[1]), np.diag([0.0] + [1e-4] * (x.shape[1] - 1)) * len(y) + 1e-6 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (share * p * (1 - p))) @ x + keep, x.T @ (share * (y - p)) - keep @ w)
    return tuple(float(v) for v in w)


def training_rows(documents: DataFrame, labels: DataFrame, usable: Column) -> list[tuple[str, int]]:
    """At most ``SAMPLE_PER_CLASS`` labelled texts of each class, by a hash of ``doc_id``.

    ``usable`` is a condition on ``doc_id`` that rows must meet to be learned from.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(usable & F.col("toxic").isin(0, 1))
    sample = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_PER_CLASS).unionAll(
        known.where("toxic = 0").orderBy(*order).limit(SAMPLE_PER_CLASS)
    )
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    return [(r["text"], r["toxic"]) for r in texts.select("text", "toxic", "doc_id").orderBy("doc_id", "text").collect()]


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that each text is toxic. Null and empty texts count as text without savings."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(t) for t in texts], dtype="float64")

    return score(text)
