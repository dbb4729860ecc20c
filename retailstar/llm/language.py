"""Language identification of words and documents by a linear-chain conditional random field.

Each word has affix, character n-gram and lexicon features; learned transitions tie neighbouring words
together, so that words in code-switched text are labelled in context. Forward-backward gives every
word's probabilities; a document takes the language with the largest mean probability over its words.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words; longer runs of letters, as in scripts without spaces, are cut into several.
WORDS = regex.compile(r"\p{L}{1,32}")
#: Hashed feature space; words of a chain; documents and words that a model learns from at most.
FEATURES, CHAIN = 1 << 15, 96
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 2000, 120_000
#: Words whose evidence one task keeps.
CACHED_WORDS = 200_000
UNDETERMINED = "und"
LANGUAGE = "struct<language:string,score:double,runs:array<struct<language:string,words:int>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, feature weights (features x languages) and transition scores."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(word: str) -> list[int]:
    """Hashed features of the UTF-8 form: the whole word, beginnings, endings and runs of three bytes."""
    marked, code = b"^" + word.encode("utf-8", "replace") + b"$", zlib.crc32
    found = [code(marked, 1), code(marked[:3], 2), code(marked[:5], 2), code(marked[-3:], 3), code(marked[-5:], 3)]
    found += [code(marked[i:i + 3]) for i in range(len(marked) - 2)]
    return [f % FEATURES for f in found]


def posteriors(evidence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.

    ``evidence`` holds scores (chains x words x languages). Returns every word's probabilities and the
    expected number of each transition over all chains.
    """
    scores = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    forward[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
    length = scores.shape[1]
    for t in range(1, length):
        step = (forward[:, t - 1] @ move) * scores[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    backward[:, -1] = 1.0
    moves = np.zeros_like(move)
    for t in range(length - 2, -1, -1):
        ahead = scores[:, t + 1] * backward[:, t + 1]
        step = ahead @ move.T
        total = (forward[:, t] * step).sum(axis=1, keepdims=True)
        moves += move * ((forward[:, t] / total).T @ ahead)
        backward[:, t] = step / step.sum(axis=1, keepdims=True)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), moves


def train(rows: Iterable[tuple[str, str]], steps: int = 60) -> LanguageModel:
    """Fit a model to (text, language) rows by gradient ascent on the likelihood of labelled chains.

    Chains join stretches of lines in different languages, so that transitions are learned too.
    """
    stretches = [
        (words[i:i + 24], language)
        for text, language in rows if text and language
        for words in [WORDS.findall(text.lower())]
        for i in range(0, len(words), 24)
    ]
    languages = tuple(sorted({language for _, language in stretches}))
    if not languages:
        return LanguageModel((), np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    random.Random(7).shuffle(stretches)
    labelled = [(w, languages.index(language)) for words, language in stretches for w in words][:SAMPLE_WORDS]
    labelled += labelled[:-len(labelled) % CHAIN] if len(labelled) >= CHAIN else labelled * (CHAIN // len(labelled) + 1)
    labelled = labelled[:len(labelled) // CHAIN * CHAIN]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in labelled))}
    features = [word_features(w) for w in vocabulary]
    flat, starts = np.concatenate(features), np.cumsum([0] + [len(f) for f in features[:-1]])
    sizes = np.array([len(f) for f in features])
    index = np.array([vocabulary[w] for w, _ in labelled])
    truth = np.eye(len(languages))[[y for _, y in labelled]]
    chains = truth.reshape(-1, CHAIN, len(languages))
    seen_moves = np.einsum("bti,btj->ij", chains[:, :-1], chains[:, 1:])
    weights, moves = np.zeros((FEATURES, len(languages))), np.zeros((len(languages),) * 2)
    speed_w, speed_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        evidence = np.add.reduceat(weights[flat], starts)[index].reshape(chains.shape)
        found, expected = posteriors(evidence, moves)
        error = truth - found.reshape(truth.shape)
        by_word = np.stack([np.bincount(index, e, len(vocabulary)) for e in error.T], axis=1)
        spread = np.repeat(by_word, sizes, axis=0)
        slope = np.stack([np.bincount(flat, s, FEATURES) for s in spread.T], axis=1) - 0.1 * weights
        slope_m = seen_moves - expected - 0.1 * moves
        speed_w += slope ** 2
        speed_m += slope_m ** 2
        weights += 0.2 * slope / np.sqrt(speed_w)
        moves += 0.2 * slope_m / np.sqrt(speed_m)
    return LanguageModel(languages, weights, moves)


class Labeller:
    """A model in one process, with the evidence of the words it met last."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._rows: dict[str, int] = {}
        self._evidence = np.zeros((1024, len(model.languages)))

    def _lookup(self, words: list[str]) -> np.ndarray:
        rows = self._rows
        if new := {w for w in words if w not in rows}:
            if len(rows) + len(new) > CACHED_WORDS:
                rows.clear()
                new = set(words)
            if (needed := len(rows) + len(new)) > len(self._evidence):
                grown = np.zeros((2 * needed, self._evidence.shape[1]))
                grown[:len(self._evidence)] = self._evidence
                self._evidence = grown
            features = [word_features(w) for w in new]
            starts = np.cumsum([0] + [len(f) for f in features[:-1]])
            at = len(rows)
            self._evidence[at:at + len(new)] = np.add.reduceat(self.model.weights[np.concatenate(features)], starts)
            rows.update(zip(new, range(at, at + len(new))))
        return self._evidence[[rows[w] for w in words]]

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[str, int]]]]:
        """Language, mean probability and runs of equally labelled words for each text."""
        words = [WORDS.findall(t.lower()) if t else [] for t in texts]
        counts = np.array([len(w) for w in words])
        languages = self.model.languages
        if not counts.sum() or not languages:
            return [(UNDETERMINED, 0.0, []) for _ in texts]
        # Each text starts a chain of its own and is continued in further ones; padding has no evidence.
        chains = -(-counts // CHAIN)
        place = np.arange(counts.sum()) + np.repeat(np.cumsum(chains) * CHAIN - chains * CHAIN - np.cumsum(counts) + counts, counts)
        evidence = np.zeros((chains.sum() * CHAIN, len(languages)))
        evidence[place] = self._lookup([w for ws in words for w in ws])
        found = posteriors(evidence.reshape(-1, CHAIN, len(languages)), self.model.transitions)[0]
        found = found.reshape(-1, len(languages))[place]
        best, result, at = found.argmax(axis=1), [], 0
        for n in counts:
            if not n:
                result.append((UNDETERMINED, 0.0, []))
                continue
            mean, labels = found[at:at + n].mean(axis=0), best[at:at + n]
            ends = np.append(np.flatnonzero(np.diff(labels)) + 1, n)
            runs = [(languages[labels[e - 1]], int(k)) for e, k in zip(ends, np.diff(ends, prepend=0))]
            result.append((languages[mean.argmax()], float(min(1.0, mean.max())), runs))
            at += n
        return result


def training_rows(documents: DataFrame, usable: Column) -> list[tuple[str, str]]:
    """At most ``SAMPLE_DOCUMENTS`` texts with their language, by a hash of ``doc_id``.

    ``usable`` is a condition that rows must meet to be learned from.
    """
    known = documents.where(usable & F.col("lang").isNotNull()).select("doc_id", "lang")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(SAMPLE_DOCUMENTS).distinct()
    texts = documents.where("text is not null").select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"])
    return [(r["text"], r["lang"]) for r in texts.orderBy("doc_id", "text").collect()]


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``runs`` of equally labelled words for each text.

    A text that is null or has no letter is ``und`` with score 0 and no runs.
    """

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(model)
        for texts in batches:
            for at in range(0, max(1, len(texts)), 200):
                rows = labeller.label(texts.iloc[at:at + 200].tolist())
                yield pd.DataFrame(
                    [(a, b, [{"language": x, "words": n} for x, n in c]) for a, b, c in rows], columns=["language", "score", "runs"]
                )

    # So marked, it runs once per row, also where rows are selected by its result.
    return F.pandas_udf(identify, LANGUAGE).asNondeterministic()(text)
