"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The file has the common JSON layout of word-level BPE tokenizers: a vocabulary, ranked merges, a suffix
that marks word ends, and special tokens. Each word is encoded by a priority queue of merge ranks over a
doubly linked list of symbols. Words repeat, so a task keeps the encodings of the words it met last.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import cache

import regex
from pyspark.sql import Column

from retailstar.llm.batches import text_function

#: Words kept with their encoding in one task.
CACHED_WORDS = 300_000
#: Words as the tokenizer splits them: contractions, letters, single digits, other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
ENCODED = {"token_ids": "binary", "decoded": "string"}


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncodings(dict):
    """Packed token ids of words, encoded when first asked for."""

    def __init__(self, bpe: "BytePairs") -> None:
        super().__init__()
        self._bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        packed = self[word] = b"".join(i.to_bytes(4, "little") for i in self._bpe.encode_word(word))
        return packed


class BytePairs:
    """The encoder and decoder of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        vocabulary, self._suffix = layout["model"]["vocab"], layout["model"]["end_of_word_suffix"] or ""
        self._ids = vocabulary
        self._merges = {}
        for rank, pair in enumerate(layout["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self._special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self._strings = {i: s for s, i in {**vocabulary, **self._special}.items()}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._words = WordEncodings(self)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self._split is None or not self._split.search(text):
            return self._encode_plain(text)
        return b"".join(
            self._special[part].to_bytes(4, "little") if part in self._special else self._encode_plain(part)
            for part in self._split.split(text)
        )

    def decode(self, token_ids: bytes) -> str:
        """Vocabulary strings of the ids, with a space between tokens."""
        return " ".join(map(self._strings.__getitem__, memoryview(token_ids).cast("I")))

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # Letters are lowered one by one, so a sigma keeps its usual form at the end of a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self._words.__getitem__, WORDS.findall(text.lower())))

    def encode_word(self, word: str) -> list[int]:
        """Merge the symbols of a word, the lowest rank first and the leftmost of equal ranks first."""
        letters = [byte_letters()[b] for b in word.encode("utf-8")]
        letters[-1] += self._suffix
        symbols: list[int | None] = [self._ids[c] for c in letters]
        following, previous = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        merges, end, queue = self._merges, len(symbols), []
        for at in range(end - 1):
            if found := merges.get((symbols[at], symbols[at + 1])):
                queue.append((found[0], at, found[1], symbols[at], symbols[at + 1]))
        heapq.heapify(queue)
        while queue:
            _, at, merged, left, right = heapq.heappop(queue)
            after = following[at]
            if symbols[at] != left or after >= end or symbols[after] != right:
                continue  # one of both symbols has been merged since
            symbols[at], symbols[after] = merged, None
            following[at] = beyond = following[after]
            if beyond < end:
                previous[beyond] = at
                if found := merges.get((merged, symbols[beyond])):
                    heapq.heappush(queue, (found[0], at, found[1], merged, symbols[beyond]))
            if (before := previous[at]) >= 0 and (found := merges.get((symbols[before], merged))):
                heapq.heappush(queue, (found[0], before, found[1], symbols[before], merged))
        return [s for s in symbols if s is not None]


@cache
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def byte_pair_encoding(text: Column, tokenizer: str) -> Column:
    """Struct of ``token_ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` text for each text.

    Null and empty texts have no tokens and decode to an empty text. ``tokenizer`` is a path that every
    executor can open.
    """

    def prepare():
        bpe = BytePairs(tokenizer)

        def convert(value: str | None) -> tuple[bytes, str]:
            ids = bpe.encode(value)
            return ids, bpe.decode(ids)

        return convert

    return text_function(text, ENCODED, prepare)
