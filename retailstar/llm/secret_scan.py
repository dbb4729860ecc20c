"""Find credentials in texts by their form and by how badly a tokenizer compresses them.

Patterns find assignments, access keys and long hexadecimal strings. Other random strings show in their
token efficiency: ordinary words need few tokens for many characters, random characters need many.
Digests of known lengths and identifiers are not reported by that test. Paths and strings with a time in them
are tested part by part. The time of a scan grows with the length of the text, however many findings it has.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import Column

from retailstar.llm.batches import text_function

#: Kinds of finding in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings tested for token efficiency, and the fewest characters a token of ordinary text has. Of random letters
#: with digits, 1 % at most reach it; long ordinary words have more than 2.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
CHARACTERS_PER_TOKEN = 1.9
#: Digests (MD5, SHA-1, SHA-2), numbers and UUIDs are identifiers, not secrets.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9_=+/-]+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})"
)
#: A path: names of lower-case letters and digits, perhaps with a capital first, between slashes.
PATH = re.compile(r"[A-Z]?[a-z0-9_=+-]*(?:/[A-Z]?[a-z0-9_=+-]*)+")
#: A point in time as file names write it.
TIME = re.compile(r"[12][0-9]{3}-?[01][0-9]-?[0-3][0-9]T[0-2][0-9]-?[0-5][0-9](?:-?[0-5][0-9])?Z?")
TIME_OR_SLASH = re.compile(f"{TIME.pattern}|/")
#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOUND = {"spans": "array<struct<kind:string,start:int,end:int>>"}


def default_ranks() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class SecretScanner:
    """The scan of one process, with the vocabulary in the rank file ``ranks``."""

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as file:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encode = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=known, special_tokens={}).encode_ordinary

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end (exclusive, in code points) of each finding, by start and then kind."""
        if not text:
            return []
        spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        covered = sorted((a, b) for _, a, b in spans)
        reached = at = 0
        for start, end in self._random_strings(text):
            while at < len(covered) and covered[at][0] < end:
                reached = max(reached, covered[at][1])
                at += 1
            if reached <= start:
                spans.append(("random", start, end))
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))

    def _random_strings(self, text: str) -> Iterator[tuple[int, int]]:
        for m in CANDIDATE.finditer(text):
            for start, end in _parts(m[0]):
                part = m[0][start:end]
                if CANDIDATE.fullmatch(part) and not KNOWN.fullmatch(part) and len(part) < CHARACTERS_PER_TOKEN * len(self._encode(part)):
                    yield m.start() + start, m.start() + end


def _parts(string: str) -> Iterator[tuple[int, int]]:
    """Start and end of what stands between times, and in a path between slashes."""
    at = 0
    for separator in (TIME_OR_SLASH if PATH.fullmatch(string) else TIME).finditer(string):
        yield at, separator.start()
        at = separator.end()
    yield at, len(string)


def find_secrets(text: Column, ranks: str) -> Column:
    """Array of (kind, start, end) with the findings in each text; null and empty texts have none.

    ``ranks`` is a path that every executor can open.
    """

    def prepare():
        scan = SecretScanner(ranks).scan
        return lambda value: ([{"kind": k, "start": a, "end": b} for k, a, b in scan(value)],)

    return text_function(text, FOUND, prepare)["spans"]
