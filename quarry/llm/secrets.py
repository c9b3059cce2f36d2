"""Secrets in texts: known formats, and random strings by their token efficiency.

Known formats are assignments of passwords and tokens, access key ids and long
runs of hexadecimal digits.  Other secrets show in a byte-pair vocabulary:
language needs few tokens for its characters, a random string needs many.
Words joined to a random string, as in a path, would hide it, so the pieces
between separators are judged too.
Strings of digests and identifiers, which are random but no secrets, are left
out.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 16
_STRING = re.compile(rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}")
# Pieces of a string; an identifier in the form of a UUID is one.
_PIECE = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")
# A random string mixes at least two of these.
_MIXTURE = (re.compile(r"[0-9]"), re.compile(r"[A-Z]"), re.compile(r"[a-z]"))
# Digests of the usual lengths, UUIDs, and numbers with separators.
_KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_-]+)")
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters a token below which a string counts as random.
CHARACTERS_PER_TOKEN = 1.75


def _is_mixed(text: str) -> bool:
    return sum(bool(kind.search(text)) for kind in _MIXTURE) > 1


class Scanner:
    """Finds secrets in texts; ``ranks`` is the content of a tiktoken rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken
        merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def _is_dense(self, text: str) -> bool:
        return len(text) < CHARACTERS_PER_TOKEN * len(self._encode(text))

    def _random_parts(self, text: str) -> list[tuple[int, int]]:
        """``(start, end)`` of the random strings in ``text``: all of it, or else stretches of its pieces."""
        if not _is_mixed(text) or _KNOWN.fullmatch(text):
            return []
        if self._is_dense(text):
            return [(0, len(text))]
        stretches, going = [], False
        for m in _PIECE.finditer(text):
            dense = not _KNOWN.fullmatch(m[0]) and self._is_dense(m[0])
            if dense and going:  # a random string can hold separators itself
                stretches[-1] = stretches[-1][0], m.end()
            elif dense:
                stretches.append(m.span())
            going = dense
        return [(a, b) for a, b in stretches if b - a >= SHORTEST and _is_mixed(text[a:b])]

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, kind, end)`` of every secret, in order; ``kind`` is a place in ``KINDS``.

        Random strings that touch a secret of a known format are part of it.
        """
        found = []
        low = text.lower()
        if any(word in low for word in _ASSIGN_WORDS):
            found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        known = sorted((a, b) for a, _, b in found)
        k, reach = 0, 0
        for m in _STRING.finditer(text):
            while k < len(known) and known[k][0] < m.end():
                reach = max(reach, known[k][1])
                k += 1
            if reach <= m.start():
                found += [(m.start() + a, 3, m.start() + b) for a, b in self._random_parts(m[0])]
        return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_scanners: dict[str, Scanner] = {}


def _scan(ranks):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(ranks.value).hexdigest()
        if key not in _scanners:
            _scanners[key] = Scanner(ranks.value)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                spans = _scanners[key].find(text or "")
                base = [s for s in spans if s[1] < 3]
                counts = [sum(s[1] == kind for s in spans) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])
    return scan


def find_secrets(docs: DataFrame, ranks: bytes, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and spans of secrets in each row of ``docs``.

    ``spans`` joins ``kind:start:end`` of all secrets by commas, in order of
    their start and then of ``KINDS``; positions count code points and ``end``
    is exclusive.  ``base_sha256`` is the SHA-256 of the same string without
    the random strings.  A null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _scan(sent), f"id {docs.schema[id_column].dataType.simpleString()}, n_assign bigint, n_access bigint, n_hex bigint, "
                     "n_random bigint, base_sha256 string, spans string")
