"""Vectorised word and shingle hashes over Arrow string columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of those are single UTF-8
bytes, so words are found on the column's byte buffer without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is hashed alone.
SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the ``len + 1`` offsets of its values; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of ``texts`` of at most ``limit`` bytes, or one value each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at = string_buffers(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, at: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last, within texts bounded by ``at``.

    ``cuts`` marks bytes that begin a new word wherever they stand.
    """
    space = _SPACE[data]
    bounds = np.zeros(len(data) + 1, bool)
    if cuts is not None:
        bounds[:-1] = cuts
    bounds[at] = True
    inside = ~space
    starts = np.flatnonzero(inside & (np.r_[True, space[:-1]] | bounds[:-1]))
    ends = np.flatnonzero(inside & (np.r_[space[1:], True] | bounds[1:])) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and ``len + 1`` offsets of each text's words.

    With ``fold_case`` the letters A-Z count as a-z.
    """
    data, at = string_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if fold_case:
        data = _LOWER[data]
    starts, ends = word_spans(data, at)
    return span_hashes(data, starts, ends), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's offsets.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.  Repeated shingles are kept.
    """
    counts = np.diff(at)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(at), np.int64)
    np.cumsum(n, out=out[1:])
    first = np.repeat(at[:-1] - out[:-1], n) + np.arange(out[-1])
    short = np.repeat(counts < size, n)
    last = np.repeat(at[1:], n)
    h = np.zeros(out[-1], np.uint64)
    for k in range(size):
        where = first + k
        if short.any():
            word = np.where(where < last, words[np.minimum(where, len(words) - 1)], np.uint64(0))
        else:
            word = words[where]
        h = h * np.uint64(0xBF58476D1CE4E5B9) + word
    return mix(h), out


def distinct_hashes(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their offsets."""
    h = hashes.copy()
    for start, stop in zip(at[:-1].tolist(), at[1:].tolist()):
        h[start:stop].sort()
    fresh = np.ones(len(h), bool)
    fresh[1:] = h[1:] != h[:-1]
    fresh[at[:-1][at[:-1] < len(h)]] = True
    seen = np.zeros(len(h) + 1, np.int64)
    np.cumsum(fresh, out=seen[1:])
    return h[fresh], seen[at]
