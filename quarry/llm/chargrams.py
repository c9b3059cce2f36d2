"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters hashed at once; a longer text is hashed alone.
SLICE_CHARACTERS = 1_000_000

_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def text_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive pieces of ``texts``, in lower case and with null as empty, of a bounded number of characters."""
    part, size = [], 0
    for text in texts:
        text = (text or "").lower()
        if part and size + len(text) > SLICE_CHARACTERS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each text after one line feed, and where each text's line feed stands.

    White space counts as a blank, so an n-gram can tell the edge of a word.
    """
    joined = "\n" + "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[(points <= 13) & (points >= 9)] = 32
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return points, np.r_[0, np.cumsum(sizes)]


def gram_buckets(points: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram of ``order`` characters that begins at each character (the last ones are cut short)."""
    h = np.full(len(points), order, np.uint32)
    for k in range(order):
        h[:len(points) - k] += points[k:] * _STEPS[k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
    return h >> np.uint32(32 - bits)
