"""Simple-8b coding of integer sequences, vectorised over blocks.

A 64-bit word holds a 4-bit selector and 60 bits of data: as many of the next
ids as fit at one width.  The last selector is the escape for wide values, one
id of up to 60 bits.  Every sequence is cut into blocks of ``BLOCK`` ids that
begin on a word of their own, and the number of words in each block is kept
beside the words, so all blocks are packed and unpacked at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _block_lengths(lengths: np.ndarray) -> np.ndarray:
    """Ids in each block of sequences of the given lengths."""
    blocks = -(-lengths // BLOCK)
    out = np.full(blocks.sum(), BLOCK)
    some = blocks > 0
    out[np.cumsum(blocks)[some] - 1] = (lengths - (blocks - 1) * BLOCK)[some]
    return out


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) of the sequences that follow each other in ``ids``, and the words in each block (uint8)."""
    sizes = _block_lengths(lengths)
    if not len(sizes):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    stride = BLOCK + COUNTS[0]  # each block's ids are followed by as many zeros as a word can take
    place = np.repeat(np.arange(len(sizes)) * stride - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(ids))
    values = np.zeros(len(sizes) * stride, np.uint64)
    values[place] = ids
    width = np.zeros(len(values), np.uint8)
    # The exponent of the id as a float is its number of bits; that of zero is far below.
    width[place] = np.maximum((ids.astype(np.float64).view(np.int64) >> 52) - 1022, 0)
    if width.max() > 60:
        raise ValueError("an id needs more than 60 bits")
    # Ids that fit a selector also fit every later one, so the first fit is the number of misses.
    selector = np.zeros(len(width), np.uint8)
    widest, span = width.copy(), 1
    for choice in range(len(COUNTS) - 2, -1, -1):
        while span < COUNTS[choice]:
            step = min(span, COUNTS[choice] - span)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            span += step
        selector += widest > WIDTHS[choice]
    row, at, steps = np.arange(len(sizes)), np.arange(len(sizes)) * stride, []
    end = at + sizes
    while len(row):
        chosen = selector[at]
        steps.append((row, at, chosen))
        at = at + COUNTS[chosen]
        more = at < end
        row, at, end = row[more], at[more], end[more]
    row, at, chosen = (np.concatenate(x) for x in zip(*steps))
    used = np.bincount(row, minlength=len(sizes))
    first = np.cumsum(used) - used
    place = first[row] + np.repeat(np.arange(len(steps)), [len(r) for r, _, _ in steps])
    words = np.zeros(len(row), np.uint64)
    for choice in np.unique(chosen):
        mine = chosen == choice
        begin = at[mine]
        word = np.full(len(begin), int(choice) << 60, np.uint64)
        for k in range(COUNTS[choice]):
            word |= values[begin + k] << np.uint64(k * WIDTHS[choice])
        words[place[mine]] = word
    return words, used.astype(np.uint8)


def unpack(words: np.ndarray, used: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids (uint64) that ``pack`` took."""
    sizes = _block_lengths(lengths)
    ids = np.zeros(sizes.sum(), np.uint64)
    if not len(words):
        return ids
    chosen = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[chosen]
    last = np.cumsum(used.astype(np.int64)) - 1
    before = np.cumsum(count) - count
    begin = before[np.r_[0, last[:-1] + 1]]
    count[last] = sizes - (before[last] - begin)
    start = np.cumsum(count) - count
    for choice in np.unique(chosen):
        mine = chosen == choice
        word, at, n = words[mine], start[mine], count[mine]
        mask = np.uint64((1 << int(WIDTHS[choice])) - 1)
        for k in range(COUNTS[choice]):
            have = n > k
            ids[at[have] + k] = (word[have] >> np.uint64(k * WIDTHS[choice])) & mask
    return ids
