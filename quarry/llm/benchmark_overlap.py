"""Benchmark items that occur in documents, verbatim or nearly so.

Every item is represented by SimHash fingerprints of windows of its words: one
about as long as the item, and shorter ones at its start, middle and end, which
an edit elsewhere leaves alone.  Documents are fingerprinted at every word
position for the same window lengths.  Each 64-bit fingerprint is cut into four
blocks; fingerprints that differ in at most three bits agree in one block at
least, so looking up blocks finds every pair within that radius.  A hit counts
only if the document's words at that place hold enough of the item's five-word
shingles, weighed by how rare they are among the items.

Edits scattered over a long item can touch all of its windows.  So documents are
also searched for the item's rarest shingles, as many as together weigh more
than a copy may lack: a copy that holds enough of the item holds one of them.

Documents are scanned in place and never shuffled.  Items travel to the tasks
in lots of bounded size, with one scan for each lot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import keep_rows
from quarry.llm.wordhash import shingle_hashes, slices, word_hashes

RADIUS = 3
SHINGLE_WORDS = 5
# Shortest window that stands for a part of an item, and the longest window.
SHORTEST_PART = 8
LONGEST = 128
ITEMS_PER_LOT = 100_000

# The bits of a byte, each in a byte of its own.
_SPREAD = np.array([sum((value >> bit & 1) << 8 * bit for bit in range(8)) for value in range(256)], np.uint64)
_ONES = 0x0101010101010101
_GATHER = np.uint64(0x0102040810204080)


class WindowHashes:
    """SimHash fingerprints of all windows of a sequence of word hashes.

    Eight bit counters share a 64-bit integer.  Differences of running sums
    are exact for windows of up to 255 words, whatever the sums overflow to.
    """

    def __init__(self, words: np.ndarray):
        self._n = len(words)
        self._sums = np.zeros((8, len(words) + 1), np.uint64)
        octets = words.astype("<u8").view(np.uint8).reshape(-1, 8)
        for k in range(8):
            np.cumsum(_SPREAD[octets[:, k]], out=self._sums[k, 1:])

    def of_length(self, length: int) -> np.ndarray:
        """Fingerprint of the window at each position that has ``length`` words."""
        out = np.zeros((max(self._n - length + 1, 0), 8), np.uint8)
        lift = np.uint64((127 - length // 2) * _ONES)
        for k, sums in enumerate(self._sums):
            if len(out):
                most = (sums[length:] - sums[:-length] + lift) >> np.uint64(7) & np.uint64(_ONES)
                out[:, k] = most * _GATHER >> np.uint64(56)
        return out.view("<u8").ravel()


def item_windows(words: int) -> list[tuple[int, int]]:
    """``(offset, length)`` of the windows that stand for an item of so many words."""
    whole = min(1 << (words.bit_length() - 1), LONGEST)
    found = {((words - whole) // 2, whole)}
    part = whole // 2
    if part >= SHORTEST_PART:
        found |= {(0, part), ((words - part) // 2, part), (words - part, part)}
    return sorted(found)


class ItemIndex:
    """Fingerprints of items by window length and block, their weighted shingles, and the rarest of these.

    Copies with at least the share ``least`` of an item's shingles can be found.
    """

    def __init__(self, texts: pa.Array, least: float):
        words, at = word_hashes(texts, fold_case=True)
        shingles, cuts = shingle_hashes(words, at, SHINGLE_WORDS)
        self.sizes = np.diff(at)
        sets = [np.unique(shingles[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        values, df = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        weight = np.log(1 + len(texts) / df)
        self.shingles = [(s, weight[np.searchsorted(values, s)]) for s in sets]
        seeds = [np.zeros((3, 0), np.uint64)]
        for item, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            offset = np.flatnonzero(np.isin(shingles[a:b], self._rarest(item, least)))
            seeds.append(np.stack([shingles[a:b][offset], np.full(len(offset), item, np.uint64), offset.astype(np.uint64)]))
        seeds = np.concatenate(seeds, axis=1)
        seeds = seeds[:, np.argsort(seeds[0], kind="stable")]
        self.seeds = seeds[0], seeds[1].astype(np.int64), seeds[2].astype(np.int64)
        rows: dict[int, list[tuple[int, int, int]]] = {}
        for item, (a, b) in enumerate(zip(at[:-1], at[1:])):
            if a < b:
                hashes = WindowHashes(words[a:b])
                for offset, length in item_windows(int(b - a)):
                    rows.setdefault(length, []).append((item, offset, hashes.of_length(length)[offset]))
        self.lengths = {}
        for length, found in rows.items():
            item, offset, prints = (np.array(c, t) for c, t in zip(zip(*found), (np.int64, np.int64, np.uint64)))
            blocks = []
            for k in range(4):
                block = (prints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                blocks.append((order, np.searchsorted(block[order], np.arange(65537))))
            self.lengths[length] = item, offset, prints, blocks

    def _rarest(self, item: int, least: float) -> np.ndarray:
        """The item's rarest shingles, of which every text with the share ``least`` holds one."""
        shingles, weight = self.shingles[item]
        order = np.argsort(-weight, kind="stable")
        # Rounding must not end the list too early.
        enough = np.cumsum(weight[order]) > (1 - least + 1e-9) * weight.sum()
        return shingles[order[:int(np.argmax(enough)) + 1 if enough.any() else len(order)]]

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``(item, first word)`` of every place with one of an item's rarest shingles or a window like its own.

        Windows are alike within ``RADIUS`` bits.
        """
        shingles, _ = shingle_hashes(words, np.array([0, len(words)]), SHINGLE_WORDS)
        known, item, offset = self.seeds
        first = np.searchsorted(known, shingles)
        position = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == shingles) if len(known) else np.zeros(0, np.int64)
        first, n = first[position], np.searchsorted(known, shingles[position], "right") - first[position]
        row = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        hashes, found = WindowHashes(words), [np.stack([item[row], np.repeat(position, n) - offset[row]], axis=1)]
        for length, (item, offset, prints, blocks) in self.lengths.items():
            here = hashes.of_length(length)
            for k, (order, first) in enumerate(blocks):
                block = here.view("<u2")[k::4]
                position = np.flatnonzero((np.diff(first) > 0)[block])
                n = first[block[position] + 1] - first[block[position]]
                row = order[np.repeat(first[block[position]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                position = np.repeat(position, n)
                near = np.bitwise_count(here[position] ^ prints[row]) <= RADIUS
                found.append(np.stack([item[row[near]], position[near] - offset[row[near]]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def share(self, item: int, words: np.ndarray) -> float:
        """Weight of the item's shingles that ``words`` hold, relative to all of the item's."""
        held, _ = shingle_hashes(words, np.array([0, len(words)]), SHINGLE_WORDS)
        shingles, weight = self.shingles[item]
        return float(weight[np.isin(shingles, held)].sum() / weight.sum())


def best_places(index: ItemIndex, texts: pa.Array, least: float) -> dict[tuple[int, int], tuple[float, int]]:
    """``(share, first word)`` of the best place of each ``(text, item)`` with at least the share ``least``."""
    words, at = word_hashes(texts, fold_case=True)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for item, first in index.candidates(words).tolist():
        # The window can begin before the text if the item's first words are missing.
        size = int(index.sizes[item])
        row = int(np.searchsorted(at, min(first + size // 2, len(words) - 1), "right")) - 1
        a, b = max(first, int(at[row])), min(first + size, int(at[row + 1]))
        if best.get((row, item), (0.0, 0))[0] < 1 and b > a:
            share = index.share(item, words[a:b])
            if share >= least and share > best.get((row, item), (0.0, 0))[0]:
                best[row, item] = share, a - int(at[row])
    return best


def _lots(benchmark: DataFrame, item_column: str, least: float) -> Iterator[tuple[list, object]]:
    """Item numbers and the broadcast index of each lot of items."""
    items = benchmark.select(F.col(item_column).cast("bigint").alias("item"), F.col("text")).where(
        F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).distinct()
    lots = max(1, -(-items.count() // ITEMS_PER_LOT))
    for lot in range(lots):
        held = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(lots)) == lot).orderBy("item", "text").toArrow()
        yield held["item"].to_pylist(), benchmark.sparkSession.sparkContext.broadcast(
            ItemIndex(held["text"].combine_chunks(), least))


def _search(index, items: list, least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"]):
                best = best_places(index.value, texts, least)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(start, len(texts)).take(pa.array([r for r, _ in best], pa.int64())),
                    pa.array([items[i] for _, i in best], pa.int64()), pa.array([s for s, _ in best.values()], pa.float64()),
                    pa.array([a for _, a in best.values()], pa.int64())], ["id", "item_id", "share", "first_word"])
                start += len(texts)
    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """``id, item_id, share, first_word`` for each item of ``benchmark`` that a row of ``docs`` holds.

    ``share`` is the weight of the item's shingles found at its best place, and
    ``first_word`` the earliest such place.  Letters A-Z count as a-z.  Null, empty and
    blank texts hold nothing, and such items are held by none.  An item of fewer than
    ``SHINGLE_WORDS`` words is held by every text that has just these words in a row.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, item_id bigint, share double, first_word bigint"
    found = [texts.mapInArrow(_search(index, items, least), schema) for items, index in _lots(benchmark, item_column, least)]
    return reduce(DataFrame.unionAll, found)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8, text_column: str = "text",
                            item_column: str = "item_id") -> DataFrame:
    """Rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    def clean(index):
        def free(texts: pa.Array) -> np.ndarray:
            mask = np.ones(len(texts), bool)
            mask[[row for row, _ in best_places(index.value, texts, least)]] = False
            return mask
        return free

    for _, index in _lots(benchmark, item_column, least):
        docs = keep_rows(docs, text_column, clean(index))
    return docs
