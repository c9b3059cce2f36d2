"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; components of linked documents are groups of
near copies.  The work runs in five steps, each linear in the rows it gets:

1. One pass over the texts hashes every shingle set under ``BAND_ROWS`` x
   ``BANDS`` / 2 permutations and keeps both the minimum and the maximum
   under each, so each permutation yields two signature values.  Bands of
   minima and bands of maxima become bucket keys.  At similarity 0.8 a pair
   shares no bucket with a probability of about 6e-7.
2. Documents with equal sets are linked to the smallest id among them, and
   only that one goes on.  Documents that share buckets, directly or through
   others, form a candidate group.
3. Candidate groups are cut into blocks of bounded size, and each block
   compares its full sets exactly.  In groups of several blocks, the first also
   visits all others, which joins nearly everything that belongs together.
4. Texts that share boilerplate can chain up to large candidate groups without
   being similar.  So groups with more than a block of documents still outside
   their largest component are split, and step 3 is repeated: with the shingles
   that are common in the group put last, two linked sets share one of the first
   fifth of either, whatever the order (for a threshold of 80%).  Only
   documents that share such a shingle stay together.
5. Every document still outside its group's largest component visits all
   blocks.  Any two linked documents have then met or are connected.

Nothing is capped, and no step lists all pairs of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordhash import distinct_hashes, mix, shingle_hashes, slices, word_hashes
from quarry.operators.graph import component_labels
from quarry.operators.staging import Stage

BANDS = 36
BAND_ROWS = 5
# Most documents, and about the most shingles, compared in one task at once.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 4_000_000
# Most candidates (of some 50 bytes each) whose groups are sent to the texts; beyond, texts and groups are joined by a shuffle.
BROADCAST_CANDIDATES = 1_000_000
# Share of a group's documents from which a shingle counts as common in it.
COMMON = 0.02

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 2**63, BANDS // 2 * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 2**63, BANDS // 2 * BAND_ROWS, dtype=np.uint64)


def band_keys(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket keys, one row of ``BANDS`` for each (non-empty) set."""
    keys = np.zeros((BANDS, len(at) - 1), np.uint64)
    half = BANDS // 2
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        permuted = sets * factor + shift
        band = k // BAND_ROWS
        keys[band] = mix(keys[band] + np.minimum.reduceat(permuted, at[:-1]))
        keys[half + band] = mix(keys[half + band] + np.maximum.reduceat(permuted, at[:-1]))
    return mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]).T


def _sign(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in slices(batch["text"]):
                words, at = word_hashes(texts, fold_case=True)
                sets, at = distinct_hashes(*shingle_hashes(words, at, shingle_words))
                n = np.diff(at)
                full = n > 0
                keys = np.zeros((len(texts), BANDS), np.uint64)
                prints = np.zeros((len(texts), 2), np.uint64)
                if full.any():
                    bounds = np.r_[at[:-1][full], at[-1]]
                    keys[full] = band_keys(sets, bounds)
                    prints[full, 0] = np.add.reduceat(sets, bounds[:-1])
                    prints[full, 1] = np.add.reduceat(mix(sets + np.uint64(1)), bounds[:-1])
                offsets = np.r_[0, np.cumsum(full * BANDS)].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(start, len(texts)), pa.array(n),
                    pa.array(prints[:, 0].astype(np.int64)),
                    pa.array(prints[:, 1].astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[full].ravel().astype(np.int64))),
                ], ["id", "n_shingles", "set_a", "set_b", "buckets"])
                start += len(texts)
    return sign


def links_within(sets: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """Component number (the smallest row in it) of each set under exact links.

    Overlaps are sums over shingles that at least two sets hold, taken as
    products of 0/1 matrices a bounded number of shingles at a time.
    """
    n, size = len(at) - 1, np.diff(at)
    rows = np.repeat(np.arange(n), size)
    order = np.argsort(sets, kind="stable")
    values, rows = sets[order], rows[order]
    new = np.r_[True, values[1:] != values[:-1]] if len(values) else np.zeros(0, bool)
    shared = ~(new & np.r_[new[1:], True]) if len(values) else new
    rows, column = rows[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((n, n), np.float32)
    width = 8192
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            part = np.zeros((n, column[b - 1] - k * width + 1), np.float32)
            part[rows[a:b], column[a:b] - k * width] = 1
            common += part @ part.T
    union = size[:, None] + size[None, :] - common
    linked = (100 * common.astype(np.float64) >= percent * union) & (common > 0)
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        low = np.where(linked, label, n).min(axis=1)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _link_blocks(shingle_words: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].combine_chunks()
        label = links_within(*_sets(table["text"], shingle_words), percent)
        return pa.table({"src": ids, "dst": ids.take(pa.array(label))})
    return link


def _sets(texts: pa.ChunkedArray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the bounds of each text's."""
    parts = [distinct_hashes(*shingle_hashes(*word_hashes(t, fold_case=True), shingle_words)) for t in slices(texts)]
    return np.concatenate([s for s, _ in parts]), np.r_[0, np.cumsum(np.concatenate([np.diff(at) for _, at in parts]))]


def _common_shingles(shingle_words: int):
    def common(table: pa.Table) -> pa.Table:
        values, held = np.unique(_sets(table["text"], shingle_words)[0], return_counts=True)
        often = values[held > max(1, COMMON * len(table))].astype(np.int64)
        return pa.table({"of_group": table["group"][:1], "common": pa.array([often], pa.list_(pa.int64()))})
    return common


def _rarest_shingles(shingle_words: int, percent: int):
    def rarest(members: pa.Table, common: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({"id": pa.array([], pa.int64()), "shingle": pa.array([], pa.int64())})
        sets, at = _sets(members["text"], shingle_words)
        often = common["common"].combine_chunks().flatten().to_numpy().astype(np.uint64)
        size = np.diff(at)
        row = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((sets, np.isin(sets, often), row))
        needed = size - (percent * size + 99) // 100 + 1
        first = np.arange(len(sets)) - at[row] < needed[row]
        return pa.table({"id": members["id"].combine_chunks().take(pa.array(row[first])),
                         "shingle": sets[order][first].astype(np.int64)})
    return rarest


def _leader_edges(held: DataFrame, key: str) -> DataFrame:
    """Edges ``src, dst`` from each ``id`` to the smallest that shares a value of ``key``."""
    leaders = held.groupBy(key).agg(F.min("id").alias("leader"), F.max("id").alias("_last")).where("leader != _last")
    return held.join(leaders.drop("_last"), key).select(F.col("id").alias("src"), F.col("leader").alias("dst")).distinct()


def _dealt(grouped: DataFrame) -> DataFrame:
    """``id, group, blocks, block`` of candidates ``id, group, n``."""
    blocks = grouped.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return grouped.join(blocks, "group").select(
        "id", "n", "group", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))


def _with_texts(texts: DataFrame, dealt: DataFrame, candidates: int) -> DataFrame:
    return texts.join(F.broadcast(dealt) if candidates <= BROADCAST_CANDIDATES else dealt, "id")


def _split_groups(large: DataFrame, stage: Stage, shingle_words: int, percent: int) -> DataFrame:
    """``id, group, n`` of the groups that remain of ``large`` ones by their rarer shingles.

    What is common is judged by one block of each group; any judgement keeps
    linked documents together.
    """
    common = large.where("block = 0").groupBy("group").applyInArrow(
        _common_shingles(shingle_words), "of_group bigint, common array<bigint>")
    blocks = (large.select(F.col("group").alias("of_group"), F.col("block").alias("of_block")).distinct()
              .join(common, "of_group"))
    held = stage.write(large.select("group", "block", "id", "text").groupBy("group", "block")
                       .cogroup(blocks.groupBy("of_group", "of_block"))
                       .applyInArrow(_rarest_shingles(shingle_words, percent), "id bigint, shingle bigint"))
    labels = component_labels(_leader_edges(held, "shingle"))
    return stage.write(labels.join(large.select("id", "n").distinct(), F.col("vertex") == F.col("id"))
                       .select("id", F.col("label").alias("group"), "n"))


def _across_blocks(members: DataFrame, visitors: DataFrame, link) -> DataFrame:
    """Links between ``visitors`` and all blocks of their groups.

    Visitors are dealt into blocks of their own, and each pair of a visiting
    and a visited block is one task's work.
    """
    visiting = (visitors.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("_visits")))
    visitors = visitors.join(visiting, "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id", F.lit(1)), "_visits").alias("visit"), "id", "text")
    visited = members.join(visiting, "group").select(
        "group", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_visits") - 1)).alias("visit"),
        "id", "text")
    return (visited.unionByName(visitors).groupBy("group", "block", "visit")
            .applyInArrow(link, "src bigint, dst bigint").where("src != dst"))


def _link_groups(members: DataFrame, found: DataFrame, links: Stage, link) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``found`` and further links, the members of groups of several blocks, and those outside their group's largest component.

    Links are searched within blocks, and between each group's first block and its others.
    """
    found = links.write(found.unionByName(
        members.groupBy("group", "block").applyInArrow(link, "src bigint, dst bigint").where("src != dst")))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return found, large, large
    found = found.unionByName(links.write(_across_blocks(large, large.where("block = 0"), link)))
    own = found.join(large.select(F.col("id").alias("src")), "src", "left_semi")
    joined = large.join(component_labels(own), F.col("id") == F.col("vertex"), "left").withColumn(
        "label", F.coalesce("label", "id"))
    main = (joined.groupBy("group", "label").count().groupBy("group")
            .agg(F.max_by("label", F.struct("count", "label")).alias("_main")))
    return found, large, links.write(joined.join(main, "group").where("label != _main").select(*large.columns))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest id that links reach from the document,
    and ``kept`` marks the document that has it.  Letters A-Z count as a-z.  A
    text with fewer than ``shingle_words`` words is one shingle; a null, empty
    or blank text has none and is linked with nothing.  Rows that share an id
    are one document.  A row without an id is compared with none and kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signed = Stage(spark, "signatures").write(texts.mapInArrow(
        _sign(shingle_words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>"))

    filled = signed.where("n_shingles > 0 and id is not null")
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    copies = Stage(spark, "copies").write(
        filled.join(firsts, ["set_a", "set_b"]).select("id", "first", "n_shingles",
                                                       F.when(F.col("id") == F.col("first"), F.col("buckets"))
                                                       .alias("buckets")))
    held = copies.where("buckets is not null").select("id", F.explode("buckets").alias("bucket"))
    groups = component_labels(_leader_edges(held, "bucket"))

    sizes = copies.where("buckets is not null").groupBy("id").agg(F.max("n_shingles").alias("n"))
    stage = Stage(spark, "members")
    grouped = stage.write(groups.join(sizes, groups["vertex"] == sizes["id"]).select("id", F.col("label").alias("group"), "n"))
    members = stage.write(_with_texts(texts, _dealt(grouped), grouped.count()))
    link, links = _link_blocks(shingle_words, percent), Stage(spark, "links")
    found = copies.select(F.col("id").alias("src"), F.col("first").alias("dst")).where("src != dst")
    found, large, outside = _link_groups(members, found, links, link)
    crowds = outside.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_DOCUMENTS).select("group")
    crowded = large.join(crowds, "group", "left_semi")
    if not crowded.isEmpty():
        split = _split_groups(crowded, stage, shingle_words, percent)
        members = stage.write(_with_texts(crowded.select("id", "text"), _dealt(split), split.count()))
        few = outside.join(crowds, "group", "left_anti")
        found, smaller, still_outside = _link_groups(members, found, links, link)
        found = found.unionByName(links.write(_across_blocks(smaller, still_outside, link)))
        outside = few
    if not outside.isEmpty():
        found = found.unionByName(links.write(_across_blocks(large, outside, link)))

    labels = component_labels(found)
    return (signed.join(labels, signed["id"] == labels["vertex"], "left")
            .select("id", "n_shingles", F.coalesce("label", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))
