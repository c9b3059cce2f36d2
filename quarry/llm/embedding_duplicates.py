"""Near-duplicate embeddings by cross-polytope hashing, confirmed by exact cosines.

Two vectors are linked when their cosine reaches a threshold and they agree
in label and length; components of linked vectors are groups of near copies.

1. Equal vectors become one, with the number of their copies.
2. Random sign flips and fast Hadamard transforms rotate each vector; the
   largest coordinate and its sign name the corner of the cross-polytope
   that lies nearest.  One or more such corners make a bucket, and every
   vector also enters the next likeliest bucket of each table.  Buckets
   combine more corners as the vectors grow in number, so that their size
   stays about the same, and there are as many tables as it takes to miss
   at most ``MISSED`` of the pairs that lie just at the threshold.
3. Each bucket compares its vectors in double precision.  A bucket of more
   than ``BLOCK`` vectors is cut into blocks, and each pair of blocks is
   compared on its own.  Links are counted where they are found, in the first
   bucket that both vectors share, so no list of pairs leaves a task.

Nothing is capped.  A group of many different but near vectors does cost
comparisons by the square of its size, as every link is counted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import component_labels
from quarry.operators.staging import Stage

BLOCK = 1024
LOT_ROWS = 8192
PROBES = 2
ROUNDS = 3
MISSED = 0.002
MOST_TABLES = 4096


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotated (and scaled) rows of ``vectors``, whose width is a power of two."""
    n, width = vectors.shape
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
            half *= 2
    return vectors


def _buckets(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The ``PROBES`` likeliest buckets of each vector in one table."""
    n, width = vectors.shape
    keys, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
    for flips in signs:
        turned = rotate(vectors, flips)
        size = np.abs(turned)
        corner = np.argpartition(-size, min(PROBES, width - 1), axis=1)[:, :PROBES]
        gap = (size.max(axis=1)[:, None] - np.take_along_axis(size, corner, 1)) ** 2
        corner = 2 * corner + (np.take_along_axis(turned, corner, 1) < 0)
        keys = (keys[:, :, None] * (2 * width) + corner[:, None]).reshape(n, -1)
        costs = (costs[:, :, None] + gap[:, None]).reshape(n, -1)
        best = np.argsort(costs, axis=1, kind="stable")[:, :PROBES]
        keys, costs = np.take_along_axis(keys, best, 1), np.take_along_axis(costs, best, 1)
    return keys


def _signs(table: int, corners: int, width: int) -> np.ndarray:
    return np.random.default_rng([13, table, corners, width]).choice([-1.0, 1.0], (corners, ROUNDS, width))


class Tables:
    """Hash tables for vectors of up to ``width`` components.

    The number of tables follows from made pairs at exactly ``cosine``.
    """

    def __init__(self, vectors: int, dimensions: int, cosine: float):
        self.width = 1 << max(1, math.ceil(math.log2(max(dimensions, 2))))
        self.corners = max(1, math.ceil(math.log(max(vectors * PROBES / BLOCK, 1), 2 * self.width)))
        draw = np.random.default_rng(7)
        a, b = draw.normal(size=(2, 4000, self.width))
        a /= np.linalg.norm(a, axis=1)[:, None]
        b -= (a * b).sum(axis=1)[:, None] * a
        b = cosine * a + math.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1)[:, None]
        self.signs, apart = [], np.ones(len(a), bool)
        while apart.mean() > MISSED:
            if len(self.signs) == MOST_TABLES:
                raise ValueError(f"cosine {cosine} is too low for buckets of {self.corners} corners")
            self.signs.append(_signs(len(self.signs), self.corners, self.width))
            one, other = _buckets(a, self.signs[-1]), _buckets(b, self.signs[-1])
            apart &= ~(one[:, :, None] == other[:, None]).any(axis=(1, 2))

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Bucket keys of each vector, one row per vector; no two tables share a key."""
        wide = np.zeros((len(units), self.width))
        wide[:, :units.shape[1]] = units
        return np.concatenate([_buckets(wide, s) * len(self.signs) + t for t, s in enumerate(self.signs)], axis=1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, scaled to length 1 in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _bucket_rows(tables: Tables):
    def hash_vectors(batches):
        for batch in batches:
            size = batch["size"].to_numpy()
            for length in np.unique(size):
                part = batch.filter(pa.array(size == length))
                keys = tables.keys(unit_vectors(part["vector"]))
                row = np.repeat(np.arange(len(part)), keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part[c].take(pa.array(row)) for c in part.schema.names] + [pa.array(keys.ravel())],
                    [*part.schema.names, "bucket"])
    return hash_vectors


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that links ``a[k], b[k]`` reach from each of ``n`` rows."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = np.minimum(low, low[low])
        if (low == label).all():
            return label
        label = low


def _compare(tables: Tables, cosine: float):
    def compare(lot: pa.Table) -> pa.Table:
        lot = lot.combine_chunks().sort_by([(c, "ascending") for c in ("label", "size", "bucket", "low", "high", "id")])
        columns = {c: lot[c].to_numpy() for c in ("label", "size", "bucket", "low", "high", "id", "copies", "block")}
        fresh = np.ones(len(lot) + 1, bool)
        fresh[1:-1] = np.any([columns[c][1:] != columns[c][:-1] for c in ("label", "size", "bucket", "low", "high")], axis=0)
        starts = np.flatnonzero(fresh)
        found = []
        for start, stop in zip(starts[:-1], starts[1:]):
            if stop - start < 2:
                continue
            units = unit_vectors(lot["vector"].slice(start, stop - start).combine_chunks())
            near = np.triu(units @ units.T >= cosine, 1)
            if columns["low"][start] != columns["high"][start]:
                block = columns["block"][start:stop]
                near &= block[:, None] != block
            a, b = np.nonzero(near)
            if not len(a):
                continue
            keys = tables.keys(units)
            first = np.full(len(a), np.iinfo(np.int64).max)
            for t in range(0, keys.shape[1], PROBES):
                for p in range(t, t + PROBES):
                    for q in range(t, t + PROBES):
                        same = keys[a, p] == keys[b, q]
                        first[same] = np.minimum(first[same], keys[a[same], p])
            own = first == columns["bucket"][start]
            copies = columns["copies"][start:stop]
            links = (np.bincount(a[own], copies[b[own]], stop - start) + np.bincount(b[own], copies[a[own]], stop - start))
            ids = columns["id"][start:stop]
            some = np.unique(np.r_[a, b])
            found.append((ids[some], ids[_components(stop - start, a, b)[some]], links[some].astype(np.int64)))
        src, dst, links = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"src": src, "dst": dst, "links": links})
    return compare


def embedding_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         label_column: str | None = "label", *, cosine: float = 0.93) -> DataFrame:
    """``id, n_links, component_id, kept`` for each row of ``vectors``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row that has it.
    Without ``label_column`` all rows may be linked.  A row is linked with
    nothing, and kept, if its label or vector is null, or if the vector is
    empty or zero or has a component that is null or not finite.  So is a row
    without an id.  Rows that share an id are linked like any others, and kept
    together.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    usable = (F.col(id_column).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(vector, lambda x: x != 0))
    label = F.lit(0) if label_column is None else F.col(label_column)
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), label.alias("_label"),
                          F.when(usable, vector).alias("vector"))
    marked = rows.select("id", F.when(F.col("vector").isNotNull() & F.col("_label").isNotNull(), F.xxhash64("_label"))
                         .alias("label"), F.xxhash64("vector").alias("mark"),
                         F.xxhash64(F.lit(1), "vector").alias("mark2"), "vector")
    stage = Stage(spark, "vectors")
    single = stage.write(marked.where("label is not null").groupBy("label", "mark", "mark2").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector")).withColumn("id", F.monotonically_increasing_id()))

    shape = single.agg(F.count("*").alias("n"), F.max("size").alias("size")).first()
    tables = Tables(shape["n"], shape["size"] or 1, cosine)
    entries = single.select("label", "size", "id", "copies", "vector").mapInArrow(
        _bucket_rows(tables), "label bigint, size int, id bigint, copies bigint, "
                              f"vector {single.schema['vector'].dataType.simpleString()}, bucket bigint")
    place = ["label", "size", "bucket"]
    large = stage.write(entries.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                        .where("blocks > 1"))
    # A vector of block k meets those of block j in the comparison of blocks min(k, j) and max(k, j).
    dealt = (entries.join(large, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    lots = max(1, shape["n"] * len(tables.signs) * PROBES // LOT_ROWS)
    found = stage.write(dealt.withColumn("lot", F.pmod(F.xxhash64(*place, "low", "high"), F.lit(lots)))
                        .groupBy("lot").applyInArrow(_compare(tables, cosine), "src bigint, dst bigint, links bigint"))

    links = found.groupBy("src").agg(F.sum("links").alias("links"))
    joined = stage.write(component_labels(found.where("src != dst")).withColumnRenamed("label", "component"))
    least = joined.join(single, F.col("vertex") == F.col("id")).groupBy("component").agg(F.min("least").alias("component_id"))
    groups = stage.write(single.join(links, F.col("id") == F.col("src"), "left")
                         .join(joined.join(least, "component"), F.col("id") == F.col("vertex"), "left")
                         .select("label", "mark", "mark2", F.coalesce("component_id", "least").alias("component_id"),
                                 (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (marked.drop("vector").join(groups, ["label", "mark", "mark2"], "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))
