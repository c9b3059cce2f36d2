"""What each of several document filters removes, in every order they could run in.

Five filters look at a text; one of them asks whether a document with a
smaller id has the same text.  The answer can change as files arrive: a
smaller id may come last.  So documents run through a stream whose state keeps,
for each text, the smallest id seen so far.  When a smaller one arrives, the
documents that held the place before are taken back from the counters of
their part and counted again as copies.  Texts are told apart by a 128-bit hash,
and a bucket of hashes is one value of the state, so that a task handles many
texts at once.

Documents become one small row each before anything is shuffled, and rows of a
text that many documents share are summed within each Arrow batch, so that a
text held by a third of all documents sends its key only a few rows.  The
counters are a row for each part, set of failed filters and pair of labels;
all orders of the filters follow from them.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.wordhash import distinct_hashes, slices, string_buffers, word_hashes
from quarry.operators.staging import Stage
from quarry.streaming.batches import BATCH, BatchLog

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << k for k in range(5))
# Stands for a missing id: the largest there is.
NO_ID = 2 ** 63 - 1

_COUNTERS = "part string, failed int, good int, toxic int, n bigint"
_FIRSTS = pa.schema([("key", pa.binary()), ("id", pa.int64()), ("part", pa.string()), ("failed", pa.int32()),
                     ("good", pa.int32()), ("toxic", pa.int32()), ("n", pa.int64())])
# Texts that a bucket of the state should hold, some 60 bytes each.
BUCKET_TEXTS = 2000
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Bits of the filters that each text fails by itself; null counts as empty."""
    data, at = string_buffers(texts)
    words, bounds = word_hashes(texts)
    n, distinct = np.diff(bounds), np.diff(distinct_hashes(words, bounds)[1])

    def held(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marked)][at])

    return (SHORT * (n < 200) + REPETITIVE * (100 * distinct < 50 * n)
            + SHOUTING * (100 * held((data >= 65) & (data <= 90)) > 2 * held((data & 0xC0) != 0x80))
            + SYMBOLS * (held(_SYMBOL[data]) > 0)).astype(np.int32)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in slices(batch["text"]):
            data, at = string_buffers(texts)
            raw, at = memoryview(np.ascontiguousarray(data)), at.tolist()
            keys = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(at[:-1], at[1:])]
            part = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([part["id"], part["part"], pa.array(keys, pa.binary()),
                                              pa.array(failed_filters(texts))], ["id", "part", "key", "failed"])
            start += len(texts)


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counters over each batch, and the smallest id of each text in it.

    The sums travel with any one of the texts.  They count the documents with
    the smallest id as no copies, which is taken back where it proves wrong.
    """
    for batch in batches:
        if not len(batch):
            continue
        rows = batch.to_pandas()
        least = rows["id"] == rows.groupby("key")["id"].transform("min")
        sums = rows.assign(failed=rows["failed"].where(least, rows["failed"] | COPY)).groupby(
            ["part", "failed", "good", "toxic"], as_index=False).size().assign(key=rows["key"].max(), id=0, summed=True)
        firsts = rows[least].groupby(["key", "id", "part", "failed", "good", "toxic"], as_index=False).size().assign(summed=False)
        yield pa.RecordBatch.from_pandas(pd.concat([firsts, sums]).rename(columns={"size": "n"}),
                                         _FIRSTS.append(pa.field("summed", pa.bool_())), preserve_index=False)


def _settle(bucket: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the smallest id of each text, and correct the counters for documents that turn out to be copies."""
    new = pd.concat(frames)
    yield new.loc[new["summed"], ["part", "failed", "good", "toxic", "n"]]
    rows = new[~new["summed"]]
    if state.exists:
        rows = pd.concat([pa.ipc.open_stream(state.get[0]).read_pandas(), rows])
    first = rows["id"] == rows.groupby("key")["id"].transform("min")
    late = rows.loc[~first, ["part", "failed", "good", "toxic", "n"]]
    yield late.assign(n=-late["n"])
    yield late.assign(failed=late["failed"] | COPY)
    held = pa.BufferOutputStream()
    with pa.ipc.new_stream(held, _FIRSTS) as out:
        out.write_table(pa.Table.from_pandas(rows[first], _FIRSTS, preserve_index=False))
    state.update((held.getvalue().to_pybytes(),))


def count_failures(docs: DataFrame, labels: DataFrame, work: str, buckets: int = 64, id_column: str = "doc_id",
                   text_column: str = "text", part_column: str = "source") -> DataFrame:
    """``part, failed, good, toxic, n``: documents by the filters they fail and their labels.

    ``docs`` is a stream, of which everything now there is processed;
    ``work`` is a folder for its checkpoint and counters.  Called again with
    the same folder and ``buckets``, it goes on with the files that came since.
    A bucket should come to hold about ``BUCKET_TEXTS`` texts; state beyond the
    executors' memory needs Spark's RocksDB state store.

    A null text counts as empty and a null part as the empty string.  A
    document without an id counts as one with the largest id.  Documents that
    share the smallest id of their text are no copies.  Of several labels of
    one id, the highest hold.
    """
    spark = docs.sparkSession
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"),
                         F.coalesce(F.col(part_column), F.lit("")).alias("part"), F.col(text_column).alias("text")).mapInArrow(
        _judge, "id bigint, part string, key binary, failed int")
    thinned = judged.join(marks, F.col("id") == F.col("_id"), "left").select(
        "id", "part", "key", "failed", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic")).mapInArrow(_thin, f"key binary, id bigint, {_COUNTERS}, summed boolean")
    changes = thinned.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        _settle, _COUNTERS, "firsts binary", "update", "NoTimeout")

    log = BatchLog(spark, f"{work}/counters", _COUNTERS)
    by = ["part", "failed", "good", "toxic"]
    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
     .foreachBatch(lambda batch, number: log.write(batch.groupBy(*by).agg(F.sum("n").alias("n")), number))
     .trigger(availableNow=True).start().awaitTermination())
    return log.read().drop(BATCH).groupBy(*by).agg(F.sum("n").alias("n"))


def orders_of_filters(counters: DataFrame) -> DataFrame:
    """What each step of each order of the filters keeps and removes, for each part.

    A step's outcome depends only on its filter and on which filters ran
    before, in whatever order, so 80 cases are counted and then handed to the
    orders they stand in.
    """
    cases = {}
    for order in itertools.permutations(range(len(FILTERS))):
        for step, k in enumerate(order):
            cases.setdefault((sum(1 << f for f in order[:step]), k), []).append("".join(FILTERS[f] for f in order))
    case = F.explode(F.array(*[F.struct(F.lit(before).alias("before"), F.lit(1 << k).alias("bit"))
                               for before, k in cases]))
    orders = F.create_map(*[x for (before, k), names in cases.items() for x in (
        F.lit(before << 5 | 1 << k), F.array(*map(F.lit, names)))])
    n, bit = F.col("n"), F.col("case.bit")
    fails, gone = F.col("failed").bitwiseAND(bit) > 0, F.col("failed").bitwiseAND(F.col("case.before")) > 0
    all_orders = math.factorial(len(FILTERS))

    def total(condition, amount=n):
        return F.sum(F.when(condition, amount).otherwise(0)).cast("bigint")

    counted = counters.withColumn("case", case).groupBy("part", "case").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == bit).alias("unique_fails"), total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(fails, n * (F.lit(all_orders) / F.bit_count("failed")).cast("bigint")).alias("shapley"))
    place = F.shiftleft("case.before", 5).bitwiseOR(bit)
    return counted.withColumn("filter_order", F.explode(orders[place])).select(
        "part", "filter_order", (F.bit_count("case.before") + 1).cast("int").alias("step"),
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, n_docs: int) -> DataFrame:
    """``orders_of_filters`` over everything that the stream ``docs`` holds now, some ``n_docs`` documents."""
    work = Stage(docs.sparkSession, "filter-audit").root
    return orders_of_filters(count_failures(docs, labels, work, max(64, n_docs // BUCKET_TEXTS)))
