"""Token-id files: texts as packed token ids in ascending document order.

A set of token files is a folder of Parquet files.  Each row is a run of
consecutive documents:

========== =============== ====================================================
``shard``  int             number of the file part; parts ascend by document id
``run``    int             number of the run within its part
``ids``    array<bigint>   document ids
``tokens`` array<bigint>   token ids of each document
``blocks`` binary          words in each block of 128 token ids (uint8)
``words``  binary          Simple-8b words (little-endian uint64)
========== =============== ====================================================

``quarry.llm.packed_ids`` reads ``blocks`` and ``words``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.packed_ids import pack, unpack
from quarry.llm.wordhash import slices, span_hashes, string_buffers, word_spans

# Distinct words whose token ids a worker remembers.
WORDS_KEPT = 2_000_000
# Kinds of bytes between which the tokenizer always splits: letters, and marks that neither begin
# a contraction nor occur in a special token.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = 1
_KIND[list(b".,;:!?()*%&$#\"")] = 2
# Words of Latin letters alone, which lower-casing and normalisation treat letter by letter.
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+")
# Characters that stand for the bytes of a word in byte-level vocabularies: printable Latin-1
# characters stand for themselves, the others follow from U+0100 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
FILE_SCHEMA = "shard int, run int, ids array<bigint>, tokens array<bigint>, blocks binary, words binary"


class WordEncoder:
    """Token ids of texts, one word at a time.

    It suits tokenizers that split texts at white space, which they drop, and
    between letters and punctuation: a text's ids are then the ids of those
    pieces in order, and each distinct piece is encoded once.  Ids of pieces
    seen are kept for the texts to come.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokens = self._tokenizer.model.tokenize
        probe = ["word", "Straße", "ÉTÉ", "naïveté"]
        self._direct = [self._merge(w) for w in probe] == [self._tokenizer.encode(w, add_special_tokens=False).ids for w in probe]
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._first, self._count, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _merge(self, word: str) -> list[int]:
        """Ids of a word of Latin letters, straight from the vocabulary's merges."""
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [token.id for token in self._tokens(word)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the plain ones skip the steps before the merges, which leave them whole."""
        plain = [self._direct and _LATIN.fullmatch(w) is not None for w in words]
        others = iter(self._tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [self._merge(w) if p else next(others).ids for w, p in zip(words, plain)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self._known) + len(words) > WORDS_KEPT:
            self._forget()
        ids = self._encode_words(words)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for e in ids for i in e), np.uint32, count.sum())
        first = len(self._ids) + np.cumsum(count) - count
        known = np.concatenate([self._known, hashes])
        order = np.argsort(known, kind="stable")
        self._known = known[order]
        self._first = np.concatenate([self._first, first])[order]
        self._count = np.concatenate([self._count, count])[order]
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of each text's."""
        data, at = string_buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kind = _KIND[data]
        starts, ends = word_spans(data, at, np.r_[False, kind[1:] + kind[:-1] == 3])
        hashes, where, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self._known, assume_unique=True)
        if len(self._known) + new.sum() > WORDS_KEPT:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
        place = np.searchsorted(self._known, hashes)[word]
        count = self._count[place]
        total = np.r_[0, np.cumsum(count)]
        ids = self._ids[np.repeat(self._first[place] - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, at)])


_encoders: dict[int, WordEncoder] = {}


def _encode_runs(tokenizer, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(tokenizer.value.encode())
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = WordEncoder(tokenizer.value)
        run = 0
        for batch in batches:
            start = 0
            for texts in slices(batch["text"]):
                ids, count = _encoders[key].encode(texts)
                ids = np.insert(ids, np.cumsum(count), end_id)
                words, blocks = pack(ids, count + 1)
                one = pa.array([0, len(texts)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["shard"].slice(start, 1), pa.array([run], pa.int32()),
                    pa.ListArray.from_arrays(one, batch["id"].slice(start, len(texts))),
                    pa.ListArray.from_arrays(one, pa.array(count + 1)),
                    pa.array([blocks.tobytes()]), pa.array([words.astype("<u8").tobytes()]),
                ], ["shard", "run", "ids", "tokens", "blocks", "words"])
                run, start = run + 1, start + len(texts)
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, *,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text of ``docs``, end each with ``end_id``, and write token files to the new folder ``path``.

    Documents are written in ascending order of their ids, those without an
    id first; rows that share an id stay separate, in order of their text.  A
    null or empty text has the end id alone.  ``tokenizer_json`` is the content
    of a tokenizers file whose tokenizer drops white space.
    """
    ordered = (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text")
               .withColumn("shard", F.spark_partition_id()))
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered.mapInArrow(_encode_runs(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def _decode_runs(with_ids: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                count = batch["tokens"][k].values.to_numpy()
                ids = unpack(np.frombuffer(batch["words"][k].as_buffer(), "<u8"),
                             np.frombuffer(batch["blocks"][k].as_buffer(), np.uint8), count).astype("<u4")
                at = np.r_[0, np.cumsum(count)]
                cuts = list(zip(at[:-1].tolist(), at[1:].tolist()))
                n = len(cuts)
                columns = [batch["ids"][k].values, pa.array(at[:-1] + batch["start"][k].as_py()), pa.array(count),
                           pa.array([zlib.crc32(ids[a:b]) for a, b in cuts], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int64))))
                names = ["id", "start", "n_tokens", "ids_crc32", "token_ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)]).slice(0, n)
    return decode


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document in a folder of token files.

    ``start`` counts the token ids of all documents before it, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    ``with_ids`` adds ``token_ids``, the ids themselves.
    """
    runs = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = runs.select("shard", "run", F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("_shard_start"))
    starts = sizes.join(shards, "shard").select(
        "shard", "run", (F.col("_shard_start") + F.coalesce(
            F.sum("n").over(before.partitionBy("shard").orderBy("run")), F.lit(0))).alias("start"))
    schema = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", token_ids array<bigint>" * with_ids
    return runs.join(starts, ["shard", "run"]).mapInArrow(_decode_runs(with_ids), schema)
