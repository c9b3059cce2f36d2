"""Quality score of texts by compression against good and bad examples.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A text is compressed in short blocks under both, so that
the dictionary matters as much at the end of a long text as at its start.  The
difference of the two sizes, relative to the text's length, says which examples
it resembles; how far the text shrinks at all tells empty repetition.  A
logistic curve over the two, fitted on labelled texts that the dictionaries
have not seen, turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.samples import labelled_texts
from quarry.operators.staging import Stage

BLOCK_BYTES = 2048
LEVEL = 3
DICTIONARY_BYTES = 1 << 17
# Labelled texts of each class to fit on, and the blocks of each class's texts that train its dictionary.
SAMPLE_PER_CLASS = 3000
BLOCKS_PER_CLASS = 3000


def blocks_of(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "replace")
    return [raw[k:k + BLOCK_BYTES] for k in range(0, len(raw), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes]) -> bytes:
    """Dictionary over ``blocks``: trained where there are enough, else the blocks themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or b"-" * 8


class Sizes:
    """Compressed sizes of texts under a good and a bad dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._compress = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self._compress.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False).compress)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text: 1, the relative size difference, the shrinkage and its square, and their product."""
        good, bad = self._compress
        rows = np.zeros((len(texts), 3))
        for k, text in enumerate(texts):
            for block in blocks_of(text):
                rows[k] += len(block), len(good(block)), len(bad(block))
        length, of_good, of_bad = np.maximum(rows, 1).T
        difference = 10 * (of_bad - of_good) / length
        shrinkage = np.log(np.minimum(of_good, of_bad) / length)
        shrinkage[rows[:, 0] == 0] = 0
        return np.stack([np.ones(len(texts)), difference, shrinkage, shrinkage ** 2, difference * shrinkage], axis=1)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method; both classes weigh alike, with a slight pull towards 0."""
    weight = np.zeros(x.shape[1])
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    pull = np.diag([1e-6] + [0.05] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + pull, x.T @ (share * (y - p)) - pull @ weight)
        weight += step
        if np.abs(step).max() < 1e-8:
            break
    return weight


def score_texts(texts: list[str | None], sizes: Sizes, weight: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(sizes.features(texts) @ weight, -30, 30)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            blocks = blocks_of(text)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())],
                                             ["label", "block"])


def _measure(dictionaries):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(*dictionaries)
        for batch in batches:
            x = sizes.features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.int32()), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])
    return measure


def fit_quality(sample: DataFrame) -> tuple[bytes, bytes, np.ndarray]:
    """Good and bad dictionary and the curve's weights, from ``label`` (0 or 1) and ``text``.

    One half of the texts trains the dictionaries, the other the curve.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    order = Window.partitionBy("label").orderBy(F.xxhash64("block"), "block")
    blocks = (sample.where(half == 0).mapInArrow(_blocks, "label int, block binary")
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= BLOCKS_PER_CLASS)
              .orderBy("label", "_place").select("label", "block").toPandas())
    good, bad = (_dictionary([bytes(b) for b in blocks.block[blocks.label == label]]) for label in (1, 0))
    rows = sample.where(half == 1).mapInArrow(_measure((good, bad)), "label int, x array<double>").toPandas()
    if not len(rows):
        return good, bad, np.zeros(5)
    return good, bad, fit_curve(np.stack(rows.x.to_list()), rows.label.to_numpy())


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad, weight = model.value
        sizes = Sizes(good, bad)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(score_texts(batch["text"].to_pylist(), sizes, weight))], ["id", "score"])
    return score


def quality_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame, *, label: str = "quality",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` for each row of ``docs``: the probability that ``label`` would be 1.

    The model is fitted on at most ``SAMPLE_PER_CLASS`` texts of each class,
    those of ``labelled`` that ``labels`` has.  A null or empty text counts as
    one that no dictionary shrinks; without labels every score is 0.5.
    """
    sample = Stage(docs.sparkSession, "quality-sample").write(
        labelled_texts(labelled, labels, label, SAMPLE_PER_CLASS, id_column=id_column, text_column=text_column))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(sample))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _score(model), f"id {docs.schema[id_column].dataType.simpleString()}, score double")
