"""Toxicity score of texts: character n-grams weighted by naive Bayes log-count ratios.

A text's features are the hashed character n-grams that it contains, each
scaled by the logarithm of how much more often toxic texts contain it.  A
logistic model over the scaled features is fitted on a bounded sample of
labelled texts and then scores whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.chargrams import codes, gram_buckets, text_slices
from quarry.llm.samples import labelled_texts
from quarry.operators.staging import Stage

ORDERS = (3, 4, 5)
BITS = 20
# Labelled texts of each class that the model is fitted on.
SAMPLE_PER_CLASS = 4000
# Standard errors by which a feature's log-count ratio must differ from 0.
SIGNIFICANCE = 2.0


def present(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, feature)`` of every distinct feature in each text; ``wanted`` marks the features to look for."""
    points, at = codes(texts)
    found = []
    for order in ORDERS:
        bucket = gram_buckets(points, order, BITS)
        where = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
        found.append((np.searchsorted(at, where, "right") - 1) << BITS | bucket[where])
    pairs = np.unique(np.concatenate(found))
    text = pairs >> BITS
    real = text < len(texts)  # the closing line feed belongs to none
    return text[real], pairs[real] & ((1 << BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a feature; feature -1 counts the texts themselves."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    texts = np.zeros(2, np.int64)
    for batch in batches:
        labels = np.asarray(batch["label"]).astype(bool)
        for label in (0, 1):
            for part in text_slices(batch["text"].filter(pa.array(labels == label)).to_pylist()):
                texts[label] += len(part)
                counts[label] += np.bincount(present(part)[1], minlength=1 << BITS)
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), pa.array(np.r_[texts[0], counts[0][some]]),
                                      pa.array(np.r_[texts[1], counts[1][some]])], ["feature", "clean", "toxic"])


def _rows(wanted: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch["text"].to_pylist()):
                text, feature = present(part, wanted)
                offsets = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["label"].slice(start, len(part)).cast(pa.int32()),
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature))],
                                                 ["label", "features"])
                start += len(part)
    return rows


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights (already times ``scale``) and intercept of a logistic model over 0/1 features.

    Adaptive gradient steps, one text at a time, with both classes counting
    alike in every epoch's order drawn from a fixed seed.
    """
    weight, square = np.zeros(len(scale)), np.full(len(scale), 1.0)
    bias, bias_square = 0.0, 1.0
    draw = np.random.default_rng(3)
    for _ in range(epochs):
        for k in draw.permutation(len(rows)):
            f = rows[k]
            x = scale[f]
            error = 1 / (1 + np.exp(-np.clip(weight[f] @ x + bias, -30, 30))) - labels[k]
            gradient = error * x + 1e-4 * weight[f]
            square[f] += gradient * gradient
            weight[f] -= 0.3 * gradient / np.sqrt(square[f])
            bias_square += error * error
            bias -= 0.3 * error / np.sqrt(bias_square)
    return weight * scale, bias


def fit_toxicity(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Weight of every feature and the intercept, from ``label`` (0 or 1) and ``text``.

    A sample that lacks one of the classes gives weights of 0 and the odds of
    the class it has.
    """
    counted = (sample.mapInArrow(_count, "feature bigint, clean bigint, toxic bigint")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    texts = counted[counted.feature == -1][["clean", "toxic"]].sum().to_numpy(float)
    if not texts.all():
        return np.zeros(1 << BITS, np.float32), float(np.log((texts[1] + 0.5) / (texts[0] + 0.5)))
    counted = counted[counted.feature >= 0]
    clean, toxic = counted.clean.to_numpy() + 0.5, counted.toxic.to_numpy() + 0.5
    ratio = np.log(toxic / (texts[1] + 1)) - np.log(clean / (texts[0] + 1))
    telling = np.abs(ratio) > SIGNIFICANCE * np.sqrt(1 / toxic + 1 / clean - 1 / (texts[0] + 1) - 1 / (texts[1] + 1))
    scale = np.zeros(1 << BITS)
    scale[counted.feature.to_numpy()[telling]] = ratio[telling]
    rows = sample.mapInArrow(_rows(scale != 0), "label int, features array<bigint>").toArrow()
    features = rows["features"].combine_chunks()
    cuts = features.offsets.to_numpy()
    values = features.values.to_numpy()
    weight, bias = fit_logistic([values[a:b] for a, b in zip(cuts[:-1], cuts[1:])],
                                rows["label"].to_numpy(), scale)
    return weight.astype(np.float32), bias


def score_texts(texts: list[str], weight: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each (lower-case) text."""
    text, feature = present(texts, weight != 0)
    return 1 / (1 + np.exp(-np.clip(np.bincount(text, weight[feature], len(texts)) + bias, -30, 30)))


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = model.value
        for batch in batches:
            scores = [score_texts(part, weight, bias) for part in text_slices(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate([np.zeros(0), *scores]))], ["id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame, *, label: str = "toxic",
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` for each row of ``docs``: the probability that ``label`` would be 1.

    The model is fitted on at most ``SAMPLE_PER_CLASS`` texts of each class,
    those of ``labelled`` that ``labels`` has.  A null or empty text gets the
    score of a text without any telling feature.
    """
    sample = Stage(docs.sparkSession, "toxicity-sample").write(
        labelled_texts(labelled, labels, label, SAMPLE_PER_CLASS, id_column=id_column, text_column=text_column))
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(sample))
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _score(model), f"id {docs.schema[id_column].dataType.simpleString()}, score double")
