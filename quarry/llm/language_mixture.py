"""Languages of texts and their shares, by a mixture over words.

Every word of a text is taken as drawn from one of the text's languages, with
a likelihood given by that language's character trigrams.  Expectation
maximisation estimates the shares of the languages in the text, and the set of
languages is the one whose likelihood, less a penalty for each further
language, is highest.  All texts of a slice are estimated at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.chargrams import codes, gram_buckets, text_slices
from quarry.llm.rows import keep_rows

ORDER = 3
BITS = 16
ROUNDS = 12
# Labelled texts of each language that its trigram counts come from.
SAMPLE_PER_LANGUAGE = 1500
# Log-likelihood that a further language must add, in multiples of log(words).
PENALTY = 3.0
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _letters[0][points]


def _words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of, and character after, every word that has a letter."""
    blank = (points == 32) | (points == 10)
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    letters = np.r_[0, np.cumsum(is_letter(points))]
    spoken = letters[ends] > letters[starts]
    return starts[spoken], ends[spoken]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            mine = pa.array(np.asarray(batch["label"].to_pylist(), object) == label)
            total = counts.setdefault(label, np.zeros(1 << BITS, np.int64))
            for texts in text_slices(batch["text"].filter(mine).to_pylist()):
                points, _ = codes(texts)
                starts, ends = _words(points)
                inside = np.zeros(len(points) + 1, np.int64)
                np.add.at(inside, starts - 1, 1)
                np.add.at(inside, ends - 1, -1)
                total += np.bincount(gram_buckets(points, ORDER, BITS)[np.cumsum(inside)[:-1] > 0], minlength=1 << BITS)
    for label, total in counts.items():
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some), pa.array(total[some])],
                                         ["label", "bucket", "n"])


@dataclass
class LanguageModel:
    """Languages in order of their codes, and each one's log-probability of every trigram bucket."""

    languages: list[str]
    log_probability: np.ndarray


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Trigram model of every ``label`` (a language code) from the texts that carry it."""
    counted = (sample.select(F.col("label").cast("string").alias("label"), "text")
               .mapInArrow(_count, "label string, bucket bigint, n bigint")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted.label.unique())
    counts = np.full((len(languages), 1 << BITS), 0.1)
    for k, language in enumerate(languages):
        mine = counted[counted.label == language]
        counts[k, mine.bucket] += mine.n
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _shares(likelihood: np.ndarray, best: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text and the log-likelihood, after ``ROUNDS`` rounds.

    ``likelihood`` has a row for each word, relative to its ``best`` language,
    and ``text`` is each word's text, in ascending order.
    """
    words = np.bincount(text, minlength=len(allowed))
    first = (np.cumsum(words) - words)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = likelihood * share[text]
        total = part.sum(axis=1)
        part /= total[:, None]
        share = np.add.reduceat(part, first, axis=0) / words[:, None]
    total = (likelihood * share[text]).sum(axis=1)
    return share, np.add.reduceat(np.log(total) + best, first)


def language_shares(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Share of each language of the model in each (lower-case) text; all 0 for a text without letters."""
    out = np.zeros((len(texts), len(model.languages)))
    points, at = codes(texts)
    starts, ends = _words(points)
    if not len(starts) or not len(model.languages):
        return out
    bucket = gram_buckets(points, ORDER, BITS)
    scores = np.empty((len(starts), len(model.languages)))
    for k, table in enumerate(model.log_probability):
        total = np.r_[0, np.cumsum(table[bucket], dtype=np.float64)]
        scores[:, k] = total[ends - 1] - total[starts - 1]
    place, text = np.unique(np.searchsorted(at, starts - 1, "right") - 1, return_inverse=True)
    words = np.bincount(text)
    first = np.cumsum(words) - words
    alone = np.add.reduceat(scores, first, axis=0)
    best = scores.max(axis=1)
    likelihood = np.exp(np.maximum(scores - best[:, None], -60))

    chosen = np.zeros(alone.shape)
    chosen[np.arange(len(place)), alone.argmax(axis=1)] = 1
    reached = alone.max(axis=1)
    everything, most = _shares(likelihood, best, text, np.ones(alone.shape))
    ranked = np.argsort(-everything, axis=1, kind="stable")
    penalty = PENALTY * np.log(words + 1)
    # No set can beat the likelihood of all languages, so texts leave as soon as that isn't worth one more.
    for size in range(2, len(model.languages) + 1):
        unsettled = np.flatnonzero(most - (size - 1) * penalty > reached)
        if not len(unsettled):
            break
        allowed = np.zeros((len(unsettled), alone.shape[1]))
        np.put_along_axis(allowed, ranked[unsettled, :size], 1, axis=1)
        mine = np.isin(text, unsettled)
        share, gained = _shares(likelihood[mine], best[mine], np.searchsorted(unsettled, text[mine]), allowed)
        gained -= (size - 1) * penalty[unsettled]
        better = gained > reached[unsettled]
        chosen[unsettled[better]], reached[unsettled[better]] = share[better], gained[better]
    out[place] = chosen
    return out


def _identify(model):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.value.languages, UNDETERMINED], object)
        for batch in batches:
            start = 0
            for texts in text_slices(batch["text"].to_pylist()):
                share = np.c_[language_shares(texts, model.value), np.full(len(texts), 1e-9)]
                top = share.argmax(axis=1)
                score = np.where(top < len(languages) - 1, share.max(axis=1), 0.0).clip(0, 1)
                row, language = np.nonzero(share[:, :-1] > 0)
                offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                mixture = pa.MapArray.from_arrays(pa.array(offsets), pa.array(languages[language].tolist(), pa.string()),
                                                  pa.array(share[row, language]))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(start, len(texts)), pa.array(languages[top].tolist(), pa.string()),
                                                  pa.array(score), mixture], ["id", "language", "share", "mixture"])
                start += len(texts)
    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``id, language, share, mixture`` for each row of ``docs``.

    ``language`` has the largest share of the text's words, ``share``, and
    ``mixture`` maps every language of the text to its share.  A text that is
    null or has no letter is ``und`` with share 0 and no mixture.  Equal shares
    go to the language whose code comes first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _identify(sent), f"id {docs.schema[id_column].dataType.simpleString()}, language string, share double, "
                         "mixture map<string,double>")


def with_known_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text is in some language of the model, with all their columns.

    Every text with a letter is in the language most like it, so only texts
    without letters go.  That also holds if the model has no languages.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def spoken(texts: pa.Array) -> np.ndarray:
        if not sent.value.languages:
            return np.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], bool)
        return np.concatenate([language_shares(part, sent.value).any(axis=1) for part in text_slices(texts.to_pylist())])

    return keep_rows(docs, text_column, spoken)
