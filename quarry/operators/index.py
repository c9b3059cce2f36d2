"""Inverted indexes: token to the set of documents containing it.

Postings are exact, sorted sets.  ``collect_set`` runs as a map-side partial
aggregate, so each task first reduces its rows to one set per word before
the shuffle; the final set per word has one entry per document, which is
the size of the result row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.text import explode_tokens


def word_documents(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """``word, <doc>``: distinct (token, document) pairs, the ungrouped index."""
    return explode_tokens(lines, keep=(doc,)).distinct()


def inverted_index(lines: DataFrame, doc: str = "doc", out: str = "docs") -> DataFrame:
    """``word, <out>``: documents containing each token, ascending by bytes."""
    return (explode_tokens(lines, keep=(doc,))
            .groupBy("word").agg(F.array_sort(F.collect_set(doc)).alias(out)))


def merge_postings(existing: DataFrame, batch_postings: DataFrame, out: str = "docs") -> DataFrame:
    """Upsert: union of the document sets of ``existing`` and ``batch_postings``.

    Both frames are ``word, <out>``; the result has one row per word with a
    sorted, duplicate-free set, so merging the same batch again changes
    nothing.
    """
    both = existing.select("word", F.explode(out).alias("_d")).unionByName(
        batch_postings.select("word", F.explode(out).alias("_d")))
    return both.groupBy("word").agg(F.array_sort(F.collect_set("_d")).alias(out))
