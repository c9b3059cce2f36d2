"""Adjacent word pairs, pairing across line breaks within a document.

Each document's cleaned words, in line order then position, form one
sequence; every word pairs with the next.  Pairs inside a line come from
zipping the word array with itself shifted by one, with no shuffle.  Only
the pairs that cross a line break need order across lines: each line with
words contributes its first and last word, and the last word of the nearest
earlier line with words is found by ``previous_nonnull_in_group``, which keeps a
huge document spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import cleaned_text, empty_word_rule, word_runs
from quarry.operators.ordered import previous_nonnull_in_group


def clean_word_sequences(lines: DataFrame, doc: str = "file_path", keep_empty: bool = True) -> DataFrame:
    """``doc, line_no, words``: the cleaned word array of every line.

    The cleaned text and its word runs are separate projections, so each is
    computed once per line before the empty-word rule looks at both.
    """
    cleaned = lines.select(doc, "line_no", cleaned_text("line").alias("_clean"))
    runs = cleaned.select(doc, "line_no", "_clean", word_runs("_clean").alias("_runs"))
    if not keep_empty:
        return runs.select(doc, "line_no", F.col("_runs").alias("words"))
    return runs.select(doc, "line_no", empty_word_rule("_clean", "_runs").alias("words"))


LINE_BLOCK = 1 << 16


def adjacent_pairs(sequences: DataFrame, doc: str = "file_path", block: int = LINE_BLOCK) -> DataFrame:
    """``doc, first, second``: one row per adjacent word pair occurrence.

    Both branches read ``sequences`` without a filter of their own, so the
    plans below them are identical and Spark reuses one shuffle for both.
    """
    n = F.size("words")
    width = F.greatest(n - 1, F.lit(0))
    inline = sequences.select(doc, F.inline(F.zip_with(
        F.slice("words", 1, width), F.slice("words", 2, width),
        lambda a, b: F.struct(a.alias("first"), b.alias("second")))))
    ends = sequences.select(doc, "line_no", F.get("words", 0).alias("head"),
                            F.get("words", n - 1).alias("tail"))
    crossing = (previous_nonnull_in_group(ends, [doc], "line_no", "tail", "prev_tail", block)
                .where(F.col("head").isNotNull() & F.col("prev_tail").isNotNull())
                .select(doc, F.col("prev_tail").alias("first"), F.col("head").alias("second")))
    return inline.unionByName(crossing)


def pair_count(sequences: DataFrame, doc: str = "file_path", block: int = LINE_BLOCK) -> DataFrame:
    """``first, second, n``: occurrences of each ordered adjacent pair.

    ``block`` is the number of line numbers scanned together when pairing
    across line breaks; it changes the work split, never the result.
    """
    return (adjacent_pairs(sequences, doc, block)
            .groupBy("first", "second").agg(F.count("*").alias("n")))


def pair_count_per_document(sequences: DataFrame, doc: str = "file_path", block: int = LINE_BLOCK) -> DataFrame:
    """``<doc>, first, second, n``: pair occurrences within each document.

    Most pairs occur once in a document, so counting before the shuffle would
    save little and hold nearly all pairs of a task in memory.
    """
    return (adjacent_pairs(sequences, doc, block).repartition(doc, "first", "second")
            .groupBy(doc, "first", "second").agg(F.count("*").alias("n")))


def bigram_conditional_probability(counts: DataFrame) -> DataFrame:
    """Add ``p``: a pair's share of all pairs with the same first word.

    Totals per first word are an aggregate joined back on the first word
    rather than a window, so a very common first word is summed in parallel.
    """
    totals = counts.groupBy("first").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "first")
            .select("first", "second", "n", (F.col("n") / F.col("_total")).alias("p")))
