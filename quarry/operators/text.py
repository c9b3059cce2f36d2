"""Word-level operators over line DataFrames.

Input frames hold one row per line (normally de-duplicated with
``quarry.sources.distinct_lines``) with a ``line`` column and, where a
document matters, a ``doc`` or ``file_path`` column.  Counting uses
``groupBy(...).count()``, which Spark runs as a map-side partial aggregate
followed by a shuffle of partial counts, so frequent words never concentrate
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import base_name, code_points, tokens


def explode_tokens(lines: DataFrame, keep=(), line: str = "line", word: str = "word") -> DataFrame:
    """One row per whitespace token, with the ``keep`` columns carried along."""
    return lines.select(*keep, F.explode(tokens(line)).alias(word))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of each whitespace token."""
    return explode_tokens(lines).groupBy("word").agg(F.count("*").alias("n"))


def drop_stop_words(words: DataFrame, stop: DataFrame, column: str = "word",
                    stop_column: str = "word") -> DataFrame:
    """Rows whose ``column`` equals no stop word (exact, case-sensitive).

    The stop list is joined with a left anti join; Spark broadcasts it when its
    measured size is under the broadcast threshold and falls back to a shuffle
    join otherwise, so a long list is still safe.
    """
    stop_keys = stop.select(F.col(stop_column).alias("_stop")).distinct()
    return words.join(stop_keys, words[column] == stop_keys["_stop"], "left_anti")


def word_count_without(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Word count after dropping tokens equal to a stop word.

    Counting first and filtering the (much smaller) counts gives the same
    rows as filtering tokens first.
    """
    return drop_stop_words(word_count(lines), stop)


def case_folded_word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` where each token is lower-cased first (Unicode default mapping)."""
    return (explode_tokens(lines)
            .groupBy(F.lower("word").alias("word"))
            .agg(F.count("*").alias("n")))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """``file_path, word, n``."""
    return (explode_tokens(lines, keep=("file_path",))
            .groupBy("file_path", "word").agg(F.count("*").alias("n")))


def with_doc(lines: DataFrame, path: str = "file_path") -> DataFrame:
    """Add ``doc``, the base name of ``path``."""
    return lines.withColumn("doc", base_name(path))


def term_frequencies(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """``word, doc, n``: occurrences of each token in each document."""
    return (explode_tokens(lines, keep=(doc,))
            .groupBy("word", doc).agg(F.count("*").alias("n")))


def document_frequency(lines: DataFrame, doc: str = "doc") -> DataFrame:
    """``word, df``: number of distinct documents containing each token."""
    return (explode_tokens(lines, keep=(doc,)).distinct()
            .groupBy("word").agg(F.count("*").alias("df")))


def top_by_count(counts: DataFrame, k: int, count: str, ties: list[str]) -> DataFrame:
    """First ``k`` rows by ``count`` descending, ties by ``ties`` ascending, with ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so nothing unbounded reaches
    one task.  The rank is attached to those ``k`` rows only.
    """
    order = [F.col(count).desc()] + [F.col(c).asc() for c in ties]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked


def top_per_group(df: DataFrame, group: list[str], k: int, order: list) -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order``, with ``rank``.

    Spark plans ``rank <= k`` over a window as a per-partition group limit
    before the window sort, so a large group is cut to ``k`` rows early.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))


def tfidf_top_terms(lines: DataFrame, k: int = 10, doc: str = "doc") -> DataFrame:
    """``doc, rank, word, tf, score`` - the ``k`` highest tf * ln(N / df) per document.

    N is the number of documents with at least one token.  Document
    frequencies come from the term-frequency table itself (one row per
    word and document), and N is a scalar subquery over the same table.
    """
    tf = term_frequencies(lines, doc).withColumnRenamed("n", "tf")
    df_ = tf.groupBy("word").agg(F.count("*").alias("df"))
    n_docs = tf.agg(F.countDistinct(doc)).scalar()
    scored = (tf.join(df_, "word")
              .withColumn("score", F.col("tf") * F.log(n_docs / F.col("df"))))
    ranked = top_per_group(scored, [doc], k, [F.col("score").desc(), F.col("word").asc()])
    return ranked.select(doc, "rank", "word", "tf", "score")


def all_words_search(lines: DataFrame, query_words, doc: str = "doc") -> DataFrame:
    """Documents containing every word of ``query_words`` (a set; repeats ignored).

    Only tokens that are query words survive the first filter, so the shuffle
    carries at most one row per (document, query word).
    """
    words = sorted(set(query_words))
    if not words:
        return lines.sparkSession.createDataFrame([], f"{doc} string")
    hits = (explode_tokens(lines, keep=(doc,))
            .where(F.col("word").isin(words))
            .select(doc, "word").distinct())
    return (hits.groupBy(doc).agg(F.count("*").alias("_hits"))
            .where(F.col("_hits") == len(words)).select(doc))


def ranked_search(lines: DataFrame, queries, k: int = 10, doc: str = "doc") -> DataFrame:
    """``query, rank, doc, score``: the ``k`` best documents for each text of ``queries`` by BM25.

    A document scores for every distinct token that it shares with the query,
    more for rare tokens and for tokens that are frequent in a short document.
    Equal scores are ranked by document.  Only tokens of the queries are
    counted; the other tokens just add to a document's length.
    """
    asked = (lines.sparkSession.createDataFrame([(q,) for q in sorted(set(queries))], "query string")
             .select("query", F.explode(F.array_distinct(tokens("query"))).alias("word")))
    lengths = (lines.groupBy(doc).agg(F.sum(F.size(tokens("line"))).alias("_length")).where(F.col("_length") > 0))
    totals = lengths.agg(F.count("*").alias("n"), F.avg("_length").alias("mean"))
    n_docs, mean = totals.select("n").scalar(), totals.select("mean").scalar()
    tf = (explode_tokens(lines, keep=(doc,)).join(asked.select("word").distinct(), "word")
          .groupBy(doc, "word").agg(F.count("*").alias("_tf")))
    rarity = tf.groupBy("word").agg(F.count("*").alias("_df")).select(
        "word", F.log(1 + (n_docs - F.col("_df") + 0.5) / (F.col("_df") + 0.5)).alias("_rarity"))
    weight = 2.2 * F.col("_tf") / (F.col("_tf") + 1.2 * (0.25 + 0.75 * F.col("_length") / mean))
    scored = (tf.join(rarity, "word").join(lengths, doc).join(asked, "word")
              .groupBy("query", doc).agg(F.sum(F.col("_rarity") * weight).alias("score")))
    best = top_per_group(scored, ["query"], k, [F.round("score", 9).desc(), F.col(doc).asc()])
    return best.select("query", "rank", doc, "score")


def token_length_histogram(lines: DataFrame) -> DataFrame:
    """``length, n``: token occurrences per length in code points."""
    return (explode_tokens(lines)
            .groupBy(code_points("word").cast("int").alias("length"))
            .agg(F.count("*").alias("n")))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per ``file_path``: lines, blank lines, tokens, code points and longest line."""
    per_line = lines.select(
        "file_path",
        F.size(tokens("line")).alias("_tokens"),
        code_points("line").alias("_chars"))
    return per_line.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_tokens") == 0).alias("blank_lines"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.sum("_chars").cast("bigint").alias("chars"),
        F.max("_chars").cast("bigint").alias("max_line_chars"))


def document_name_collisions(lines: DataFrame) -> DataFrame:
    """Base names shared by two or more distinct file paths, with those paths."""
    paths = lines.select("file_path").distinct().withColumn("base_name", base_name("file_path"))
    return (paths.groupBy("base_name")
            .agg(F.count("*").alias("n_paths"), F.array_sort(F.collect_list("file_path")).alias("paths"))
            .where(F.col("n_paths") >= 2))
