"""Queries over the plain-text corpus (``corpus_lines``).

Every query takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame.  A line is a distinct ``(file_path, line_no)``;
repeated deliveries of a line count once.  A document is the base name of
``file_path`` unless a query says it keeps full paths apart.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators import pairs as pr
from quarry.operators import phrases as ph
from quarry.operators import sketches as sk
from quarry.operators import text as tx
from quarry.operators.staging import Stage
from quarry.sources import tables

# Distinct corpus lines and whitespace tokens, shared by the SQL statements.
_SQL_LINES = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM corpus_lines),
toks AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS doc, t.word
  FROM lines, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS t(word)
)
"""


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.corpus_lines(spark, tables_dir)


def corpus_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.with_doc(corpus(spark, tables_dir))


def delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines as delivered, repeats included, for results that repeats do not change."""
    return tables.read_table(spark, tables_dir, "corpus_lines").select("file_path", "line_no", "line")


# --- word counts ---------------------------------------------------------------

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace token: ``word, n``."""
    return tx.word_count(corpus(spark, tables_dir))


WORD_COUNT_SQL = _SQL_LINES + "SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word"


def word_count_without_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count without tokens equal to a stop word (exact match)."""
    return tx.word_count_without(corpus(spark, tables_dir), tables.stop_words(spark, tables_dir))


WORD_COUNT_WITHOUT_STOP_WORDS_SQL = _SQL_LINES + """
SELECT word, count(*)::BIGINT AS n FROM toks
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY word"""


def case_folded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count with tokens lower-cased first."""
    return tx.case_folded_word_count(corpus(spark, tables_dir))


# DuckDB lowers U+0130 (capital I with dot) to a plain 'i'; the Unicode default
# mapping, which Spark applies, gives 'i' followed by U+0307 (combining dot).
CASE_FOLDED_WORD_COUNT_SQL = _SQL_LINES + """
SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*)::BIGINT AS n FROM toks GROUP BY 1"""


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per full file path."""
    return tx.word_count_per_file(corpus(spark, tables_dir))


WORD_COUNT_PER_FILE_SQL = _SQL_LINES + "SELECT file_path, word, count(*)::BIGINT AS n FROM toks GROUP BY 1, 2"


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word."""
    counts = tx.word_count(corpus(spark, tables_dir))
    return tx.top_by_count(counts, k, "n", ["word"]).select("rank", "word", "n")


TOP_WORDS_SQL = _SQL_LINES + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n
  FROM (SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word)) WHERE rank <= 100"""


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per length in code points."""
    return tx.token_length_histogram(corpus(spark, tables_dir))


TOKEN_LENGTH_HISTOGRAM_SQL = _SQL_LINES + "SELECT length(word)::INT AS length, count(*)::BIGINT AS n FROM toks GROUP BY 1"


def file_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, characters, longest line."""
    return tx.file_line_stats(corpus(spark, tables_dir))


FILE_LINE_STATS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM corpus_lines),
per AS (SELECT file_path, len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS t, length(line) AS c FROM lines)
SELECT file_path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE t = 0)::BIGINT AS blank_lines,
  sum(t)::BIGINT AS tokens, sum(c)::BIGINT AS chars, max(c)::BIGINT AS max_line_chars
FROM per GROUP BY file_path"""


def document_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several file paths."""
    return tx.document_name_collisions(tables.read_table(spark, tables_dir, "corpus_lines"))


DOCUMENT_NAME_COLLISIONS_SQL = """
WITH p AS (SELECT DISTINCT file_path, regexp_extract(file_path, '[^/]*$') AS base_name FROM corpus_lines)
SELECT base_name, count(*)::BIGINT AS n_paths, list_sort(list(file_path)) AS paths
FROM p GROUP BY base_name HAVING count(*) >= 2"""


# --- inverted indexes ----------------------------------------------------------

def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word to the sorted set of document names containing it: ``word, docs``."""
    return ix.inverted_index(tx.with_doc(delivered(spark, tables_dir)), "doc", "docs")


INVERTED_INDEX_SQL = _SQL_LINES + "SELECT word, list_sort(list(DISTINCT doc)) AS docs FROM toks GROUP BY word"


def inverted_index_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word to the sorted set of full file paths containing it: ``word, paths``."""
    return ix.inverted_index(delivered(spark, tables_dir), "file_path", "paths")


INVERTED_INDEX_BY_PATH_SQL = _SQL_LINES + "SELECT word, list_sort(list(DISTINCT file_path)) AS paths FROM toks GROUP BY word"


def inverted_index_with_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with occurrence counts: ``word, doc, n``."""
    return tx.term_frequencies(corpus_docs(spark, tables_dir), "doc")


INVERTED_INDEX_WITH_FREQUENCY_SQL = _SQL_LINES + "SELECT word, doc, count(*)::BIGINT AS n FROM toks GROUP BY 1, 2"


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct documents containing each token: ``word, df``."""
    return tx.document_frequency(tx.with_doc(delivered(spark, tables_dir)), "doc")


DOCUMENT_FREQUENCY_SQL = _SQL_LINES + "SELECT word, count(DISTINCT doc)::BIGINT AS df FROM toks GROUP BY word"


SEARCH_WORDS = ("car", "jeep")


def all_words_search(spark: SparkSession, tables_dir: str, words=SEARCH_WORDS) -> DataFrame:
    """Documents containing every one of ``words`` (exact tokens)."""
    return tx.all_words_search(tx.with_doc(delivered(spark, tables_dir)), words, "doc")


ALL_WORDS_SEARCH_SQL = _SQL_LINES + """
SELECT doc FROM toks WHERE word IN ('car', 'jeep') GROUP BY doc HAVING count(DISTINCT word) = 2"""


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten highest tf * ln(N / df) tokens per document."""
    return tx.tfidf_top_terms(corpus_docs(spark, tables_dir), k, "doc")


TFIDF_TOP_TERMS_SQL = _SQL_LINES + """,
tf AS (SELECT doc, word, count(*)::BIGINT AS tf FROM toks GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT doc) AS n FROM tf),
s AS (SELECT doc, word, tf, tf * ln(n.n / df.df) AS score FROM tf JOIN df USING (word), n)
SELECT * FROM (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY score DESC, word)::INT AS rank,
  word, tf, score FROM s) WHERE rank <= 10"""


SEARCH_TEXTS = ("car jeep suv", "the car", "Car of 3.14")


def ranked_document_search(spark: SparkSession, tables_dir: str, queries=SEARCH_TEXTS) -> DataFrame:
    """The ten best matching documents for each of a batch of free-text queries."""
    return tx.ranked_search(corpus_docs(spark, tables_dir), queries)


RANKED_DOCUMENT_SEARCH_SQL = _SQL_LINES + """,
tf AS (SELECT doc, word, count(*) AS tf FROM toks GROUP BY 1, 2),
l AS (SELECT doc, sum(tf) AS len FROM tf GROUP BY doc),
n AS (SELECT count(*) AS n, avg(len) AS mean FROM l),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
q AS (SELECT query, unnest(string_split(query, ' ')) AS word
      FROM (VALUES ('car jeep suv'), ('the car'), ('Car of 3.14')) v(query)),
s AS (SELECT query, doc, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / mean))) AS score
      FROM q JOIN tf USING (word) JOIN df USING (word) JOIN l USING (doc), n GROUP BY 1, 2)
SELECT * FROM (SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, doc)::INT AS rank,
  doc, score FROM s) WHERE rank <= 10"""


# --- cleaned words and pairs ---------------------------------------------------

def clean_word_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned word array of every line: ``file_path, line_no, words``."""
    return pr.clean_word_sequences(corpus(spark, tables_dir))


_SQL_WORDS = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM corpus_lines),
c AS (SELECT file_path, line_no, replace(replace(line, ',', ''), '.', '') AS c FROM lines),
w AS (SELECT file_path, line_no, c, regexp_extract_all(c, '[A-Za-z0-9_]+') AS w FROM c),
seq AS (SELECT file_path, line_no, CASE WHEN c = '' THEN [''::VARCHAR]
        WHEN len(w) > 0 AND NOT regexp_matches(c, '^[A-Za-z0-9_]') THEN list_concat([''::VARCHAR], w)
        ELSE w END AS words FROM w)
"""

CLEAN_WORD_SEQUENCES_SQL = _SQL_WORDS + "SELECT file_path, line_no, words FROM seq"

_SQL_PAIRS = _SQL_WORDS + """,
pos AS (SELECT file_path, line_no, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM seq),
pairs AS (SELECT lag(word) OVER (PARTITION BY file_path ORDER BY line_no, i) AS first, word AS second FROM pos),
counts AS (SELECT first, second, count(*)::BIGINT AS n FROM pairs WHERE first IS NOT NULL GROUP BY 1, 2)
"""


def pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered adjacent cleaned-word pairs per file, across lines: ``first, second, n``."""
    return pr.pair_count(pr.clean_word_sequences(corpus(spark, tables_dir)))


PAIR_COUNT_SQL = _SQL_PAIRS + "SELECT * FROM counts"


def pair_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent cleaned-word pair counts per full file path: ``file_path, first, second, n``."""
    return pr.pair_count_per_document(pr.clean_word_sequences(corpus(spark, tables_dir)))


PAIR_COUNT_PER_FILE_SQL = _SQL_WORDS + """,
pos AS (SELECT file_path, line_no, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM seq),
pairs AS (SELECT file_path, lag(word) OVER (PARTITION BY file_path ORDER BY line_no, i) AS first,
  word AS second FROM pos)
SELECT file_path, first, second, count(*)::BIGINT AS n FROM pairs WHERE first IS NOT NULL GROUP BY 1, 2, 3"""


def pair_count_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts without the empty words of the splitting rule."""
    return pr.pair_count(pr.clean_word_sequences(corpus(spark, tables_dir), keep_empty=False))


PAIR_COUNT_NONEMPTY_SQL = _SQL_WORDS.replace("seq AS (SELECT file_path, line_no, CASE", "seq0 AS (SELECT file_path, line_no, CASE") + """,
seq AS (SELECT file_path, line_no, w AS words FROM w),
pos AS (SELECT file_path, line_no, generate_subscripts(words, 1) AS i, unnest(words) AS word FROM seq),
pairs AS (SELECT lag(word) OVER (PARTITION BY file_path ORDER BY line_no, i) AS first, word AS second FROM pos)
SELECT first, second, count(*)::BIGINT AS n FROM pairs WHERE first IS NOT NULL GROUP BY 1, 2"""


def top_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent adjacent pairs, ties by first then second."""
    counts = pair_count(spark, tables_dir)
    return tx.top_by_count(counts, k, "n", ["first", "second"]).select("rank", "first", "second", "n")


TOP_PAIRS_SQL = _SQL_PAIRS + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, first, second)::INT AS rank, first, second, n
  FROM counts) WHERE rank <= 100"""


def next_word_top3(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each word, its ``k`` most frequent followers: ``first, rank, second, n``."""
    counts = pair_count(spark, tables_dir)
    ranked = tx.top_per_group(counts, ["first"], k, [F.col("n").desc(), F.col("second").asc()])
    return ranked.select("first", "rank", "second", "n")


NEXT_WORD_TOP3_SQL = _SQL_PAIRS + """
SELECT * FROM (SELECT first, row_number() OVER (PARTITION BY first ORDER BY n DESC, second)::INT AS rank,
  second, n FROM counts) WHERE rank <= 3"""


def bigram_conditional_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's share of its first word's successors: ``first, second, n, p``."""
    return pr.bigram_conditional_probability(pair_count(spark, tables_dir))


BIGRAM_CONDITIONAL_PROBABILITY_SQL = _SQL_PAIRS + """
SELECT first, second, n, n / sum(n) OVER (PARTITION BY first) AS p FROM counts"""


# --- bounded-memory estimates ---------------------------------------------------

def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++)."""
    return tx.explode_tokens(delivered(spark, tables_dir)).agg(sk.approx_distinct("word").alias("words"))


FREQUENT_SHARE = 0.001
FREQUENT_BELOW = 0.0009
FREQUENT_COUNTERS = 100_000


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with estimated counts."""
    words = tx.explode_tokens(corpus(spark, tables_dir))
    hits = sk.heavy_hitters(words, "word", FREQUENT_SHARE, FREQUENT_BELOW, FREQUENT_COUNTERS)
    return hits.select("word", F.col("estimate").alias("n"))


# --- phrases -----------------------------------------------------------------

PHRASES = ("end of section", "the car", "car car", "car jeep")


def phrase_search(spark: SparkSession, tables_dir: str, phrases=PHRASES) -> DataFrame:
    """Every place where one of ``phrases`` stands word for word, by an index of word positions written first."""
    index = f"{Stage(spark, 'phrase-index').root}/index"
    ph.write_phrase_index(corpus(spark, tables_dir), index)
    return ph.find_phrases(spark, index, phrases)


PHRASE_SEARCH_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no,
                 regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS words FROM corpus_lines),
toks AS (SELECT file_path, line_no, unnest(words) AS a, generate_subscripts(words, 1)::BIGINT AS pos FROM lines),
runs AS (SELECT *, lead(a) OVER w AS b, lead(a, 2) OVER w AS c FROM toks
         WINDOW w AS (PARTITION BY file_path ORDER BY line_no, pos))
SELECT 'end of section' AS phrase, file_path, line_no, pos FROM runs WHERE a = 'end' AND b = 'of' AND c = 'section'
UNION ALL SELECT a || ' ' || b, file_path, line_no, pos FROM runs
WHERE (a, b) IN (('the', 'car'), ('car', 'car'), ('car', 'jeep'))"""
