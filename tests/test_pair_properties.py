"""Pair counting against a brute-force implementation of the splitting rule."""

import collections
import os
import re

from compare import diff, duck
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import pairs as pr
from quarry.plans import corpus
from quarry.sources import tables


def brute_words(line, keep_empty=True):
    cleaned = line.replace(",", "").replace(".", "")
    if not keep_empty:
        return re.findall(r"[A-Za-z0-9_]+", cleaned)
    if cleaned == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", cleaned)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_pairs(files, keep_empty=True):
    counts = collections.Counter()
    for lines in files.values():
        seq = [w for line in lines for w in brute_words(line, keep_empty)]
        counts.update(zip(seq, seq[1:]))
    return counts


# Made-up lines mixing words, punctuation, commas, periods, accents and blanks.
LINE = st.text(alphabet=list("ab Z9_,.!'-é\t "), max_size=12)
FILES = st.dictionaries(st.sampled_from(["/x/a", "/x/b", "/y/a"]), st.lists(LINE, max_size=12), min_size=1)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES, block=st.sampled_from([1, 2, 5, 1 << 16]), keep_empty=st.booleans())
def test_pairs_match_brute_force(spark, files, block, keep_empty):
    rows = [(path, i + 1, text) for path, lines in files.items() for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {(r.first, r.second): r.n for r in
           pr.pair_count(pr.clean_word_sequences(df, keep_empty=keep_empty), block=block).collect()}
    assert got == dict(brute_pairs(files, keep_empty))


def test_small_blocks_on_the_tables(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = tables.corpus_lines(spark, tables_dir)
    got = pr.pair_count(pr.clean_word_sequences(lines), block=7)
    assert diff(got, duck(tables_dir), corpus.PAIR_COUNT_SQL) == ""


def test_results_do_not_depend_on_partitioning(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck(tables_dir)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        for partitions, split in (("1", "134217728"), ("13", "65536")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert diff(corpus.word_count(spark, tables_dir), con, corpus.WORD_COUNT_SQL) == ""
            assert diff(corpus.inverted_index(spark, tables_dir), con, corpus.INVERTED_INDEX_SQL) == ""
            assert diff(corpus.pair_count(spark, tables_dir), con, corpus.PAIR_COUNT_SQL) == ""
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_pairs_of_documents_are_dealt_out_before_they_are_counted(spark):
    """Else each task would hold nearly all pairs that it reads."""
    sequences = spark.createDataFrame([("a", 1, ["x", "y", "x", "y"])], "file_path string, line_no bigint, words array<string>")
    counts = pr.pair_count_per_document(sequences)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
    assert {tuple(r) for r in counts.collect()} == {("a", "x", "y", 2), ("a", "y", "x", 1)}
