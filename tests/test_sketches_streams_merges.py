"""Estimator bounds, restartable streams and idempotent upserts."""

import collections
import os
import random

from pyspark.sql import functions as F
from tables import SCHEMAS, lines_of

from quarry.operators import sketches as sk
from quarry.plans import merges
from quarry.streaming import jobs as streams


def _skewed(spark, n=20000, seed=3):
    rng = random.Random(seed)
    items = [f"w{min(int(rng.paretovariate(1.1)), 5000)}" for _ in range(n)]
    return items, spark.createDataFrame([(x,) for x in items], "word string").repartition(7)


def test_misra_gries_error_bound(spark):
    items, df = _skewed(spark)
    exact = collections.Counter(items)
    k = 50
    got = {r.item: r["count"] for r in sk.frequent_items(df, "word", k).collect()}
    bound = len(items) / (k + 1)
    assert len(got) <= k
    for w, f in exact.items():
        est = got.get(w, 0)
        assert f - bound <= est <= f
        if f > bound:
            assert w in got


def test_heavy_hitters_report_and_exclude(spark):
    items, df = _skewed(spark)
    exact = collections.Counter(items)
    n = len(items)
    got = {r.word: r.estimate for r in sk.heavy_hitters(df, "word", 0.01, 0.009, 2000).collect()}
    assert {w for w, f in exact.items() if f >= 0.01 * n} <= set(got)
    assert not {w for w, f in exact.items() if f < 0.009 * n} & set(got)
    assert all(abs(got[w] - exact[w]) <= 0.001 * n for w in got)


def test_approx_distinct_is_close(spark):
    items, df = _skewed(spark)
    est = df.agg(sk.approx_distinct("word")).first()[0]
    assert abs(est - len(set(items))) <= 0.02 * len(set(items))


def _deliver(spark, landing, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(landing)


def test_word_count_stream_survives_restart_and_redelivery(spark, scratch):
    rows = lines_of("/c/a.txt", "corpus_lines", ["a b a", "b c", "", "c c c"]) + \
        lines_of("/c/b.txt", "corpus_lines", ["a", "z z"])
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _deliver(spark, landing, rows[:3] + rows[:1], SCHEMAS["corpus_lines"])
    first = {r.word: r.n for r in streams.word_count_stream(spark, landing, work, 1).collect()}
    assert first == {"a": 2, "b": 2, "c": 1}
    _deliver(spark, landing, rows[2:] + rows[:2], SCHEMAS["corpus_lines"])
    final = {r.word: r.n for r in streams.word_count_stream(spark, landing, work, 1).collect()}
    assert final == {"a": 3, "b": 2, "c": 4, "z": 2}
    again = {r.word: r.n for r in streams.word_count_stream(spark, landing, work).collect()}
    assert again == final


def test_client_bytes_stream_counts_lines(spark, scratch):
    # Made-up log lines, one malformed.
    log = ['1.1.1.1 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10',
           '1.1.1.1 - - [01/Mar/2026:10:00:05 +0000] "GET /a HTTP/1.1" 200 -',
           '2.2.2.2 - - [01/Mar/2026:10:00:09 +0000] "GET / HTTP/1.1" 404 5',
           "garbage"]
    rows = lines_of("/log/s-0/a", "access_log_lines", log)
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    _deliver(spark, landing, rows[:2], SCHEMAS["access_log_lines"])
    streams.client_bytes_stream(spark, landing, work)
    _deliver(spark, landing, rows, SCHEMAS["access_log_lines"])
    got = {r.ip: (r.total_bytes, r.lines) for r in streams.client_bytes_stream(spark, landing, work).collect()}
    assert got == {"1.1.1.1": (10, 1), "2.2.2.2": (5, 1)}
    c = streams.line_counters(spark, work).first()
    assert (c.valid, c.bad) == (2, 2)


def test_upserts_are_idempotent(spark, scratch):
    first = spark.createDataFrame(lines_of("/cit/a-0.txt", "citation_lines", ["1,2", "1,3", "x"]),
                                  SCHEMAS["citation_lines"])
    batch = spark.createDataFrame(lines_of("/cit/a-1.txt", "citation_lines", ["1,2", "4,5"]),
                                  SCHEMAS["citation_lines"])
    root = os.path.join(scratch, "adjacency")
    merges.upsert_citation_adjacency(spark, root, first)
    once = {r.src: r.dsts for r in merges.upsert_citation_adjacency(spark, root, batch).collect()}
    twice = {r.src: r.dsts for r in merges.upsert_citation_adjacency(spark, root, batch).collect()}
    assert once == twice == {"1": ["2", "2", "3"], "4": ["5"]}

    docs = spark.createDataFrame(lines_of("/d/doc1", "corpus_lines", ["a b"]), SCHEMAS["corpus_lines"])
    more = spark.createDataFrame(lines_of("/e/other", "corpus_lines", ["b c"]), SCHEMAS["corpus_lines"])
    root = os.path.join(scratch, "index")
    merges.upsert_inverted_index(spark, root, docs)
    merges.upsert_inverted_index(spark, root, more)
    index = {r.word: r.docs for r in merges.upsert_inverted_index(spark, root, more).collect()}
    assert index == {"a": ["doc1"], "b": ["doc1", "other"], "c": ["other"]}

    log = spark.createDataFrame(lines_of("/log/s-1/a", "access_log_lines", [
        '9.9.9.9 - - [01/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 7']), SCHEMAS["access_log_lines"])
    root = os.path.join(scratch, "totals")
    merges.upsert_client_totals(spark, root, log)
    totals = merges.upsert_client_totals(spark, root, log).collect()
    assert [(r.ip, r.total_bytes, r.lines) for r in totals] == [("9.9.9.9", 7, 1)]
    assert merges.client_totals_table(spark, root).version() == 2
    assert merges.client_totals_table(spark, root).ledger().where(F.col("line_no") == 1).count() == 1
