"""Estimates, samples, HITS and the forecast against exact or brute-force results."""

import collections
import datetime as dt
import os

import numpy as np
import pytest
from compare import duck

from quarry.operators import graph as gr
from quarry.plans import citations, clients, corpus, weblog


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


def test_distinct_estimates(spark, tables):
    d, con = tables
    words = corpus.approx_distinct_words(spark, d).first()[0]
    exact = con.execute(corpus._SQL_LINES + "SELECT count(DISTINCT word) FROM toks").fetchone()[0]
    assert abs(words - exact) <= 0.02 * exact
    est = citations.approx_distinct_patents(spark, d).first()
    vertices, sources = con.execute(citations._SQL_EDGES + """
        SELECT (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
               count(DISTINCT src) FROM edges""").fetchone()
    assert abs(est.vertices - vertices) <= 0.02 * vertices
    assert abs(est.sources - sources) <= 0.02 * sources
    per_day = {r.day: r.clients for r in weblog.approx_distinct_clients_per_day(spark, d).collect()}
    exact_days = dict(con.execute(weblog._SQL_RECORDS +
                                  "SELECT ts::DATE, count(DISTINCT ip) FROM records WHERE ts IS NOT NULL GROUP BY 1")
                      .fetchall())
    assert set(per_day) == set(exact_days)
    assert all(abs(per_day[k] - v) <= 0.02 * v for k, v in exact_days.items())


def test_frequent_items(spark, tables):
    d, con = tables
    got = {r.ip: r.requests for r in weblog.heavy_hitter_clients(spark, d).collect()}
    exact = dict(con.execute(weblog._SQL_RECORDS + "SELECT ip, count(*) FROM records GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert not {k for k, v in exact.items() if v < 0.009 * n} & set(got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    words = {r.word: r.n for r in corpus.frequent_words_approx(spark, d).collect()}
    exact = dict(con.execute(corpus._SQL_LINES + "SELECT word, count(*) FROM toks GROUP BY 1").fetchall())
    t = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.001 * t} <= set(words)
    assert not {k for k, v in exact.items() if v < 0.0009 * t} & set(words)
    assert all(abs(words[k] - exact[k]) <= 0.0001 * t for k in words)


def test_size_quantiles_rank_error(spark, tables):
    d, con = tables
    sizes = collections.defaultdict(list)
    for p, b in con.execute(weblog._SQL_RECORDS + f"SELECT {weblog._SQL_PATH}, bytes FROM records "
                            "WHERE bytes IS NOT NULL").fetchall():
        if p is not None:
            sizes[p].append(b)
    rows = weblog.approx_size_quantiles_per_path(spark, d).collect()
    assert {r.path for r in rows} == set(sizes)
    for r in rows:
        s = sorted(sizes[r.path])
        m = len(s)
        assert r.requests == m
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert any(abs(k - q * m) <= 0.01 * m + 1 for k in ranks), (r.path, q)


def test_sample_is_a_stable_subset(spark, tables):
    d, _ = tables
    all_keys = {(r.log_file, r.line_no) for r in weblog.records(spark, d).select("log_file", "line_no").collect()}
    first = {(r.log_file, r.line_no) for r in weblog.sampled_log_lines(spark, d).collect()}
    again = {(r.log_file, r.line_no) for r in weblog.sampled_log_lines(spark, d).collect()}
    assert first == again and first <= all_keys
    expected = 0.01 * len(all_keys)
    assert abs(len(first) - expected) <= 5 * expected ** 0.5 + 5


def test_hits_matches_power_iteration(spark, tables):
    d, con = tables
    edges = con.execute(citations._SQL_EDGES + "SELECT DISTINCT src, dst FROM edges WHERE src <> dst").fetchall()
    verts = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(verts)}
    src = np.array([idx[s] for s, _ in edges])
    dst = np.array([idx[t] for _, t in edges])
    hub = np.ones(len(verts))
    for _ in range(100):
        auth = np.bincount(dst, weights=hub[src], minlength=len(verts))
        auth /= auth.sum()
        hub = np.bincount(src, weights=auth[dst], minlength=len(verts))
        hub /= hub.sum()
    got = {r.vertex: (r.hub, r.authority) for r in citations.citation_hits_scores(spark, d).collect()}
    assert set(got) == set(verts)
    assert max(abs(got[v][1] - auth[idx[v]]) for v in verts) < 1e-6
    assert max(abs(got[v][0] - hub[idx[v]]) for v in verts) < 1e-6


def test_forecast_is_the_fading_average_of_each_hour(spark, tables):
    d, con = tables
    rows = con.execute(weblog._SQL_RECORDS + """
        SELECT coalesce(l.location, 'unknown'), ts::DATE, hour(ts), count(*)
        FROM (SELECT *, nullif(regexp_extract(ip, '[^.]+'), '') AS prefix FROM records WHERE ts IS NOT NULL) r
        LEFT JOIN ip_locations l ON r.prefix = l.prefix GROUP BY 1, 2, 3""").fetchall()
    per_day = collections.Counter()
    for _, day, _, n in rows:
        per_day[day] += n
    usual = np.median(np.repeat(list(per_day.values()), list(per_day.values())))
    days = [day for day, n in per_day.items() if n >= usual / 10]
    last = max(days)
    fade = 0.5 ** (1 / clients.HALF_LIFE_DAYS)
    weights = sum(fade ** k for k in range((last - min(days)).days + 1))
    want = collections.defaultdict(float)
    for loc, day, h, n in rows:
        if day <= last:
            want[(loc, h)] += n * fade ** (last - day).days / weights
    forecast = clients.request_volume_forecast(spark, d).collect()
    assert {r.hour.date() for r in forecast} == {last + dt.timedelta(days=1)}
    assert len(forecast) == 24 * len({loc for loc, _, _, _ in rows})
    for r in forecast:
        assert abs(r.forecast_requests - want[r.location, r.hour.hour]) < 1e-6, r


def test_hits_on_tiny_graph_matches(spark):
    df = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "d")], "src string, dst string")
    got = {r.vertex: (round(r.hub, 9), round(r.authority, 9)) for r in gr.hits(df).collect()}
    assert got["b"][1] > got["d"][1] > 0 and got["c"][0] > got["a"][0] > 0
