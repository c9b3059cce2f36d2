"""Edge parsing, adjacency jobs and graph algorithms on small built tables."""

import collections
import itertools
import os

import numpy as np
from tables import lines_of, part_files, write_table

from quarry.operators import graph as gr
from quarry.plans import citations, jobs

EDGE_LINES = ['"FROM","TO"', "1,9", "1,,10", "1,9", ",2,3,", "4, 5", "6,", "", "7,8,9"]


def _edges_table(spark, scratch, lines=EDGE_LINES, repeat=True):
    rows = lines_of("/cit/a-0.txt", "citation_lines", lines)
    if repeat:
        rows.append(rows[1])
    write_table(spark, scratch, "citation_lines", rows)
    write_table(spark, scratch, "stop_words", [("1",), ("car",)])
    return scratch


def test_adjacency_counts_and_rejects(spark, scratch):
    d = _edges_table(spark, scratch)
    adj = {r.src: r.dsts for r in citations.citation_adjacency(spark, d).collect()}
    assert adj == {'"FROM"': ['"TO"'], "1": ["10", "9", "9"], "2": ["3"], "4": [" 5"]}
    c = citations.citation_line_counts(spark, d).first()
    assert (c.total, c.valid, c.bad) == (9, 6, 3)
    rejected = sorted((r.line_no, r.line, r.fields) for r in citations.citation_rejected_lines(spark, d).collect())
    assert rejected == [(7, "6,", 1), (8, "", 0), (9, "7,8,9", 3)]
    kept = {r.src for r in citations.citation_adjacency_without_stop_sources(spark, d).collect()}
    assert kept == {'"FROM"', "2", "4"}


def test_edge_runs_pair_fields_in_turn(spark, scratch):
    d = _edges_table(spark, scratch, ["1,2,3,4", "7,8,9", "", "5,,6"], repeat=False)
    got = sorted((r.line_no, r.pos, r.src, r.dst) for r in citations.citation_edge_runs(spark, d).collect())
    assert got == [(1, 1, "1", "2"), (1, 2, "3", "4"), (4, 1, "5", "6")]


def test_numeric_edges_drop_dirty_lines(spark, scratch):
    d = _edges_table(spark, scratch, ['"CITING","CITED"', " 12 ,34\r", "12,34", "X1,2", "1,2,3", "5,", "7,7"],
                     repeat=False)
    got = sorted(tuple(r) for r in citations.numeric_citation_edges(spark, d).collect())
    assert got == [(7, 7, 1), (12, 34, 2)]


def test_adjacency_job_writes_five_sorted_disjoint_shards(spark, scratch):
    lines = [f"{a},{b}" for a in range(40) for b in range(a % 3 + 1)] + ["bad"]
    d = _edges_table(spark, scratch, lines, repeat=False)
    out = os.path.join(scratch, "adjacency-out")
    report = jobs.citation_adjacency_job(spark, d, out)
    assert (report["total"], report["valid"], report["bad"]) == (len(lines), len(lines) - 1, 1)
    parts = part_files(out)
    assert 1 <= len(parts) <= 5
    keys = [line.split("\t")[0] for lines_ in parts.values() for line in lines_]
    assert sorted(keys) == sorted(str(a) for a in range(40))
    for lines_ in parts.values():
        ks = [line.split("\t")[0] for line in lines_]
        assert ks == sorted(ks)
    assert "2\t0,1,2" in [line for lines_ in parts.values() for line in lines_]


# A small made-up citation graph with a cycle, a self-citation, a repeated
# edge, a dangling vertex and two components.
GRAPH = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "a"), ("a", "b"), ("e", "f"),
         ("g", "e"), ("b", "d"), ("h", "d"), ("h", "b")]


def _graph(spark):
    return spark.createDataFrame(GRAPH, "src string, dst string")


def _brute_pagerank(edges):
    pairs = {(s, d) for s, d in edges if s != d}
    verts = sorted({v for p in pairs for v in p})
    idx = {v: i for i, v in enumerate(verts)}
    out = collections.Counter(s for s, _ in pairs)
    n = len(verts)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        dangling = sum(r[idx[v]] for v in verts if out[v] == 0)
        nr = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for s, d in pairs:
            nr[idx[d]] += 0.85 * r[idx[s]] / out[s]
        r = nr
    return {v: r[idx[v]] for v in verts}


def test_pagerank_matches_power_iteration(spark):
    got = {r.vertex: r.rank for r in gr.pagerank(_graph(spark)).collect()}
    want = _brute_pagerank(GRAPH)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-12
    for v in want:
        assert abs(got[v] - want[v]) < 1e-12


def test_components_reach_and_two_hop(spark):
    comp = {r.vertex: (r.component, r.size) for r in gr.weak_components(_graph(spark)).collect()}
    assert comp["d"] == ("a", 5) and comp["h"] == ("a", 5)
    assert comp["f"] == ("e", 3) and comp["g"] == ("e", 3)
    reach = {r.vertex: (r.reach, r.depth) for r in gr.descendant_counts(_graph(spark)).collect()}
    adj = collections.defaultdict(set)
    for s, d in GRAPH:
        if s != d:
            adj[s].add(d)
    for v in {x for e in GRAPH for x in e}:
        dist, todo = {v: 0}, [v]
        while todo:
            x = todo.pop(0)
            for y in sorted(adj[x]):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    todo.append(y)
        assert reach[v] == (len(dist) - 1, max(dist.values())), v
    two = {r.vertex: (r.direct, r.within_two) for r in gr.two_hop_reach(_graph(spark)).collect()}
    assert two["a"] == (1, 3) and two["h"] == (2, 3) and two["e"] == (1, 1)


def test_co_citation_heavy_and_light_paths_agree(spark):
    sets = {"p": "abcdef", "q": "abcx", "r": "cdy", "s": "aby", "t": "xy"}
    edges = [(s, c) for s, cs in sets.items() for c in cs] + [("p", "p"), ("q", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    counts = collections.Counter()
    for cs in sets.values():
        for a, b in itertools.combinations(sorted(set(cs)), 2):
            counts[(a, b)] += 1
    want = {k: v for k, v in counts.items() if v >= 2}
    for threshold in (1024, 3, 1):
        got = {(r.a, r.b): r.n for r in gr.co_citation_pairs(df, heavy_threshold=threshold).collect()}
        assert got == want, threshold


def test_hits_scores_are_normalised(spark):
    rows = gr.hits(_graph(spark)).collect()
    assert abs(sum(r.hub for r in rows) - 1) < 1e-9
    assert abs(sum(r.authority for r in rows) - 1) < 1e-9
    best = max(rows, key=lambda r: r.authority)
    assert best.vertex in {"b", "d"}


def test_numeric_and_quarantine_jobs(spark, scratch):
    d = _edges_table(spark, scratch, ["1,2", " 3 , 4", "x,5", "6,"], repeat=False)
    out, dropped = os.path.join(scratch, "typed"), os.path.join(scratch, "dropped")
    report = jobs.numeric_citation_edges_job(spark, d, out, dropped)
    assert report["dropped"] == 2
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, 2, 1), (3, 4, 1)]
    q = os.path.join(scratch, "quarantine")
    jobs.citation_rejected_lines_job(spark, d, q)
    assert sorted(sum(part_files(q).values(), [])) == ["6,"]
