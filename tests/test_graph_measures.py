"""Components, core numbers and influence against plain searches on random graphs."""

import random

import pytest

from quarry.operators import cores, graph
from quarry.operators.staging import Stage

GRAPHS = [(1, 12, 14), (2, 80, 60), (3, 60, 300)]


def random_edges(seed, vertices, edges):
    draw = random.Random(seed)
    pairs = [(str(draw.randrange(vertices)), str(draw.randrange(vertices))) for _ in range(edges)]
    return pairs + pairs[:5] + [("x", "x"), ("é", "z"), ("z", "é")]


def reached(start, ahead):
    seen, todo = {start}, [start]
    while todo:
        for b in ahead.get(todo.pop(), ()):
            if b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def neighbours(pairs):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    return near


def peeled(pairs):
    near = neighbours([p for p in pairs if p[0] != p[1]])
    core, k = {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[v]))
        core[v] = k
        for w in near.pop(v):
            near[w].discard(v)
    return core


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    write = Stage.write
    monkeypatch.setattr(Stage, "write", lambda self, df, keep=None: written.append(keep) or write(self, df, keep))
    names = list(range(5000))
    random.Random(5).shuffle(names)
    chains = [(k, k + 1) for k in range(10_000, 15_000)] + list(zip(names, names[1:]))
    got = graph.component_labels(spark.createDataFrame(chains, "src bigint, dst bigint")).collect()
    assert {(r.vertex, r.label) for r in got} == {(k, 10_000) for k in range(10_000, 15_001)} | {(k, 0) for k in names}
    assert len(written) < 60


def test_core_numbers_look_at_falling_vertices_only(spark, monkeypatch):
    """A chain is peeled off from its ends in many rounds, while a dense group beside it has come to rest."""
    looked_at = []
    lowered = cores._lowered
    monkeypatch.setattr(cores, "_lowered", lambda links, some, *rest: looked_at.append(some.count()) or lowered(links, some, *rest))
    dense = [(f"d{a}", f"d{b}") for a in range(40) for b in range(a)]
    chain = [(f"c{k}", f"c{k + 1}") for k in range(12)]
    got = dict(map(tuple, cores.core_numbers(spark.createDataFrame(dense + chain, "src string, dst string")).collect()))
    assert got == {f"d{k}": 39 for k in range(40)} | {f"c{k}": 1 for k in range(13)}
    assert len(looked_at) > 5 and sum(looked_at) < 2 * len(got)


def descendants(pairs):
    ahead, found = {v: set() for p in pairs for v in p}, {}
    for a, b in pairs:
        ahead[a].add(b)
    for v in ahead:
        steps, todo = {v: 0}, [v]
        for a in todo:
            for b in ahead[a] - steps.keys():
                steps[b] = steps[a] + 1
                todo.append(b)
        found[v] = (len(steps) - 1, max(steps.values()))
    return found


def test_descendants_match_plain_searches(spark, monkeypatch):
    """Two separate parts; from one far vertex at first, searches must go on."""
    monkeypatch.setattr(graph, "FARTHEST", 1)
    pairs = [(side + a, side + b) for side, seed in (("l", 7), ("r", 8)) for a, b in random_edges(seed, 20, 30)]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.vertex: (r.reach, r.depth) for r in graph.descendant_counts(edges).collect()}
    assert got == descendants(pairs)
    assert graph.descendant_counts(edges.limit(0)).collect() == []


def test_descendants_are_counted_without_listing_all_pairs(spark, monkeypatch):
    draw = random.Random(9)
    pairs = [(str(draw.randrange(600)), str(int(600 * draw.random() ** 3))) for _ in range(3000)]
    pairs += [("0", str(k)) for k in range(0, 600, 4)]
    largest = []
    write = Stage.write

    def measured(self, df, keep=None):
        table = write(self, df, keep)
        if "origin" in table.columns:
            largest.append(table.count())
        return table

    monkeypatch.setattr(Stage, "write", measured)
    got = {r.vertex: (r.reach, r.depth) for r in graph.descendant_counts(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == descendants(pairs)
    assert max(largest) < 10_000 < 200_000 < sum(reach for reach, _ in got.values())
