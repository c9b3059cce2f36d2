import random

import pytest

from quarry.operators import cycles
from quarry.operators.staging import Stage


def brute_force(edges):
    """Groups by plain search from every vertex."""
    edges = {(a, b) for a, b in edges if a != b}
    ahead = {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for b in ahead.get(todo.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return seen

    reach = {v: reached(v) for e in edges for v in e}
    out = set()
    for v in reach:
        group = {w for w in reach[v] if v in reach[w]}
        if len(group) > 1:
            out.add((v, min(group), len(group), sum(a in group and b in group for a, b in edges)))
    return out


@pytest.mark.parametrize("seed, vertices, edges", [(1, 12, 14), (2, 60, 75), (3, 60, 130), (4, 40, 20)])
def test_groups_match_plain_search(spark, seed, vertices, edges):
    draw = random.Random(seed)
    pairs = [(str(draw.randrange(vertices)), str(draw.randrange(vertices))) for _ in range(edges)]
    pairs += pairs[:5] + [("x", "x"), ("é", "z"), ("z", "é")]
    got = {tuple(r) for r in cycles.cycle_groups(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == brute_force(pairs)
    back = {tuple(r) for r in cycles.cycle_groups(spark.createDataFrame(pairs, "dst string, src string")).collect()}
    assert back == got


def test_long_circle_takes_few_rounds(spark, monkeypatch):
    written = []
    write = Stage.write
    monkeypatch.setattr(Stage, "write", lambda self, df, keep=None: written.append(keep) or write(self, df, keep))
    n = 5000
    circle = [(f"{k:04}", f"{(k + 1) % n:04}") for k in range(n)] + [("0000", "tail"), ("head", "0007")]
    got = cycles.cycle_groups(spark.createDataFrame(circle, "src string, dst string")).collect()
    assert len(got) == n and {tuple(r)[1:] for r in got} == {("0000", n, n)}
    assert len(written) < 60


def test_no_table_of_the_search_is_sent_through_the_driver(spark, monkeypatch):
    plans = []
    write = Stage.write
    monkeypatch.setattr(Stage, "write", lambda self, df, keep=None: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or write(self, df, keep))
    assert len(cycles.cycle_groups(spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")).collect()) == 2
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastExchange" in plan for plan in plans)


def test_no_edges(spark):
    assert cycles.cycle_groups(spark.createDataFrame([], "src string, dst string")).collect() == []
