from quarry.llm.source_mix import mix_sources


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full: dict = {}
    while True:
        rate = (sum(sizes.values()) - sum(full.values())) / sum(w for s, w in weight.items() if s not in full)
        over = {s: 3 * sizes[s] for s in names if s not in full and rate * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: full.get(s, rate * weight[s]) for s in names}
        full |= over


def test_mix_meets_its_targets(documents, prose):
    sources = ["big"] * 60 + ["a"] * 3 + ["b"] * 20 + [None] * 12 + ["c"] * 15 + ["big"]
    texts = [prose(k, 100 + 37 * k % 900) for k in range(110)] + [None]
    docs = documents(texts, [*range(109), 5, 6], sources=sources)
    rows = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert len(rows) == len(texts)
    sizes: dict = {}
    for s, t in zip(sources, texts):
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = expected_targets(sizes)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source, size in sizes.items():
        mine = [r for r in rows if r.source_size == size]
        assert abs(mine[0].target - want[source]) < 1e-6 * want[source]
        assert abs(sum(r.taken for r in mine) - want[source]) <= 600


def test_no_documents(documents):
    assert mix_sources(documents([])).count() == 0
    assert [r.taken for r in mix_sources(documents([None, ""])).collect()] == [0, 0]


def test_tiny_sources_meet_their_targets(documents, prose):
    texts = [prose(k, 100 + k) for k in range(60)] + [prose(99, 40_000)]
    rows = mix_sources(documents(texts, sources=[f"s{k:02}" for k in range(61)])).collect()
    assert all(abs(r.taken - r.target) <= 0.15 * r.target for r in rows)
