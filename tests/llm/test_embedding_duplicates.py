import numpy as np
import pytest

from quarry.llm import embedding_duplicates as module

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, bucket string, vector int"


def brute_force(rows, cosine):
    """Links and smallest linked id of each row, comparing all pairs."""
    links, label = [0] * len(rows), [r[0] for r in rows]
    unit = []
    for i, v, g in rows:
        fine = i is not None and g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        unit.append(np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if fine else None)
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if unit[a] is not None and unit[b] is not None
             and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return sorted(((r[0], n, c) for r, n, c in zip(rows, links, label)), key=repr)


@pytest.mark.parametrize("block", [1024, 16])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    draw = np.random.default_rng(3)
    vectors = []
    for spread in (0.0, 0.03, 0.045, 0.06):  # copies, then groups that are linked ever more loosely
        centre = draw.normal(size=48) / 48 ** 0.5
        vectors += [(centre + draw.normal(size=48) * spread).tolist() for _ in range(40)]
    vectors += draw.normal(size=(40, 48)).tolist()
    rows = [(int(i), v, int(i) % 2) for i, v in zip(draw.permutation(len(vectors)), vectors)]
    first = vectors[0]
    rows += [(900, None, 1), (901, first, None), (None, first, 1), (902, [0.0] * 48, 1), (903, [], 1),
             (904, [None, *first[1:]], 1), (905, [float("nan"), *first[1:]], 1), (906, [float("inf"), *first[1:]], 1),
             (907, first[:3], 1), (908, [2 * x for x in first[:3]], 1), (909, [1e-30 * x for x in first], 1), (3, first, 1)]
    got = module.embedding_duplicates(spark.createDataFrame([(*r, "x", "y", 5) for r in rows], SCHEMA)).collect()
    assert sorted(((r.id, r.n_links, r.component_id) for r in got), key=repr) == brute_force(rows, 0.93)
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_pairs_at_the_threshold_meet_however_many_vectors_there_are():
    draw = np.random.default_rng(5)
    a, b = draw.normal(size=(2, 2000, 100))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.93 * a + (1 - 0.93 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1)[:, None]
    for vectors in (1000, 10 ** 6, 10 ** 8):
        tables = module.Tables(vectors, 100, 0.93)
        met = (tables.keys(a)[:, :, None] == tables.keys(b)[:, None]).any(axis=(1, 2))
        assert met.mean() > 0.99


def test_empty_table(spark):
    assert module.embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
