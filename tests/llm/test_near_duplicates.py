import collections
import re

import pytest

from quarry.llm import near_duplicates as module


def components(rows, size, percent):
    """Smallest linked id of each id, comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.setdefault(i, []).append({tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))})
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and any(
        x and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("block", [1024, 8])
def test_components_match_all_pairs(documents, prose, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", block)
    texts = [None, "", " \n", "one two", "One TWO", "one two three"]
    for family in range(3):
        words = prose(family, 60).split()
        for copy in range(20):  # a chain: each copy differs a little more
            words = [*words[:copy], f"edit{copy}", *words[copy + 1:]] if copy % 3 == 0 else words
            texts.append(" ".join(words).upper() if copy == 5 else " ".join(words))
    rows = [*enumerate(texts), (10, texts[10]), (11, "another text of the same id"), (None, texts[10])]
    got = module.near_duplicates(documents([t for _, t in rows], [i for i, _ in rows]), shingle_words=4).collect()
    want = components([r for r in rows if r[0] is not None], 4, 80)
    assert len(got) == len(rows)
    assert {r.id: r.component_id for r in got if r.id is not None} == want
    assert all(r.kept == (r.id is None or r.id == r.component_id) for r in got)
    assert {r.id: r.n_shingles for r in got if r.id in (0, 1, 2, 3, 5)} == {0: 0, 1: 0, 2: 0, 3: 1, 5: 1}


def test_shared_boilerplate_does_not_keep_documents_together(spark, prose, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 50)
    shared = prose(99, 60)
    texts = [(k, 1, 0, 60, f"{shared} {prose(k, 60)}") for k in range(200)] + [(300, 1, 1, 60, f"{shared} {prose(7, 60)} end")]
    large = spark.createDataFrame([(i, g, b + i % 4, n, t) for i, g, b, n, t in texts],
                                  "id bigint, group bigint, block int, n bigint, text string")
    left = {r.id: r.group for r in module._split_groups(large, module.Stage(spark, "split-test"), 5, 80).collect()}
    assert left[7] == left[300]
    assert len(left) < 40 and max(collections.Counter(left.values()).values()) < 8
