import os
import random

from quarry.operators import phrases


def plain_search(rows, asked):
    files = {}
    for path, line_no, line in sorted(set(rows)):
        files.setdefault(path, []).extend((w, line_no, k + 1) for k, w in enumerate(line.split()))
    found = set()
    for phrase in asked:
        words = phrase.split()
        for path, seq in files.items():
            for at in range(len(seq) - len(words) + 1 if words else 0):
                if [w for w, _, _ in seq[at:at + len(words)]] == words:
                    found.add((phrase, path, *seq[at][1:]))
    return found


def test_phrases_are_found_as_by_a_plain_scan(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH", 7)
    draw = random.Random(4)
    rows = [(path, n, " ".join(draw.choices(["car", "jeep", "car,", "é"], k=draw.choice([0, 1, 2, 6]))))
            for path in ("a/x", "b/x", "c") for n in (1, 2, 3, 70_000, 140_000, 140_001)]
    asked = ["car", "car car", "car car car", "jeep  é", "car, jeep car", "car car", "", " ", "absent", "car absent"]
    path = os.path.join(scratch, "index")
    phrases.write_phrase_index(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"), path)
    got = [tuple(r) for r in phrases.find_phrases(spark, path, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(rows, asked)
    assert phrases.find_phrases(spark, path, []).collect() == []


def test_places_are_dealt_out_before_they_are_counted(spark, scratch):
    """Else each task would hold nearly all places that it reads."""
    path = os.path.join(scratch, "index")
    phrases.write_phrase_index(spark.createDataFrame([("a", 1, "car car")], "file_path string, line_no bigint, line string"), path)
    plan = phrases.find_phrases(spark, path, ["car car"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
