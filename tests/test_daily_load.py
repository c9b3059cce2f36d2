"""Loads of small deliveries; the log lines are made up for the test."""

import os

from quarry.plans import daily


def line(day, path="/a"):
    return f'10.0.0.1 - - [{day:02}/Mar/2024:10:00:00 +0000] "GET {path} HTTP/1.1" 200 5'


def load(spark, root, name, rows):
    daily.load_delivery(spark, root, name, spark.createDataFrame(rows, "log_file string, line_no bigint, line string"))


def files(root, day):
    folder = os.path.join(root, "records", f"day=2024-03-{day:02}")
    return {(os.path.join(at, n), os.stat(os.path.join(at, n)).st_mtime_ns) for at, _, names in os.walk(folder) for n in names}


def report(spark, root):
    return {(r.delivery, r.outcome, str(r.day), r.lines) for r in daily.load_report(spark, root).collect()}


def test_loads_touch_only_their_days_and_can_be_repeated(spark, scratch):
    root = os.path.join(scratch, "table")
    first = [("f", 1, line(1)), ("f", 1, line(1)), ("f", 2, line(2)), ("f", 3, "broken"), ("f", 4, line(31).replace("Mar", "Feb"))]
    second = [("g", 1, line(2, "/late")), ("g", 2, line(3)), ("f", 2, line(2)), ("f", 3, "broken")]
    load(spark, root, "one", first)
    untouched = files(root, 1)
    load(spark, root, "", second)
    want = {("one", "loaded", "2024-03-01", 1), ("one", "loaded", "2024-03-02", 1), ("one", "loaded", "None", 1),
            ("one", "rejected", "None", 1), ("", "loaded", "2024-03-02", 1), ("", "loaded", "2024-03-03", 1)}
    assert untouched and files(root, 1) == untouched
    assert report(spark, root) == want
    table = sorted(map(str, daily.loaded_records(spark, root).collect()))
    load(spark, root, "", second)
    load(spark, root, "one", first)
    load(spark, root, "none", [("h", 1, "broken too")][:0])
    assert report(spark, root) == want
    assert sorted(map(str, daily.loaded_records(spark, root).collect())) == table and len(table) == 5
