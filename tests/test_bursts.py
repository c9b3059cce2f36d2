import collections
import random

from quarry.streaming import bursts

SCHEMA = bursts.ACCESS_LOG_SCHEMA


def line(client, second):
    """A made-up log line; second 0 is midnight UTC."""
    return f'{client} - - [05/Mar/2026:{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02} +0000] "GET / HTTP/1.1" 200 5'


def test_alerts_do_not_depend_on_order_batches_or_repeats(spark, scratch):
    draw = random.Random(4)
    seconds = [(c, min(int(draw.gauss(3600, 500)), 86399)) for c in ("10.0.0.1", "h") for _ in range(150)]
    seconds += [("late", 299)] * 9 + [("late", 300)] * 12 + [("few", 60)] * 9
    rows = [("log", k, line(c, s)) for k, (c, s) in enumerate(seconds)] + [("log", 9999, "malformed")]
    draw.shuffle(rows)
    source, got = f"{scratch}/in", None
    for k in range(4):  # each call resumes; a quarter of the lines before comes again
        part = rows[k::4] + rows[max(k - 1, 0)::4]
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(source)
        got = bursts.request_burst_alerts_stream(spark, source, f"{scratch}/work", 1)
    windows = collections.defaultdict(list)
    for c, s in seconds:
        windows[c, s // 300 * 300].append(s)
    want = {(c, w, len(t), sorted(t)[9]) for (c, w), t in windows.items() if len(t) >= 10}
    found = got.selectExpr("ip", "unix_seconds(window_start) % 86400", "requests", "unix_seconds(reached_at) % 86400")
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert ("late", 300, 12, 300) in want and not any(c == "few" for c, *_ in want)
