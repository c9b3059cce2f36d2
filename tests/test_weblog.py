"""Access-log parsing, totals, shards and ordering on small built tables."""

import datetime as dt
import os

from tables import lines_of, part_files, write_table
from tables import read_text_parts as read_lines

from quarry.functions.hashing import java_hash_shard
from quarry.plans import jobs, weblog
from quarry.sources import sinks

# Made-up access-log lines: valid, size '-', combined format, junk, an
# impossible date and a size beyond 32 bits.
LOG = [
    '10.0.0.1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 1000',
    '10.0.0.1 - u1 [01/Aug/1995:00:00:02 -0400] "GET /b HTTP/1.0" 404 50',
    '192.168.0.1 - - [02/Jul/1995:10:00:00 +0000] "POST /c HTTP/1.0" 500 7',
    '10.0.0.2 - - [02/Jul/1995:10:00:00 +0000] "GET /d HTTP/1.0" 304 -',
    '10.0.0.2 - - [02/Jul/1995:10:00:00 +0000] "GET /e HTTP/1.0" 200 5 "ref" "agent"',
    "junk",
    '::1 - - [junk +0000] "GET /big HTTP/1.0" 200 3000000000',
]


def _log_table(spark, scratch, lines=LOG):
    rows = lines_of("/var/log/s-0/access.log", "access_log_lines", lines)
    rows.append(rows[0])
    write_table(spark, scratch, "access_log_lines", rows)
    write_table(spark, scratch, "ip_locations", [("10", "campus"), ("192", None), ("16", "annex")])
    return scratch


def test_parse_totals_and_counts(spark, scratch):
    d = _log_table(spark, scratch)
    recs = {r.line_no: r for r in weblog.parsed_access_log(spark, d).collect()}
    assert sorted(recs) == [1, 2, 3, 7]
    assert recs[1].ts == dt.datetime(1995, 7, 1, 4, 0, 1) or recs[1].ts.utcoffset() is not None
    assert recs[7].ts is None and recs[7].bytes == 3000000000
    totals = {r.ip: (r.total_bytes, r.shard) for r in weblog.log_bytes_per_client(spark, d, 3).collect()}
    assert totals == {"10.0.0.1": (1050, 1), "192.168.0.1": (7, 0), "::1": (3000000000, 0)}
    sums = {r.ip: (r.status_sum, r.lines) for r in weblog.log_status_sum_per_client(spark, d).collect()}
    assert sums == {"10.0.0.1": (604, 2), "192.168.0.1": (500, 1), "::1": (200, 1)}
    c = weblog.log_line_counts(spark, d).first()
    assert (c.total, c.valid, c.bad, c.repeats) == (7, 4, 3, 1)
    assert sorted(r.line_no for r in weblog.log_rejected_lines(spark, d).collect()) == [4, 5, 6]
    dup = weblog.duplicate_log_deliveries(spark, d).collect()
    assert [(r.line_no, r.copies) for r in dup] == [(1, 2)]


def test_java_hash_shards(spark):
    # Expected values follow String.hashCode: "10" -> 1567, "192" -> 48906, "a" -> 97.
    df = spark.createDataFrame([("10",), ("192",), ("a",), (None,), ("",), ("é",)], "t string")
    got = [r[0] for r in df.select(java_hash_shard("t", 1000)).collect()]
    assert got == [567, 906, 97, 0, 0, 233]


def test_lenient_parse_keeps_combined_and_dash(spark, scratch):
    d = _log_table(spark, scratch)
    rows = {r.line_no: r for r in weblog.lenient_access_log_parse(spark, d).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7]
    assert rows[4].bytes is None and rows[4].referrer is None
    assert (rows[5].referrer, rows[5].agent) == ("ref", "agent")
    assert rows[2].user == "u1" and rows[1].user is None


def test_location_and_ordering(spark, scratch):
    d = _log_table(spark, scratch)
    loc = {r.line_no: (r.prefix, r.location) for r in weblog.log_records_with_location(spark, d).collect()}
    assert loc == {1: ("10", "campus"), 2: ("10", "campus"), 3: ("192", None), 7: ("::1", None)}
    text_order = [(r.seq, r.line_no) for r in weblog.log_records_sorted(spark, d).orderBy("seq").collect()]
    assert text_order == [(1, 2), (2, 1), (3, 3), (4, 7)]
    time_order = [(r.seq, r.line_no) for r in weblog.log_records_chronological(spark, d).orderBy("seq").collect()]
    assert time_order == [(1, 1), (2, 2), (3, 3), (4, 7)]


def test_sessions_and_late_lines(spark, scratch):
    t = ["01/Mar/2026:10:00:00 +0000", "01/Mar/2026:10:30:00 +0000", "01/Mar/2026:11:00:01 +0000",
         "01/Mar/2026:09:00:00 +0000", "01/Mar/2026:11:00:01 +0000"]
    lines = [f'1.2.3.4 - - [{x}] "GET / HTTP/1.1" 200 10' for x in t]
    d = _log_table(spark, scratch, lines)
    sessions = sorted((r.session_start.hour, r.session_start.minute, r.requests, r.bytes)
                      for r in weblog.client_sessions(spark, d).collect())
    assert sessions == [(9, 0, 1, 10), (10, 0, 2, 20), (11, 0, 2, 20)]
    late = [(r.line_no, r.lag_seconds) for r in weblog.late_log_lines(spark, d).collect()]
    assert late == [(4, 7201)]


def test_log_job_writes_shard_files(spark, scratch):
    d = _log_table(spark, scratch)
    out = os.path.join(scratch, "totals-out")
    report = jobs.log_bytes_per_client_job(spark, d, out, shards=3)
    assert (report["total"], report["valid"], report["bad"]) == (7, 4, 3)
    parts = part_files(out)
    by_file = {name.split("-")[1]: lines for name, lines in parts.items()}
    assert by_file["00000"] == ["192.168.0.1\t7", "::1\t3000000000"]
    assert by_file["00001"] == ["10.0.0.1\t1050"]


def test_sequence_file_round_trip(spark, scratch):
    d = _log_table(spark, scratch)
    out = os.path.join(scratch, "seq-out")
    jobs.client_totals_sequence_file_job(spark, d, out)
    jobs.client_totals_sequence_file_job(spark, d, out)
    back = {r.key: r.value for r in sinks.read_sequence_file(spark, out).collect()}
    assert back == {"10.0.0.1": "1050", "192.168.0.1": "7", "::1": "3000000000"}
    try:
        jobs.client_totals_sequence_file_job(spark, d, os.path.join(d, "access_log_lines.parquet"))
    except ValueError:
        return
    raise AssertionError("writing over the input must be refused")


def test_traffic_aggregates(spark, scratch):
    d = _log_table(spark, scratch)
    status = {r.status: (r.requests, r.bytes) for r in weblog.status_code_counts(spark, d).collect()}
    assert status == {200: (2, 3000001000), 404: (1, 50), 500: (1, 7)}
    methods = {r.method: r.requests for r in weblog.request_method_counts(spark, d).collect()}
    assert methods == {"GET": 3, "POST": 1}
    hourly = {r.hour: (r.requests, r.errors, r.clients) for r in weblog.hourly_traffic(spark, d).collect()}
    assert sum(v[0] for v in hourly.values()) == 3
    by_loc = {r.location: r.requests for r in weblog.traffic_by_location(spark, d).collect()}
    assert by_loc == {"campus": 2, None: 2}


def test_groups_survive_line_breaks_and_quotes(spark, scratch):
    # Made-up lines: a line break as the timestamp's whitespace, a quote in
    # the client field, and a line break inside a quoted referrer.
    lines = ['10.0.0.9 - - [02/Jul/1995:10:00:00\n+0000] "GET /x HTTP/1.0" 200 3',
             'a"b - - [02/Jul/1995:10:00:00 +0000] "GET /"q" HTTP/1.0" 200 4',
             '10.0.0.8 - - [02/Jul/1995:10:00:00 +0000] "GET /y HTTP/1.0" 200 5 "\nref" "ag"']
    d = _log_table(spark, scratch, lines)
    recs = {r.line_no: r for r in weblog.parsed_access_log(spark, d).collect()}
    assert sorted(recs) == [1, 2]
    assert recs[1].ts_raw == "02/Jul/1995:10:00:00\n+0000" and recs[1].bytes == 3
    assert (recs[2].ip, recs[2].request, recs[2].bytes) == ('a"b', 'GET /"q" HTTP/1.0', 4)
    lenient = {r.line_no: r for r in weblog.lenient_access_log_parse(spark, d).collect()}
    assert (lenient[3].referrer, lenient[3].agent, lenient[3].bytes) == ("\nref", "ag", 5)
    assert lenient[2].request == 'GET /"q" HTTP/1.0'


def test_quarantine_and_typed_table_jobs(spark, scratch):
    d = _log_table(spark, scratch)
    q = os.path.join(scratch, "quarantine")
    jobs.log_rejected_lines_job(spark, d, q)
    assert sorted(read_lines(q)) == sorted([LOG[3], LOG[4], LOG[5]])
    typed, still_bad = os.path.join(scratch, "typed"), os.path.join(scratch, "still-bad")
    jobs.lenient_access_log_job(spark, d, typed, still_bad)
    assert spark.read.parquet(typed).count() == 6
    assert read_lines(still_bad) == ["junk"]
    parsed = os.path.join(scratch, "parsed")
    jobs.parsed_access_log_job(spark, d, parsed)
    assert spark.read.parquet(parsed).where("ts IS NULL").count() == 1


def test_sort_log_keeps_total_order_across_partitions(spark, scratch):
    d = _log_table(spark, scratch)
    from quarry.operators import weblog as wl
    recs = weblog.records(spark, d)
    by_text = [(r.ip, r.ts_raw) for r in wl.sort_log(recs, partitions=3).collect()]
    assert by_text == sorted(by_text)
    by_time = [r.line_no for r in wl.sort_log(recs, chronological=True, partitions=3).collect()]
    assert by_time == [1, 2, 3, 7]


def test_anomalies_with_equal_hours_report_nothing(spark, scratch):
    lines = [f'1.2.3.4 - - [01/Mar/2026:{h:02d}:00:00 +0000] "GET / HTTP/1.1" 200 1' for h in (1, 2, 3)]
    d = _log_table(spark, scratch, lines)
    assert weblog.hourly_request_anomalies(spark, d).count() == 0
