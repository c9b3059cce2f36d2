"""Queries over web access logs (``access_log_lines``).

A line is a distinct ``(log_file, line_no)``.  A record is a line that
matches the strict Common Log Format grammar in full; ``ts`` is its time as
an instant (NULL for an impossible date) and ``bytes`` its size (NULL beyond
64 bits).  Hours and days are UTC.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their names; the tests compare the two.  The SQL
spells out Java's regex classes (``\\s`` includes vertical tab, ``.`` stops at
any line terminator), which RE2 would otherwise read differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import java_hash_shard
from quarry.functions.weblog import first_token, utc_day
from quarry.operators import ordered as od
from quarry.operators import sketches as sk
from quarry.operators import text as tx
from quarry.operators import weblog as wl
from quarry.sources import tables

SHARDS = 4

_NS = r"[^ \t\n\x0B\f\r]"
_SP = r"[ \t\n\x0B\f\r]"
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_STRICT_RE2 = (r'\A(' + _NS + r'+) ' + _NS + r'+ ' + _NS + r'+ \[([\w:/]+' + _SP + r'[+-]\d{4})\] "('
               + _DOT + r'+?)" (\d{3}) (\d+)\z')

_SQL_RECORDS = f"""
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM access_log_lines),
records AS (
  SELECT log_file, line_no,
    regexp_extract(line, '{_STRICT_RE2}', 1) AS ip,
    regexp_extract(line, '{_STRICT_RE2}', 2) AS ts_raw,
    timezone('UTC', try_strptime(regexp_extract(line, '{_STRICT_RE2}', 2), '%d/%b/%Y:%H:%M:%S %z')) AS ts,
    regexp_extract(line, '{_STRICT_RE2}', 3) AS request,
    regexp_extract(line, '{_STRICT_RE2}', 4)::INT AS status,
    try_cast(regexp_extract(line, '{_STRICT_RE2}', 5) AS BIGINT) AS bytes
  FROM lines WHERE regexp_matches(line, '{_STRICT_RE2}')
)
"""


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "access_log_lines").select("log_file", "line_no", "line")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_log_lines(spark, tables_dir)


def records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid records: the line key and ``columns`` (all by default).

    Lines are parsed where they are read, and repeats are dropped afterwards:
    equal keys carry equal text, so only the columns asked for are shuffled.
    """
    parsed = wl.parse_access_log(raw_lines(spark, tables_dir))
    return (parsed.select("log_file", "line_no", *columns) if columns else parsed).distinct()


def parsed_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table of valid records."""
    return records(spark, tables_dir)


PARSED_ACCESS_LOG_SQL = _SQL_RECORDS + "SELECT * FROM records"


def log_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, valid, bad distinct lines and repeated rows."""
    return wl.log_line_counts(raw_lines(spark, tables_dir))


LOG_LINE_COUNTS_SQL = f"""
WITH k AS (SELECT log_file, line_no, count(*) AS c, any_value(line) AS line FROM access_log_lines GROUP BY 1, 2)
SELECT count(*)::BIGINT AS total,
  count(*) FILTER (WHERE regexp_matches(line, '{_STRICT_RE2}'))::BIGINT AS valid,
  count(*) FILTER (WHERE NOT regexp_matches(line, '{_STRICT_RE2}'))::BIGINT AS bad,
  sum(c - 1)::BIGINT AS repeats FROM k"""


def log_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines that fail the strict grammar."""
    return wl.rejected_log_lines(lines(spark, tables_dir))


LOG_REJECTED_LINES_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM access_log_lines)
SELECT log_file, line_no, line FROM lines WHERE NOT regexp_matches(line, '{_STRICT_RE2}')"""


def duplicate_log_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line keys delivered more than once, with their copy count."""
    return wl.duplicate_deliveries(raw_lines(spark, tables_dir))


DUPLICATE_LOG_DELIVERIES_SQL = """
SELECT log_file, line_no, count(*)::BIGINT AS copies FROM access_log_lines GROUP BY 1, 2 HAVING count(*) >= 2"""


def log_bytes_per_client(spark: SparkSession, tables_dir: str, n: int = SHARDS) -> DataFrame:
    """Total bytes per client with the client's output shard."""
    totals = wl.bytes_per_client(records(spark, tables_dir, "ip", "bytes"))
    return wl.with_prefix_shard(totals, n).select("ip", "total_bytes", "shard")


_SQL_SHARD = """
(CASE WHEN p IS NULL THEN 0 ELSE (list_reduce(list_transform(string_split(p, ''), lambda c: unicode(c)::BIGINT),
   lambda h, x: (h * 31 + x) % 2147483648, 0::BIGINT) % 4)::INT END)"""

LOG_BYTES_PER_CLIENT_SQL = _SQL_RECORDS + f"""
SELECT ip, total_bytes, {_SQL_SHARD} AS shard FROM (
  SELECT ip, sum(bytes)::BIGINT AS total_bytes, nullif(regexp_extract(ip, '[^.]+'), '') AS p
  FROM records GROUP BY ip)"""


def log_status_sum_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of status codes and line count per client."""
    return wl.status_sum_per_client(records(spark, tables_dir, "ip", "status"))


LOG_STATUS_SUM_PER_CLIENT_SQL = _SQL_RECORDS + """
SELECT ip, sum(status)::BIGINT AS status_sum, count(*)::BIGINT AS lines FROM records GROUP BY ip"""


def client_shard_assignment(spark: SparkSession, tables_dir: str, n: int = SHARDS) -> DataFrame:
    """Shard of every client, by the Java hash of its first address token."""
    return wl.client_shards(records(spark, tables_dir, "ip"), n)


CLIENT_SHARD_ASSIGNMENT_SQL = _SQL_RECORDS + f"""
SELECT ip, p AS prefix, {_SQL_SHARD} AS shard FROM (
  SELECT DISTINCT ip, nullif(regexp_extract(ip, '[^.]+'), '') AS p FROM records)"""


def client_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, total_bytes`` per client (the sequence-file payload)."""
    return wl.bytes_per_client(records(spark, tables_dir, "ip", "bytes")).select("ip", "total_bytes")


CLIENT_TOTALS_SQL = _SQL_RECORDS + "SELECT ip, sum(bytes)::BIGINT AS total_bytes FROM records GROUP BY ip"


def log_records_with_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with the location of their address prefix."""
    joined = wl.with_location(records(spark, tables_dir), tables.ip_locations(spark, tables_dir))
    return joined.select("log_file", "line_no", "ip", "prefix", "ts", "status", "bytes", "location")


LOG_RECORDS_WITH_LOCATION_SQL = _SQL_RECORDS + """
SELECT log_file, line_no, ip, r.prefix, ts, status, bytes, l.location FROM
  (SELECT *, nullif(regexp_extract(ip, '[^.]+'), '') AS prefix FROM records) r
  LEFT JOIN ip_locations l ON r.prefix = l.prefix"""


def traffic_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and clients per location (NULL for unmatched)."""
    joined = wl.with_location(records(spark, tables_dir, "ip", "bytes"), tables.ip_locations(spark, tables_dir))
    return (joined.groupBy("location").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"),
                                           F.count_distinct("ip").alias("clients")))


TRAFFIC_BY_LOCATION_SQL = _SQL_RECORDS + """
SELECT l.location, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT ip)::BIGINT AS clients
FROM (SELECT *, nullif(regexp_extract(ip, '[^.]+'), '') AS prefix FROM records) r
  LEFT JOIN ip_locations l ON r.prefix = l.prefix GROUP BY l.location"""


def traffic_by_prefix(spark: SparkSession, tables_dir: str, n: int = SHARDS) -> DataFrame:
    """Requests, bytes, clients and shard per first address token."""
    keyed = records(spark, tables_dir, "ip", "bytes").withColumn("prefix", first_token("ip"))
    per_prefix = keyed.groupBy("prefix").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"),
                                             F.count_distinct("ip").alias("clients"))
    return per_prefix.withColumn("shard", java_hash_shard("prefix", n))


TRAFFIC_BY_PREFIX_SQL = _SQL_RECORDS + f"""
SELECT p AS prefix, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT ip)::BIGINT AS clients,
  any_value({_SQL_SHARD}) AS shard
FROM (SELECT *, nullif(regexp_extract(ip, '[^.]+'), '') AS p FROM records) GROUP BY p"""


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes, server errors and clients per UTC hour."""
    return wl.hourly_traffic(records(spark, tables_dir, "ip", "ts", "status", "bytes"))


HOURLY_TRAFFIC_SQL = _SQL_RECORDS + """
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS errors, count(DISTINCT ip)::BIGINT AS clients
FROM records WHERE ts IS NOT NULL GROUP BY 1"""


def hourly_request_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours more than three population SDs from the mean hourly volume."""
    return wl.hourly_anomalies(wl.hourly_traffic(records(spark, tables_dir, "ip", "ts", "status", "bytes")))


HOURLY_REQUEST_ANOMALIES_SQL = _SQL_RECORDS + """,
h AS (SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS requests FROM records WHERE ts IS NOT NULL GROUP BY 1),
s AS (SELECT avg(requests) AS m, stddev_pop(requests) AS sd FROM h)
SELECT hour, requests, (requests - m) / sd AS z FROM h, s WHERE sd > 0 AND abs(requests - m) > 3 * sd"""


def daily_client_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per client per UTC day."""
    return wl.daily_client_traffic(records(spark, tables_dir, "ip", "ts", "bytes"))


DAILY_CLIENT_TRAFFIC_SQL = _SQL_RECORDS + """
SELECT ip, ts::DATE AS day, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2"""


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per status code."""
    return wl.status_code_counts(records(spark, tables_dir, "status", "bytes"))


STATUS_CODE_COUNTS_SQL = _SQL_RECORDS + """
SELECT status, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes FROM records GROUP BY status"""


def request_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per request method (case kept)."""
    return wl.request_method_counts(records(spark, tables_dir, "request", "bytes"))


REQUEST_METHOD_COUNTS_SQL = _SQL_RECORDS + """
SELECT split_part(request, ' ', 1) AS method, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM records GROUP BY 1"""

_SQL_PATH = "CASE WHEN strpos(request, ' ') > 0 THEN split_part(request, ' ', 2) END"


def top_paths(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most requested paths with clients and bytes."""
    per_path = wl.path_traffic(records(spark, tables_dir, "ip", "request", "bytes"))
    return tx.top_by_count(per_path, k, "requests", ["path"]).select("rank", "path", "requests", "clients", "bytes")


TOP_PATHS_SQL = _SQL_RECORDS + f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY requests DESC, path)::INT AS rank, path, requests, clients, bytes
  FROM (SELECT {_SQL_PATH} AS path, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients,
    sum(bytes)::BIGINT AS bytes FROM records GROUP BY 1) WHERE path IS NOT NULL) WHERE rank <= 100"""


def not_found_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths answered with 404, with request and client counts."""
    return wl.not_found_paths(records(spark, tables_dir, "ip", "request", "status"))


NOT_FOUND_PATHS_SQL = _SQL_RECORDS + f"""
SELECT * FROM (SELECT {_SQL_PATH} AS path, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients
  FROM records WHERE status = 404 GROUP BY 1) WHERE path IS NOT NULL"""


def client_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each client's requests that ended in a 4xx or 5xx status."""
    return wl.client_error_rates(records(spark, tables_dir, "ip", "status"))


CLIENT_ERROR_RATES_SQL = _SQL_RECORDS + """
SELECT ip, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS server_errors,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) AS error_rate
FROM records GROUP BY ip"""


def client_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last time seen, requests and active UTC days per client."""
    return wl.client_activity_span(records(spark, tables_dir, "ip", "ts"))


CLIENT_ACTIVITY_SPAN_SQL = _SQL_RECORDS + """
SELECT ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS requests,
  count(DISTINCT ts::DATE)::BIGINT AS active_days FROM records WHERE ts IS NOT NULL GROUP BY ip"""


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per client separated by more than thirty idle minutes."""
    return wl.client_sessions(records(spark, tables_dir, "ip", "ts", "bytes"))


_SQL_SESSIONS = _SQL_RECORDS + """,
o AS (SELECT ip, ts, bytes, CASE WHEN epoch(ts) - epoch(lag(ts) OVER w) <= 1800 THEN 0 ELSE 1 END AS s
      FROM records WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o),
sessions AS (SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
  sum(bytes)::BIGINT AS bytes FROM g GROUP BY ip, sid)
"""

CLIENT_SESSIONS_SQL = _SQL_SESSIONS + "SELECT * FROM sessions"


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than an hour older than the newest earlier record of their file."""
    recs = records(spark, tables_dir, "ip", "ts").where(F.col("ts").isNotNull()).select(
        "log_file", "line_no", "ts", F.unix_seconds("ts").alias("_s"))
    with_max = od.prefix_max_in_group(recs, ["log_file"], "line_no", "_s", "_newest_before")
    lag = F.col("_newest_before") - F.col("_s")
    return with_max.where(lag > 3600).select("log_file", "line_no", "ts", lag.alias("lag_seconds"))


LATE_LOG_LINES_SQL = _SQL_RECORDS + """,
m AS (SELECT log_file, line_no, ts, max(epoch(ts)) OVER (PARTITION BY log_file ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM records WHERE ts IS NOT NULL)
SELECT log_file, line_no, ts, (before - epoch(ts))::BIGINT AS lag_seconds FROM m WHERE before - epoch(ts) > 3600"""


def log_records_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records ordered by client, then timestamp text, with their position."""
    recs = records(spark, tables_dir, "ip", "ts_raw").select("log_file", "line_no", "ip", "ts_raw")
    numbered = od.global_positions(recs, ["ip", "ts_raw", "log_file", "line_no"])
    return numbered.select("seq", "log_file", "line_no", "ip", "ts_raw")


LOG_RECORDS_SORTED_SQL = _SQL_RECORDS + """
SELECT row_number() OVER (ORDER BY ip, ts_raw, log_file, line_no)::BIGINT AS seq, log_file, line_no, ip, ts_raw
FROM records"""


def log_records_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records ordered by client, then true time (NULL last), with their position."""
    recs = records(spark, tables_dir, "ip", "ts").select("log_file", "line_no", "ip", "ts")
    numbered = od.global_positions(
        recs, [F.col("ip"), F.col("ts").asc_nulls_last(), F.col("log_file"), F.col("line_no")])
    return numbered.select("seq", "log_file", "line_no", "ip", "ts")


LOG_RECORDS_CHRONOLOGICAL_SQL = _SQL_RECORDS + """
SELECT row_number() OVER (ORDER BY ip, ts NULLS LAST, log_file, line_no)::BIGINT AS seq, log_file, line_no, ip, ts
FROM records"""


def lenient_access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common and combined lines, with optional size, referrer and agent."""
    return wl.lenient_parse(lines(spark, tables_dir))


_LENIENT_RE2 = (r'\A(' + _NS + r'+) (' + _NS + r'+) (' + _NS + r'+) \[([\w:/]+' + _SP + r'[+-]\d{4})\] "('
                + _DOT + r'*?)" (\d{3}) (\d+|-)( "([^"]*)" "([^"]*)")?[ \r]*\z')

LENIENT_ACCESS_LOG_PARSE_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (log_file, line_no) log_file, line_no, line FROM access_log_lines),
g AS (SELECT log_file, line_no, regexp_extract(line, '{_LENIENT_RE2}',
        ['ip', 'ident', 'usr', 'ts_raw', 'request', 'status', 'size', 'suffix', 'referrer', 'agent']) AS m
      FROM lines WHERE regexp_matches(line, '{_LENIENT_RE2}'))
SELECT log_file, line_no, m.ip, nullif(m.ident, '-') AS ident, nullif(m.usr, '-') AS user, m.ts_raw,
  timezone('UTC', try_strptime(m.ts_raw, '%d/%b/%Y:%H:%M:%S %z')) AS ts, m.request, m.status::INT AS status,
  try_cast(m.size AS BIGINT) AS bytes,
  CASE WHEN m.suffix <> '' THEN nullif(m.referrer, '-') END AS referrer,
  CASE WHEN m.suffix <> '' THEN nullif(m.agent, '-') END AS agent
FROM g"""


# --- bounded-memory estimates and samples ---------------------------------------

def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per UTC day (HyperLogLog++ per day)."""
    # Repeated lines do not change a distinct count, so none are looked for.
    recs = wl.parse_access_log(raw_lines(spark, tables_dir)).where(F.col("ts").isNotNull())
    return recs.groupBy(utc_day("ts").alias("day")).agg(sk.approx_distinct("ip").alias("clients"))


def approx_size_quantiles_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact request count and approximate p50/p95/p99 response size per path."""
    recs = wl.with_path(records(spark, tables_dir, "request", "bytes").where(F.col("bytes").isNotNull()))
    return sk.approx_quantiles(recs, "path", "bytes")


HEAVY_SHARE = 0.01
HEAVY_BELOW = 0.009
HEAVY_COUNTERS = 10_000


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients sending at least 1% of valid requests, with estimated counts."""
    hits = sk.heavy_hitters(records(spark, tables_dir, "ip"), "ip", HEAVY_SHARE, HEAVY_BELOW, HEAVY_COUNTERS)
    return hits.select("ip", F.col("estimate").alias("requests"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def sampled_log_lines(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """Each valid record with probability ``fraction``, chosen by a hash of its line key and ``seed``.

    The same seed gives the same sample however the lines are stored, and
    lines outside it are dropped before anything is parsed or shuffled.
    """
    chosen = F.pmod(F.xxhash64("log_file", "line_no", F.lit(seed)), F.lit(1 << 30)) < int(fraction * (1 << 30))
    return wl.parse_access_log(raw_lines(spark, tables_dir).where(chosen)).distinct()


def client_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ip, total_bytes, lines`` per client over valid lines (the streaming and upsert result)."""
    return wl.bytes_per_client(records(spark, tables_dir, "ip", "bytes"))


CLIENT_BYTES_SQL = _SQL_RECORDS + """
SELECT ip, sum(bytes)::BIGINT AS total_bytes, count(*)::BIGINT AS lines FROM records GROUP BY ip"""


def log_line_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality totals per log file: distinct, valid, bad lines and repeated rows."""
    return wl.line_counts_per_file(raw_lines(spark, tables_dir))


LOG_LINE_COUNTS_PER_FILE_SQL = f"""
WITH k AS (SELECT log_file, line_no, count(*) AS c, any_value(line) AS line FROM access_log_lines GROUP BY 1, 2)
SELECT log_file, count(*)::BIGINT AS total,
  count(*) FILTER (WHERE regexp_matches(line, '{_STRICT_RE2}'))::BIGINT AS valid,
  count(*) FILTER (WHERE NOT regexp_matches(line, '{_STRICT_RE2}'))::BIGINT AS bad,
  sum(c - 1)::BIGINT AS repeats FROM k GROUP BY log_file"""


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions (and requests) last each whole number of minutes."""
    return wl.session_length_histogram(wl.client_sessions(records(spark, tables_dir, "ip", "ts", "bytes")))


SESSION_LENGTH_HISTOGRAM_SQL = _SQL_SESSIONS + """
SELECT floor((epoch(session_end) - epoch(session_start)) / 60)::BIGINT AS minutes, count(*)::BIGINT AS sessions,
  sum(requests)::BIGINT AS requests FROM sessions GROUP BY 1"""


def session_page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where sessions start, which path follows which, and where they end."""
    return wl.session_page_flow(records(spark, tables_dir, "ip", "ts", "request"))


SESSION_PAGE_FLOW_SQL = _SQL_RECORDS + f""",
o AS (SELECT ip, ts, log_file, line_no, {_SQL_PATH} AS path,
        CASE WHEN epoch(ts) - epoch(lag(ts) OVER w) <= 1800 THEN 0 ELSE 1 END AS s
      FROM records WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, log_file, line_no)),
g AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY ts, log_file, line_no ROWS UNBOUNDED PRECEDING) AS sid FROM o),
f AS (SELECT ip, path, lag(path) OVER v AS before, lead(path) OVER v AS after FROM g WHERE path IS NOT NULL
      WINDOW v AS (PARTITION BY ip, sid ORDER BY ts, log_file, line_no)),
steps AS (SELECT ip, before AS from_path, path AS to_path FROM f
          UNION ALL SELECT ip, path, NULL FROM f WHERE after IS NULL)
SELECT from_path, to_path, count(*)::BIGINT AS n, count(DISTINCT ip)::BIGINT AS clients FROM steps GROUP BY 1, 2"""


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most sessions open at the same moment in each UTC hour, for capacity planning."""
    return wl.peak_open_sessions(wl.client_sessions(records(spark, tables_dir, "ip", "ts", "bytes")))


PEAK_OPEN_SESSIONS_SQL = _SQL_SESSIONS + """,
h AS (SELECT epoch(session_start)::BIGINT AS a, epoch(session_end)::BIGINT AS b,
        unnest(generate_series(epoch(session_start)::BIGINT // 3600, epoch(session_end)::BIGINT // 3600)) AS h FROM sessions),
c AS (SELECT DISTINCT h, greatest(a, h * 3600) AS t FROM h),
n AS (SELECT c.h, t, count(*) AS peak FROM c JOIN h ON h.h = c.h AND h.a <= t AND h.b >= t GROUP BY 1, 2)
SELECT to_timestamp(h * 3600) AS hour, peak::BIGINT AS peak, to_timestamp(t) AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY h ORDER BY peak DESC, t) = 1"""


# Windows of five minutes with at least ten requests of one client, and the time of the tenth.
REQUEST_BURST_ALERTS_SQL = _SQL_RECORDS + """
SELECT ip, to_timestamp(epoch(ts)::BIGINT // 300 * 300) AS window_start, count(*) AS requests,
       list_sort(list(ts))[10] AS reached_at
FROM records WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10"""
