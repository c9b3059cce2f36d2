"""Access-log operators: validation, typed parsing and traffic aggregates.

``parse_access_log`` turns de-duplicated ``log_file, line_no, line`` rows into
typed records.  Aggregates group on the parsed columns; each is a map-side
partial aggregate plus one shuffle of partial results, so the hot client
(a tenth of all lines) is summed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import java_hash_shard
from quarry.functions.weblog import (
    LENIENT_CAPTURE_PATTERN,
    LENIENT_LOG_PATTERN,
    STRICT_LOG_PATTERN,
    first_token,
    groups,
    matches,
    parse_time,
    request_method,
    request_path,
    rewrite,
    split_groups,
    to_bigint,
    utc_day,
    utc_hour,
)

RECORD_COLUMNS = ["log_file", "line_no", "ip", "ts_raw", "ts", "request", "status", "bytes"]


def flag_valid(lines: DataFrame, out: str = "valid") -> DataFrame:
    """Add a boolean ``out``: the line matches the strict grammar in full."""
    return lines.withColumn(out, matches("line", STRICT_LOG_PATTERN))


def parse_access_log(lines: DataFrame, keep=("log_file", "line_no")) -> DataFrame:
    """Typed records of the lines that match the strict grammar.

    ``ts`` is NULL when the date has the right shape but is impossible;
    ``bytes`` is NULL beyond 64 bits.  The grammar is evaluated once per
    line: the rewritten line both tells whether the line matched and holds
    its groups.  It is produced by a one-element ``explode`` so that the
    validity filter above it cannot be pushed below it and re-run the regex.
    """
    rewritten = (lines.where(F.col("line").isNotNull())
                 .select(*keep, "line", F.explode(F.array(rewrite("line", STRICT_LOG_PATTERN, 5))).alias("_r")))
    g = split_groups("_r")
    return (rewritten.where(F.col("_r") != F.col("line"))
            .select(*keep, g.alias("_g"))
            .select(*keep,
                    F.col("_g")[0].alias("ip"),
                    F.col("_g")[1].alias("ts_raw"),
                    parse_time(F.col("_g")[1]).alias("ts"),
                    F.col("_g")[2].alias("request"),
                    F.col("_g")[3].cast("int").alias("status"),
                    to_bigint(F.col("_g")[4]).alias("bytes")))


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail the strict grammar, unchanged."""
    return lines.where(~matches("line", STRICT_LOG_PATTERN))


def _per_line(raw: DataFrame, key) -> DataFrame:
    # Copies of a line have the same text, so each row is tested before
    # grouping and the group keeps fixed-width values only (a hash aggregate,
    # not a sort over the text).
    return (raw.select(*key, matches("line", STRICT_LOG_PATTERN).cast("int").alias("_ok"))
            .groupBy(*key).agg(F.count("*").alias("_copies"), F.max("_ok").alias("_ok")))


def log_line_counts(raw: DataFrame, key=("log_file", "line_no")) -> DataFrame:
    """One row: total and valid distinct lines, bad lines, and repeated rows."""
    return (_per_line(raw, key).agg(
        F.count("*").alias("total"),
        F.coalesce(F.sum("_ok"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeats"))
        .select("total", "valid", (F.col("total") - F.col("valid")).alias("bad"), "repeats"))


def duplicate_deliveries(raw: DataFrame, key=("log_file", "line_no")) -> DataFrame:
    """Keys delivered in two or more rows, with their row count."""
    return (raw.groupBy(*key).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def _dash_null(c):
    return F.when(c != "-", c)


def lenient_parse(lines: DataFrame) -> DataFrame:
    """Common or combined format, with optional size and referrer/agent.

    The extraction pattern captures the whole optional suffix as a group of
    its own, so an absent suffix (empty group) is told apart from present but
    empty referrer or agent fields.
    """
    g = groups("line", LENIENT_CAPTURE_PATTERN, 10)
    suffix = F.col("_g")[7] != ""
    return (lines.where(matches("line", LENIENT_LOG_PATTERN))
            .select("log_file", "line_no", g.alias("_g"))
            .select("log_file", "line_no",
                    F.col("_g")[0].alias("ip"),
                    _dash_null(F.col("_g")[1]).alias("ident"),
                    _dash_null(F.col("_g")[2]).alias("user"),
                    F.col("_g")[3].alias("ts_raw"),
                    parse_time(F.col("_g")[3]).alias("ts"),
                    F.col("_g")[4].alias("request"),
                    F.col("_g")[5].cast("int").alias("status"),
                    to_bigint(F.col("_g")[6]).alias("bytes"),
                    F.when(suffix, _dash_null(F.col("_g")[8])).alias("referrer"),
                    F.when(suffix, _dash_null(F.col("_g")[9])).alias("agent")))


def lenient_rejected(lines: DataFrame) -> DataFrame:
    """Lines that fail even the lenient grammar."""
    return lines.where(~matches("line", LENIENT_LOG_PATTERN))


def client_sizes(records: DataFrame) -> DataFrame:
    """``ip, bytes``: one row per record, the unaggregated input of the per-client totals."""
    return records.select("ip", "bytes")


def line_counts_per_file(raw: DataFrame, key=("log_file", "line_no")) -> DataFrame:
    """Per file: distinct lines, valid and bad lines, and repeated rows."""
    file_col = key[0]
    return (_per_line(raw, key).groupBy(file_col).agg(
        F.count("*").alias("total"),
        F.sum("_ok").cast("bigint").alias("valid"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeats"))
        .select(file_col, "total", "valid", (F.col("total") - F.col("valid")).alias("bad"), "repeats"))


def bytes_per_client(records: DataFrame) -> DataFrame:
    """``ip, total_bytes, lines``: sum of sizes (NULL if none) and record count."""
    return records.groupBy("ip").agg(F.sum("bytes").alias("total_bytes"),
                                     F.count("*").alias("lines"))


def status_sum_per_client(records: DataFrame) -> DataFrame:
    """``ip, status_sum, lines``: 64-bit sum of status codes per client."""
    return records.groupBy("ip").agg(F.sum(F.col("status").cast("bigint")).alias("status_sum"),
                                     F.count("*").alias("lines"))


def with_prefix_shard(df: DataFrame, n: int, ip: str = "ip") -> DataFrame:
    """Add ``prefix`` (first address token) and ``shard`` (Java-hash partition of it)."""
    return (df.withColumn("prefix", first_token(ip))
              .withColumn("shard", java_hash_shard("prefix", n)))


def client_shards(records: DataFrame, n: int) -> DataFrame:
    """``ip, prefix, shard`` for every distinct client."""
    return with_prefix_shard(records.select("ip").distinct(), n).select("ip", "prefix", "shard")


def with_location(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``prefix`` and ``location`` from an exact-prefix lookup (left join)."""
    keyed = records.withColumn("prefix", first_token("ip"))
    return keyed.join(lookup.select("prefix", "location"), "prefix", "left")


def traffic_summary(records: DataFrame, keys: list, errors: bool = False) -> DataFrame:
    """Requests, bytes (NULL if none) and distinct clients per key."""
    aggs = [F.count("*").alias("requests"), F.sum("bytes").alias("bytes")]
    if errors:
        aggs.append(F.count_if(F.col("status").between(500, 599)).alias("errors"))
    aggs.append(F.count_distinct("ip").alias("clients"))
    return records.groupBy(*keys).agg(*aggs)


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Per UTC hour: requests, bytes, server errors and distinct clients."""
    return traffic_summary(records.where(F.col("ts").isNotNull())
                           .withColumn("hour", utc_hour("ts")), ["hour"], errors=True)


def daily_client_traffic(records: DataFrame) -> DataFrame:
    """Per client and UTC day: requests and bytes."""
    return (records.where(F.col("ts").isNotNull())
            .groupBy("ip", utc_day("ts").alias("day"))
            .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes")))


def status_code_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("status").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))


def request_method_counts(records: DataFrame) -> DataFrame:
    return (records.groupBy(request_method("request").alias("method"))
            .agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes")))


def with_path(records: DataFrame) -> DataFrame:
    """Add ``path`` from the request and drop records without one."""
    return records.withColumn("path", request_path("request")).where(F.col("path").isNotNull())


def path_traffic(records: DataFrame) -> DataFrame:
    """Per path: requests, distinct clients and bytes."""
    return (with_path(records).groupBy("path")
            .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("clients"),
                 F.sum("bytes").alias("bytes")))


def not_found_paths(records: DataFrame) -> DataFrame:
    return (with_path(records.where(F.col("status") == 404)).groupBy("path")
            .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("clients")))


def client_error_rates(records: DataFrame) -> DataFrame:
    return (records.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"))
        .withColumn("error_rate",
                    (F.col("client_errors") + F.col("server_errors")) / F.col("requests")))


def client_activity_span(records: DataFrame) -> DataFrame:
    return (records.where(F.col("ts").isNotNull()).groupBy("ip").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count("*").alias("requests"), F.count_distinct(utc_day("ts")).alias("active_days")))


def sort_log(records: DataFrame, chronological: bool = False, partitions: int | None = None) -> DataFrame:
    """Records ordered by client, then timestamp text (or true time), then position.

    A range shuffle over the whole order key keeps the order across
    partitions and splits a very busy client over several of them; rows are
    then sorted inside each partition.  Writing the result keeps the order in
    part-file name order.
    """
    second = F.col("ts").asc_nulls_last() if chronological else F.col("ts_raw")
    order = [F.col("ip"), second, F.col("log_file"), F.col("line_no")]
    n = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartitionByRange(n, *order).sortWithinPartitions(*order)


SESSION_GAP_SECONDS = 1800


def _numbered_sessions(blocks: DataFrame, gap: int) -> DataFrame:
    """``blocks`` of each client with the number ``_sid`` of their session."""
    w = Window.partitionBy("ip").orderBy("_blk")
    gap_before = F.unix_seconds("_start") - F.unix_seconds(F.lag("_end").over(w))
    starts = blocks.withColumn("_new", F.coalesce((gap_before > gap).cast("int"), F.lit(1)))
    return starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def client_sessions(records: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client: maximal runs with no idle gap above ``gap`` seconds.

    Records are first summed into blocks of ``gap`` seconds per client.  Two
    records in one block are less than ``gap`` apart, so a block never splits
    across sessions; sessions are then runs of blocks, found with a window
    over at most (time span / gap) block rows per client, however many
    requests the client sent.
    """
    secs = F.unix_seconds("ts")
    blocks = (records.where(F.col("ts").isNotNull())
              .groupBy("ip", F.floor(secs / gap).alias("_blk"))
              .agg(F.min("ts").alias("_start"), F.max("ts").alias("_end"),
                   F.count("*").alias("_n"), F.sum("bytes").alias("_bytes")))
    numbered = _numbered_sessions(blocks, gap)
    return (numbered.groupBy("ip", "_sid").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").alias("requests"), F.sum("_bytes").alias("bytes"))
        .select("ip", "session_start", "session_end", "requests", "bytes"))


def session_page_flow(records: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``from_path, to_path, n, clients``: which path follows which within sessions.

    ``from_path`` is NULL where a session starts and ``to_path`` where it ends.
    Records without a path are left out once sessions are formed.  Steps are
    found within blocks of ``gap`` seconds of a client, which never span two
    sessions, and then from each block to the next one of its session, so a
    long session is not sorted in one piece.
    """
    visits = records.where(F.col("ts").isNotNull()).select(
        "ip", "ts", F.floor(F.unix_seconds("ts") / gap).alias("_blk"),
        F.struct("ts", "log_file", "line_no").alias("_at"), request_path("request").alias("path"))
    seen = F.when(F.col("path").isNotNull(), F.col("_at"))
    blocks = visits.groupBy("ip", "_blk").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.min_by("path", seen).alias("_first"), F.max_by("path", seen).alias("_last"))
    blocks = _numbered_sessions(blocks, gap).where(F.col("_first").isNotNull())
    in_session = Window.partitionBy("ip", "_sid").orderBy("_blk")
    between = blocks.select("ip", F.lag("_last").over(in_session).alias("from_path"), F.col("_first").alias("to_path"),
                            "_last", F.lead("_first").over(in_session).alias("_next"))
    ends = between.where(F.col("_next").isNull()).select("ip", F.col("_last").alias("from_path"),
                                                         F.lit(None).cast("string").alias("to_path"))
    in_block = Window.partitionBy("ip", "_blk").orderBy("_at")
    within = (visits.where(F.col("path").isNotNull())
              .select("ip", F.col("path").alias("from_path"), F.lead("path").over(in_block).alias("to_path"))
              .where(F.col("to_path").isNotNull()))
    steps = within.unionByName(between.select("ip", "from_path", "to_path")).unionByName(ends)
    per_client = steps.groupBy("from_path", "to_path", "ip").agg(F.count("*").alias("_n"))
    return per_client.groupBy("from_path", "to_path").agg(F.sum("_n").alias("n"), F.count("*").alias("clients"))


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """``hour, peak, peak_at``: most sessions open in one second of each UTC hour, and the first such second.

    A session counts from its first to its last second in every hour that it
    touches.  Openings and closings are summed per second before they are put
    in order, so an hour has at most 3,600 rows to go through.
    """
    hour = F.explode(F.sequence(F.floor(F.col("_from") / 3600), F.floor(F.col("_to") / 3600))).alias("_hour")
    touched = (sessions.select(F.unix_seconds("session_start").alias("_from"), F.unix_seconds("session_end").alias("_to"))
               .select("_from", "_to", hour))
    changes = F.array(F.struct(F.greatest("_from", F.col("_hour") * 3600).alias("_at"), F.lit(1).alias("_n")),
                      F.struct((F.col("_to") + 1).alias("_at"), F.lit(-1).alias("_n")))
    seconds = (touched.select("_hour", F.inline(changes)).where(F.col("_at") < (F.col("_hour") + 1) * 3600)
               .groupBy("_hour", "_at").agg(F.sum("_n").alias("_n")))
    is_open = F.sum("_n").over(Window.partitionBy("_hour").orderBy("_at"))
    most = (seconds.select("_hour", F.struct(is_open.alias("n"), (-F.col("_at")).alias("before")).alias("_open"))
            .groupBy("_hour").agg(F.max("_open").alias("_most")))
    return most.select(F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"), F.col("_most.n").alias("peak"),
                       F.timestamp_seconds(-F.col("_most.before")).alias("peak_at"))


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """``minutes, sessions, requests``: sessions per whole minute of duration."""
    minutes = F.floor((F.unix_seconds("session_end") - F.unix_seconds("session_start")) / 60).cast("bigint")
    return (sessions.groupBy(minutes.alias("minutes"))
            .agg(F.count("*").alias("sessions"), F.sum("requests").cast("bigint").alias("requests")))


def hourly_anomalies(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose requests lie more than ``threshold`` population SDs from the mean."""
    stats = hourly.agg(F.avg("requests").alias("_mean"), F.stddev_pop("requests").alias("_sd"))
    # try_divide gives NULL when every hour has the same volume (sd 0), so no hour is reported.
    z = F.try_divide(F.col("requests") - stats.select("_mean").scalar(), stats.select("_sd").scalar())
    return (hourly.select("hour", "requests", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))
