"""Streaming versions of the counting jobs.

Each job reads line rows (the same columns as the line tables) from Parquet
files arriving in ``source``, keeps its tables and its stream checkpoint
under ``work``, and returns the current result table.  Calling it again
after more files arrived resumes where it stopped.  The final tables equal
the batch queries over all distinct lines, in whatever order and batching
the rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.edges import edge_fields, is_edge
from quarry.functions.weblog import STRICT_LOG_PATTERN, matches, utc_hour
from quarry.operators import edges as ed
from quarry.operators import text as tx
from quarry.operators import weblog as wl
from quarry.streaming.batches import BATCH, BatchLog, run_deduplicated

CORPUS_SCHEMA = "file_path string, line_no bigint, line string"
ACCESS_LOG_SCHEMA = "log_file string, line_no bigint, line string"
CITATION_SCHEMA = "source_file string, line_no bigint, line string"
COUNTERS = "valid bigint, bad bigint"


def _counters(batch: DataFrame, ok) -> DataFrame:
    return batch.agg(F.count_if(ok).alias("valid"), F.count_if(~ok).alias("bad"))


def line_counters(spark: SparkSession, work: str) -> DataFrame:
    """Running ``valid, bad`` totals of the distinct lines processed so far."""
    log = BatchLog(spark, f"{work}/counters", COUNTERS).read()
    return log.agg(F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid"),
                   F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("bad"))


# --- word counts -----------------------------------------------------------------

def word_count_stream(spark: SparkSession, source: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts over all distinct corpus lines that have arrived."""
    deltas = BatchLog(spark, f"{work}/word_deltas", "word string, n bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas.write(tx.word_count(batch), batch_id)

    run_deduplicated(spark, source, CORPUS_SCHEMA, ["file_path", "line_no"], f"{work}/checkpoint",
                     handle, max_files_per_trigger)
    return word_counts(spark, work)


def word_counts(spark: SparkSession, work: str) -> DataFrame:
    """The maintained ``word, n`` table."""
    deltas = BatchLog(spark, f"{work}/word_deltas", "word string, n bigint").read()
    return deltas.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


# --- per-client bytes ------------------------------------------------------------

def client_bytes_stream(spark: SparkSession, source: str, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``ip, total_bytes, lines`` over all distinct valid log lines that have arrived."""
    deltas = BatchLog(spark, f"{work}/client_deltas", "ip string, total_bytes bigint, lines bigint")
    counters = BatchLog(spark, f"{work}/counters", COUNTERS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counters.write(_counters(batch, matches("line", STRICT_LOG_PATTERN)), batch_id)
        deltas.write(wl.bytes_per_client(wl.parse_access_log(batch)), batch_id)

    run_deduplicated(spark, source, ACCESS_LOG_SCHEMA, ["log_file", "line_no"], f"{work}/checkpoint",
                     handle, max_files_per_trigger)
    return client_bytes(spark, work)


def client_bytes(spark: SparkSession, work: str) -> DataFrame:
    deltas = BatchLog(spark, f"{work}/client_deltas", "ip string, total_bytes bigint, lines bigint").read()
    return deltas.groupBy("ip").agg(F.sum("total_bytes").alias("total_bytes"),
                                    F.sum("lines").cast("bigint").alias("lines"))


# --- hourly traffic --------------------------------------------------------------

_HOURLY = "hour timestamp, requests bigint, bytes bigint, errors bigint"
_HOUR_CLIENTS = "hour timestamp, new_clients bigint"


def _hour_and_client(lines: DataFrame) -> DataFrame:
    recs = wl.parse_access_log(lines).where(F.col("ts").isNotNull())
    return recs.select(utc_hour("ts").alias("hour"), "ip")


def hourly_traffic_stream(spark: SparkSession, source: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly requests, bytes, errors and distinct clients; malformed lines quarantined.

    No watermark is used, so a line however late still counts in its own
    hour.  Two queries read the stream: one over de-duplicated lines keeps
    the request, byte and error deltas, counters and quarantine; the other
    de-duplicates (hour, client) pairs in its state (a re-delivered line
    gives the same pair, so it needs no line key) and records how many new
    pairs each batch brought, so no batch rereads the pairs seen before.
    """
    hourly = BatchLog(spark, f"{work}/hourly_deltas", _HOURLY)
    new_pairs = BatchLog(spark, f"{work}/hour_clients", _HOUR_CLIENTS)
    counters = BatchLog(spark, f"{work}/counters", COUNTERS)
    quarantine = BatchLog(spark, f"{work}/quarantine", ACCESS_LOG_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = matches("line", STRICT_LOG_PATTERN)
        counters.write(_counters(batch, ok), batch_id)
        quarantine.write(batch.where(~ok), batch_id)
        recs = (wl.parse_access_log(batch).where(F.col("ts").isNotNull())
                .withColumn("hour", utc_hour("ts")))
        hourly.write(recs.groupBy("hour").agg(
            F.count("*").alias("requests"), F.sum("bytes").alias("bytes"),
            F.count_if(F.col("status").between(500, 599)).alias("errors")), batch_id)

    def handle_pairs(batch: DataFrame, batch_id: int) -> None:
        new_pairs.write(batch.groupBy("hour").agg(F.count("*").alias("new_clients")), batch_id)

    run_deduplicated(spark, source, ACCESS_LOG_SCHEMA, ["log_file", "line_no"], f"{work}/checkpoint",
                     handle, max_files_per_trigger)
    run_deduplicated(spark, source, ACCESS_LOG_SCHEMA, ["hour", "ip"], f"{work}/checkpoint-clients",
                     handle_pairs, max_files_per_trigger, prepare=_hour_and_client)
    return hourly_traffic(spark, work)


def hourly_traffic(spark: SparkSession, work: str) -> DataFrame:
    sums = BatchLog(spark, f"{work}/hourly_deltas", _HOURLY).read().groupBy("hour").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("bytes").alias("bytes"),
        F.sum("errors").cast("bigint").alias("errors"))
    clients = (BatchLog(spark, f"{work}/hour_clients", _HOUR_CLIENTS).read()
               .groupBy("hour").agg(F.sum("new_clients").alias("clients")))
    return sums.join(clients, "hour", "left").select(
        "hour", "requests", "bytes", "errors", F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"))


def quarantined_lines(spark: SparkSession, work: str) -> DataFrame:
    return BatchLog(spark, f"{work}/quarantine", ACCESS_LOG_SCHEMA).read().drop(BATCH)


# --- citation adjacency ------------------------------------------------------------

def citation_adjacency_stream(spark: SparkSession, source: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """``src, dsts`` over all distinct valid citation lines that have arrived."""
    edges = BatchLog(spark, f"{work}/edges", "src string, dst string")
    counters = BatchLog(spark, f"{work}/counters", COUNTERS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counters.write(_counters(batch, is_edge(edge_fields("line"))), batch_id)
        edges.write(ed.parse_edges(batch, keep=[]), batch_id)

    run_deduplicated(spark, source, CITATION_SCHEMA, ["source_file", "line_no"], f"{work}/checkpoint",
                     handle, max_files_per_trigger)
    return citation_adjacency(spark, work)


def citation_adjacency(spark: SparkSession, work: str) -> DataFrame:
    return ed.adjacency_list(BatchLog(spark, f"{work}/edges", "src string, dst string").read())
