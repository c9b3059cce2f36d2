"""Alerts on clients that send many requests within a short window of a log stream.

Lines may come late, in any order and more than once.  So the stream keeps, in
state of its own, how many requests each client sent in each second.  One value
of the state holds an hour of some of the clients: a batch rewrites only the
hours that its lines belong to, and a value stays small however often a
client calls, since an hour has 3,600 seconds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import weblog as wl
from quarry.streaming.batches import BATCH, BatchLog, run_deduplicated
from quarry.streaming.jobs import ACCESS_LOG_SCHEMA

WINDOW_SECONDS = 300
LIMIT = 10
# Parts into which an hour's clients are split, each handled on its own.
CLIENT_BUCKETS = 4

_ALERTS = "ip string, window_start timestamp, requests bigint, reached_at timestamp"
_COUNTS = pa.schema([("ip", pa.string()), ("second", pa.int64()), ("n", pa.int64())])


def _records(lines: DataFrame) -> DataFrame:
    second = F.unix_seconds("ts")
    return wl.parse_access_log(lines).where(F.col("ts").isNotNull()).select(
        "log_file", "line_no", "ip", second.alias("second"), F.floor(second / 3600).alias("hour"),
        F.pmod(F.xxhash64("ip"), F.lit(CLIENT_BUCKETS)).alias("bucket"))


def _windows_reached(limit: int, window: int) -> Callable:
    def update(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        """Add new requests to the counts of an hour, and tell of the windows that they bring to the limit or beyond."""
        new = pd.concat([f.groupby(["ip", "second"], as_index=False).size() for f in frames]).rename(columns={"size": "n"})
        old = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        counts = pd.concat([*old, new]).groupby(["ip", "second"], as_index=False)["n"].sum()
        held = pa.BufferOutputStream()
        with pa.ipc.new_stream(held, _COUNTS) as out:
            out.write_table(pa.Table.from_pandas(counts, _COUNTS, preserve_index=False))
        state.update((held.getvalue().to_pybytes(),))

        counts["start"] = counts["second"] // window * window
        changed = new.assign(start=new["second"] // window * window)[["ip", "start"]].drop_duplicates()
        counts = counts.merge(changed, on=["ip", "start"]).sort_values("second")
        counts["requests"] = counts.groupby(["ip", "start"])["n"].cumsum()
        full = counts[counts["requests"] >= limit]
        yield full.groupby(["ip", "start"], as_index=False).agg(requests=("requests", "max"), reached=("second", "min"))
    return update


def request_burst_alerts_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None, *,
                                limit: int = LIMIT, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``ip, window_start, requests, reached_at`` for each client and window with at least ``limit`` requests.

    ``reached_at`` is the time of the request that reached the limit, in the
    order of the requests' own times.  An alert is written by the batch that
    brings its window to the limit, and again when the window grows.
    ``window_seconds`` must divide an hour.
    """
    if 3600 % window_seconds:
        raise ValueError("window_seconds must divide an hour")
    alerts = BatchLog(spark, f"{work}/alerts", _ALERTS)

    def count(fresh: DataFrame) -> DataFrame:
        return fresh.select("hour", "bucket", "ip", "second").groupBy("hour", "bucket").applyInPandasWithState(
            _windows_reached(limit, window_seconds), "ip string, start bigint, requests bigint, reached bigint",
            "counts binary", "update", "NoTimeout")

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts.write(batch.select("ip", F.timestamp_seconds("start").alias("window_start"), "requests",
                                  F.timestamp_seconds("reached").alias("reached_at")), batch_id)

    run_deduplicated(spark, source, ACCESS_LOG_SCHEMA, ["log_file", "line_no"], f"{work}/checkpoint", handle,
                     max_files_per_trigger, prepare=_records, then=count)
    return request_burst_alerts(spark, work)


def request_burst_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The newest alert of each client and window."""
    newest = F.max_by(F.struct("requests", "reached_at"), BATCH).alias("a")
    return (BatchLog(spark, f"{work}/alerts", _ALERTS).read().groupBy("ip", "window_start").agg(newest)
            .select("ip", "window_start", "a.requests", "a.reached_at"))
