"""Loads of access-log deliveries into one typed table kept by UTC day.

Below the table's folder, ``records`` is partitioned by ``day`` and
``delivery``, and ``rejected`` by ``delivery`` holds the lines that fail the strict
grammar.  A load replaces only partitions of its own delivery, so days to which
it adds nothing stay untouched, late lines join their own day, and loading a
delivery again, or after a load that broke off, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import weblog as wl
from quarry.operators.staging import Stage
from quarry.sources.versions import read_or_empty

LINE = ["log_file", "line_no"]
RECORDS_SCHEMA = ("log_file string, line_no bigint, ip string, ts_raw string, ts timestamp, request string, "
                  "status int, bytes bigint, day date, delivery string")
REJECTED_SCHEMA = "log_file string, line_no bigint, line string, delivery string"


def _stored(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    # An empty name comes back as NULL from a partition folder.
    return (read_or_empty(spark, f"{root.rstrip('/')}/{part}", schema)
            .withColumn("delivery", F.coalesce("delivery", F.lit(""))))


def loaded_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all deliveries, each line once, with ``day`` (NULL for an impossible date) and ``delivery``."""
    return _stored(spark, root, "records", RECORDS_SCHEMA)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all deliveries that fail the strict grammar."""
    return _stored(spark, root, "rejected", REJECTED_SCHEMA)


def _replace(rows: DataFrame, delivery: str, path: str, *partitions: str) -> None:
    (rows.withColumn("delivery", F.lit(delivery)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "delivery").parquet(path))


def load_delivery(spark: SparkSession, root: str, delivery: str, lines: DataFrame) -> None:
    """Load ``lines`` (``log_file, line_no, line``) as the delivery of that name.

    A line that an earlier delivery brought already is not loaded again.  Equal
    lines have equal days, so only the days of this delivery are searched for them.
    """
    stage, root = Stage(spark, "delivery"), root.rstrip("/")
    records = stage.write(wl.parse_access_log(lines).distinct().withColumn("day", F.to_date(F.date_trunc("day", "ts"))))
    days = [r.day for r in records.select("day").distinct().collect()]
    others = loaded_records(spark, root).where(F.col("delivery") != delivery)
    known = others.where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull()).select(*LINE)
    # Ranges of time keep a day's rows in few files, and spread a large day over several tasks.
    fresh = records.join(known, LINE, "left_anti").repartitionByRange("day", "ts", *LINE)
    _replace(fresh, delivery, f"{root}/records", "day")

    held = rejected_lines(spark, root).where(F.col("delivery") != delivery).select(*LINE)
    bad = stage.write(wl.rejected_log_lines(lines.select(*LINE, "line")).distinct().join(held, LINE, "left_anti"))
    _replace(bad, delivery, f"{root}/rejected")


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """``delivery, outcome, day, lines``: where the lines of each delivery went, ``loaded`` or ``rejected``."""
    loaded = loaded_records(spark, root).select("delivery", F.lit("loaded").alias("outcome"), "day")
    rejected = rejected_lines(spark, root).select("delivery", F.lit("rejected").alias("outcome"),
                                                  F.lit(None).cast("date").alias("day"))
    return loaded.unionByName(rejected).groupBy("delivery", "outcome", "day").agg(F.count("*").alias("lines"))
