"""Spark session helpers.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for scripts and tests that want the settings this package is
tuned for (adaptive execution, UTC session time, no web UI).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    It comes from ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Jobs that cut lineage write below it, so on a cluster it
    must be storage every executor can reach and there is no fallback.  Only
    a local-mode session, where driver and executors share one machine, gets
    a fresh temporary folder when nothing is set.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and sc.master.startswith("local"):
            directory = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        if not directory:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; it must name a shared folder "
                "for checkpoints and staged tables")
        sc.setCheckpointDir(directory)
        directory = sc.getCheckpointDir()
    return directory
