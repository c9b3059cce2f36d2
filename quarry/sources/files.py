"""Line sources over text files.

``read_lines`` is a splittable scan of files, directories or globs.
``read_documents`` tags each line with its file's base name.
``read_ordered_lines`` also numbers lines within their file without a
per-file window: line numbers are the count of lines in earlier splits of the
same file plus the position within the split, so a huge file still reads in
parallel.  ``TextFiles`` stands in for a folder of line tables, so that jobs
and queries read text files as they read tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """``line`` per physical line; a repeated path is read twice (UNION ALL)."""
    return spark.read.text(_paths(paths)).withColumnRenamed("value", "line")


def _file_name(col) -> "F.Column":
    # _metadata.file_name is URL-encoded; keep literal '+' while decoding.
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def read_documents(spark: SparkSession, paths) -> DataFrame:
    """``doc, line`` where ``doc`` is the base name of the line's file."""
    return (spark.read.text(_paths(paths))
            .select(_file_name(F.col("_metadata.file_name")).alias("doc"),
                    F.col("value").alias("line")))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _scan(spark: SparkSession, paths) -> DataFrame:
    """Lines of files and of all files below folders; a missing path is an error.

    Folders are dealt out to one listing task per core.  Spark would start one
    per folder, and with many small folders the reports of these tasks take far
    more of the driver than the files that they find.
    """
    allowed = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(allowed), spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("recursiveFileLookup", True).text(_paths(paths))
    finally:
        spark.conf.set(LISTING_TASKS, allowed)


def read_ordered_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """``file_path, line_no, line`` with 1-based line numbers per file.

    Rows of one file split are contiguous inside one scan partition, so the
    position inside a split is ``monotonically_increasing_id`` minus the
    split's smallest id.  Split sizes are summed over earlier splits of the
    same file (one small row per split) to give each split's offset.
    """
    return _ordered(_scan(spark, paths))


def _ordered(text: DataFrame) -> DataFrame:
    scan = (text
            .select(_file_name(F.col("_metadata.file_path")).alias("file_path"),
                    F.col("_metadata.file_block_start").alias("split_start"),
                    F.monotonically_increasing_id().alias("row_id"),
                    F.col("value").alias("line")))
    splits = (scan.groupBy("file_path", "split_start")
              .agg(F.min("row_id").alias("first_id"), F.count("*").alias("n")))
    per_file = Window.partitionBy("file_path").orderBy("split_start")
    offsets = splits.select(
        "file_path", "split_start", "first_id",
        (F.sum("n").over(per_file) - F.col("n")).alias("offset"))
    return (scan.join(offsets, ["file_path", "split_start"])
            .select("file_path",
                    (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
                    "line"))


@dataclass(frozen=True)
class TextFiles:
    """Text files and folders in place of a folder of line tables.

    Lines end at LF, CR or CRLF, and a byte order mark at the start of a file
    is no text.  Base names are taken literally.  With ``numbered=False`` line
    numbers tell lines apart but don't follow their order, which saves a
    second scan of the files.
    """

    paths: Sequence[str] | str
    numbered: bool = True
    found: DataFrame | None = field(default=None, repr=False, compare=False)

    def listed(self, spark: SparkSession) -> TextFiles:
        """This source with its files listed now, once for all jobs that read it."""
        return replace(self, found=_scan(spark, self.paths))

    def lines(self, spark: SparkSession, file_column: str) -> DataFrame:
        text = _scan(spark, self.paths) if self.found is None else self.found
        if self.numbered:
            # Plans that read the lines twice share this shuffle, and so number them once.
            return _ordered(text).repartition("file_path", "line_no").withColumnRenamed("file_path", file_column)
        return text.select(
            _file_name(F.col("_metadata.file_path")).alias(file_column),
            F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def unnumbered(source: str | TextFiles) -> str | TextFiles:
    """``source`` for work that doesn't depend on the order of lines."""
    return replace(source, numbered=False) if isinstance(source, TextFiles) else source
