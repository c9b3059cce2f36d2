"""Readers for the line tables: one row per physical line of a delivered file.

Each line table carries the file it came from and the line's 1-based
position.  Deliveries may repeat rows; a (file, line number) pair always has
the same text, so a line is identified by that pair and repeats collapse to
one row with ``distinct_lines``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.files import TextFiles

CORPUS_KEY = ("file_path", "line_no")
ACCESS_LOG_KEY = ("log_file", "line_no")
CITATION_KEY = ("source_file", "line_no")
LINE_KEYS = {"corpus_lines": CORPUS_KEY, "access_log_lines": ACCESS_LOG_KEY, "citation_lines": CITATION_KEY}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str | TextFiles, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``, or the lines of text files in the form of line table ``name``."""
    if isinstance(tables_dir, TextFiles):
        return tables_dir.lines(spark, LINE_KEYS[name][0])
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_lines(df: DataFrame, key=("file_path", "line_no")) -> DataFrame:
    """One row per line key; repeated deliveries of a line count once.

    A key always carries the same text, so rows with equal keys are whole
    copies and ``distinct`` over the columns removes exactly the repeats.  It
    plans as a hash aggregate on all columns (``dropDuplicates`` on the key
    would keep ``first(line)``, a string buffer that forces a sort-based
    aggregate).  The shuffle hashes the full key, so a very large file still
    spreads over many tasks.
    """
    return df.select(*key, *[c for c in df.columns if c not in key]).distinct()


def _line_table(spark: SparkSession, tables_dir: str | TextFiles, name: str) -> DataFrame:
    lines = read_table(spark, tables_dir, name).select(*LINE_KEYS[name], "line")
    return lines if isinstance(tables_dir, TextFiles) else distinct_lines(lines, LINE_KEYS[name])


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus lines: ``file_path, line_no, line``."""
    return _line_table(spark, tables_dir, "corpus_lines")


def access_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct access-log lines: ``log_file, line_no, line``."""
    return _line_table(spark, tables_dir, "access_log_lines")


def citation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citation lines: ``source_file, line_no, line``."""
    return _line_table(spark, tables_dir, "citation_lines")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stop words (exact, case-sensitive strings)."""
    return read_table(spark, tables_dir, "stop_words").select("word").where("word IS NOT NULL").distinct()


def ip_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client prefix to location lookup; the prefix is unique."""
    return read_table(spark, tables_dir, "ip_locations").select("prefix", "location")


def client_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed bot/human labels per client."""
    return read_table(spark, tables_dir, "client_labels").select(
        "client", "is_bot", "labeled_at", "label_source")
