"""Text, sharded and sequence-file sinks.

Every sink refuses an output path that is, contains or lies inside one of the
inputs of the DataFrame it writes: replacing an output folder that is also
being read would destroy the input.  Replacement itself is Spark's
``overwrite`` save mode.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(path: str) -> tuple[str, str]:
    """Scheme with authority, and the normal form of an absolute path."""
    scheme, found, rest = path.partition("://")
    if not found:
        scheme, rest = ("file", path.removeprefix("file:"))
        authority = ""
    else:
        authority, slash, rest = rest.partition("/")
        rest = slash + rest
    if not rest.startswith("/"):
        raise ValueError(f"path {path!r} must be absolute")
    return f"{scheme}://{authority}", posixpath.normpath("/" + rest.lstrip("/"))


def _within(child: tuple[str, str], parent: tuple[str, str]) -> bool:
    return child[0] == parent[0] and f"{child[1]}/".startswith(f"{parent[1]}/".replace("//", "/"))


def guard_output(df: DataFrame, output: str, extra_inputs: Iterable[str] = ()) -> str:
    """``output``; raises when it overlaps an input of ``df`` or is relative.

    Overlap means the output is an input file or folder, contains one, or
    lies inside a folder that holds input files (a write there would add
    files to the input).  ``inputFiles`` names files by encoded URIs, so they
    are decoded first.  A path without a scheme counts as a local file's and
    as one of any other file system, since the session decides which it is.
    """
    out = _parts(output)
    folders = {unquote(uri.rpartition("/")[0]) for uri in df.inputFiles()} | set(extra_inputs)
    for folder in sorted(folders):
        source = _parts(folder)
        same = out if "://" in output or output.startswith("file:") else (source[0], out[1])
        if _within(source, same) or _within(same, source):
            raise ValueError(f"output path {output!r} overlaps input {folder!r}")
    return output


def _as_text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def kv_line(key, value) -> Column:
    """``key<TAB>value`` text (a NULL value renders as empty text)."""
    return F.concat_ws("\t", _as_text(key), F.coalesce(_as_text(value), F.lit("")))


def write_kv_lines(df: DataFrame, key, value, path: str, *,
                   order: list | None = None, extra_inputs: Iterable[str] = ()) -> None:
    """Write ``key<TAB>value`` lines, replacing ``path``.

    ``order`` (columns of ``df``) gives a total order of the output: a range
    shuffle orders the part files, so reading them in name order gives the
    sorted result without funnelling it through one task.
    """
    guard_output(df, path, extra_inputs)
    rows = df
    if order:
        rows = rows.orderBy(*order)
    rows.select(kv_line(key, value).alias("value")).write.mode("overwrite").text(path)


def write_sharded(df: DataFrame, key: str, value, path: str, n: int, *,
                  extra_inputs: Iterable[str] = ()) -> None:
    """``n`` key-disjoint files, each ascending by key, replacing ``path``."""
    if n < 1:
        raise ValueError("the number of shards must be at least 1")
    guard_output(df, path, extra_inputs)
    (df.select(F.col(key).alias("_k"), _as_text(value).alias("_v"))
       .repartition(n, "_k")
       .sortWithinPartitions("_k")
       .select(kv_line("_k", "_v").alias("value"))
       .write.mode("overwrite").text(path))


def write_by_shard(df: DataFrame, key: str, value, shard: str, path: str, n: int, *,
                   extra_inputs: Iterable[str] = ()) -> None:
    """Rows of shard ``k`` (an int in ``[0, n)``) go to part file ``k``.

    Each file is ascending by key.  A shard with no rows writes no file.
    """
    if n < 1:
        raise ValueError("the number of shards must be at least 1")
    guard_output(df, path, extra_inputs)
    (df.select(F.col(key).alias("_k"), _as_text(value).alias("_v"), F.col(shard).alias("_s"))
       .repartitionById(n, "_s")
       .sortWithinPartitions("_k")
       .select(kv_line("_k", "_v").alias("value"))
       .write.mode("overwrite").text(path))


def write_lines(df: DataFrame, column: str, path: str, *,
                extra_inputs: Iterable[str] = ()) -> None:
    """Write one text column as lines, replacing ``path``."""
    guard_output(df, path, extra_inputs)
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


SEQUENCE_RECORDS = "records"


def write_sequence_file(df: DataFrame, key: str, value: str, path: str, *,
                        extra_inputs: Iterable[str] = ()) -> None:
    """Write ``(key, value)`` as a SequenceFile of text keys and text values.

    ``path`` is replaced with Spark's overwrite mode holding a one-line
    manifest, and the records go to ``<path>/records``.  Values are written
    as text (NULL as empty text) because PySpark chooses a record type per
    Python value, and mixing 32- and 64-bit integers would abort the write.
    """
    guard_output(df, path, extra_inputs)
    spark = df.sparkSession
    pairs = df.select(_as_text(key).alias("k"), F.coalesce(_as_text(value), F.lit("")).alias("v"))
    spark.createDataFrame([("format=sequencefile key=text value=text dir=records",)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    pairs.rdd.map(tuple).saveAsSequenceFile(path.rstrip("/") + "/" + SEQUENCE_RECORDS)


def read_sequence_file(spark, path: str) -> DataFrame:
    """Read back a folder written by ``write_sequence_file`` as ``key, value``."""
    rdd = spark.sparkContext.sequenceFile(path.rstrip("/") + "/" + SEQUENCE_RECORDS)
    return spark.createDataFrame(rdd, "key string, value string")
