"""Upserts of newly arrived line files into existing result tables.

Each merge reads the newest version of a ``VersionedTable``, drops batch lines
whose key is already in the table's ledger (so merging a batch again changes
nothing), folds the rest into the table with a full outer join on the result
key, and writes the next version together with the keys it merged.  The
result equals the batch query over every line merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import edges as ed
from quarry.operators import index as ix
from quarry.operators import text as tx
from quarry.operators import weblog as wl
from quarry.sources.tables import distinct_lines
from quarry.sources.versions import VersionedTable

ADJACENCY_SCHEMA = "src string, dsts array<string>"
INDEX_SCHEMA = "word string, docs array<string>"
TOTALS_SCHEMA = "ip string, total_bytes bigint, lines bigint"


def _fresh(batch: DataFrame, table: VersionedTable, key: list[str]) -> DataFrame:
    return distinct_lines(batch, key).join(table.ledger(), key, "left_anti")


def citation_adjacency_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, ADJACENCY_SCHEMA, "source_file string, line_no bigint")


def upsert_citation_adjacency(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Insert new citing patents, append cited lists of known ones (duplicates kept)."""
    table = citation_adjacency_table(spark, root)
    key = ["source_file", "line_no"]
    fresh = _fresh(batch_lines, table, key)
    added = ed.adjacency_list(ed.parse_edges(fresh)).withColumnRenamed("dsts", "_new")
    empty = F.array().cast("array<string>")
    merged = (table.table().join(added, "src", "full")
              .select("src", F.array_sort(F.concat(F.coalesce("dsts", empty), F.coalesce("_new", empty)))
                      .alias("dsts")))
    table.commit(merged, fresh.select(*key))
    return table.table()


def inverted_index_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, INDEX_SCHEMA, "file_path string, line_no bigint")


def upsert_inverted_index(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Insert new words, union the document sets of known ones."""
    table = inverted_index_table(spark, root)
    key = ["file_path", "line_no"]
    fresh = _fresh(batch_lines, table, key)
    postings = ix.inverted_index(tx.with_doc(fresh), "doc", "docs")
    table.commit(ix.merge_postings(table.table(), postings, "docs"), fresh.select(*key))
    return table.table()


def client_totals_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, TOTALS_SCHEMA, "log_file string, line_no bigint")


def upsert_client_totals(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Insert new clients, add the batch's bytes and line counts to known ones."""
    table = client_totals_table(spark, root)
    key = ["log_file", "line_no"]
    fresh = _fresh(batch_lines, table, key)
    added = (wl.bytes_per_client(wl.parse_access_log(fresh))
             .select("ip", F.col("total_bytes").alias("_b"), F.col("lines").alias("_l")))
    both_null = F.col("total_bytes").isNull() & F.col("_b").isNull()
    merged = (table.table().join(added, "ip", "full").select(
        "ip",
        F.when(both_null, F.lit(None).cast("bigint"))
         .otherwise(F.coalesce("total_bytes", F.lit(0)) + F.coalesce("_b", F.lit(0))).alias("total_bytes"),
        (F.coalesce("lines", F.lit(0)) + F.coalesce("_l", F.lit(0))).cast("bigint").alias("lines")))
    table.commit(merged, fresh.select(*key))
    return table.table()
