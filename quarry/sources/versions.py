"""Versioned result tables with a ledger of merged input lines.

A table folder holds numbered snapshots ``table/v=<n>`` and matching ledger
parts ``ledger/v=<n>`` listing the line keys merged by version ``n``.  A
version counts once it is named in the small table ``commits``, which happens
after both parts have been written; readers take the newest such version.  A merge never overwrites the snapshot it reads: it
writes the next number, so an interrupted merge leaves the previous version
intact and is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; empty while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, ledger_schema: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema, self.ledger_schema = schema, ledger_schema

    def _commits(self) -> list[int]:
        return sorted(r.v for r in read_or_empty(self.spark, f"{self.root}/commits", "v int").distinct().collect())

    def version(self) -> int:
        """Newest committed version, 0 when nothing has been merged."""
        return max(self._commits(), default=0)

    def table(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/table/v={v}")

    def ledger(self) -> DataFrame:
        """Keys of every line merged up to the newest complete version."""
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.ledger_schema)
        paths = [f"{self.root}/ledger/v={i}" for i in self._commits()]
        return self.spark.read.schema(self.ledger_schema).parquet(*paths)

    def commit(self, table: DataFrame, merged_keys: DataFrame) -> int:
        """Write the next version: the full new table and the keys it merged."""
        v = self.version() + 1
        table.write.mode("overwrite").parquet(f"{self.root}/table/v={v}")
        merged_keys.write.mode("overwrite").parquet(f"{self.root}/ledger/v={v}")
        self.spark.range(1).selectExpr(f"{v} AS v").write.mode("append").parquet(f"{self.root}/commits")
        return v
