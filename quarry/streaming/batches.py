"""Restartable micro-batch plumbing shared by the streaming jobs.

A stream of line rows is de-duplicated on its line key with
``dropDuplicates`` (state kept in the query's checkpoint), so a line
delivered twice, in one batch or in a later one, is seen once.  Each
micro-batch then writes its contribution into ``BatchLog`` tables, which are
Parquet tables partitioned by batch id.  If the query stops after a batch
wrote its output but before Spark committed it, the batch is replayed from
the same offsets and state after the restart and overwrites exactly its own
partitions, so nothing is lost or counted twice.  Result tables are
aggregates over the logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.versions import read_or_empty

BATCH = "batch_id"


class BatchLog:
    """A Parquet table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BATCH).parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or only those of batches before ``before``."""
        rows = read_or_empty(self.spark, self.path, f"{self.schema}, {BATCH} bigint")
        return rows if before is None else rows.where(F.col(BATCH) < before)


def run_deduplicated(spark: SparkSession, source: str, schema: StructType | str, key: list[str],
                     checkpoint: str, handle: Callable[[DataFrame, int], None],
                     max_files_per_trigger: int | None = None,
                     prepare: Callable[[DataFrame], DataFrame] | None = None,
                     then: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process every file now in ``source`` and stop (``availableNow``).

    ``handle(batch, batch_id)`` receives each micro-batch of rows whose
    ``key`` was not seen before; ``prepare`` (optional) maps the line rows to
    the rows that are de-duplicated, and ``then`` (optional) is a keyed
    operation with state of its own on what is left.  Running again later resumes from
    ``checkpoint`` with the files that arrived since.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    if prepare is not None:
        rows = prepare(rows)
    fresh = rows.dropDuplicates(key)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    query = ((then(fresh) if then else fresh).writeStream.outputMode("update" if then else "append").foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
