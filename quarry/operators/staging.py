"""Staged tables below the session's checkpoint folder.

Iterative jobs write each round's per-vertex table as Parquet and read it
back.  That cuts the lineage like ``DataFrame.checkpoint`` does, and it also
resets the planner's size statistics to the real file size: a checkpoint
keeps the estimate of the plan it replaced, and an inner join's estimate is
the product of its inputs, so over many rounds the estimate grows without
bound.

Nothing is deleted: a stage that runs in rounds reuses a small fixed set of
folders of its own, so what it holds does not grow with the rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.session import checkpoint_dir


class Stage:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/quarry-{name}-{uuid.uuid4().hex}"
        self._written = 0

    def write(self, df: DataFrame, keep: int | None = None) -> DataFrame:
        """Materialise ``df`` as a table of this stage and return it read back.

        With ``keep``, only the last ``keep`` tables written stay readable:
        the one before them is overwritten (rounds that later rounds no
        longer read).
        """
        slot = self._written if keep is None else self._written % (keep + 1)
        path = f"{self.root}/t{slot:05d}"
        df.write.mode("overwrite").parquet(path)
        self._written += 1
        return self.spark.read.schema(df.schema).parquet(path)

    def all_written(self, schema: StructType) -> DataFrame:
        """All tables of this stage as one; they have the same columns and none was overwritten."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.root)
