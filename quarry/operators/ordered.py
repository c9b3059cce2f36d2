"""Order-dependent scans that stay parallel on very large groups.

A window over a whole group (one file, one client) puts the group on one
task.  These helpers split each group into blocks of the ordering column,
scan inside blocks with small windows, and stitch the blocks together with a
second scan over one summary row per block.  A group of ``m`` rows then costs
``m / block`` rows in its largest single-task step.

``global_positions`` numbers rows of a total order without a single-partition
window: a range shuffle sorts the rows, each partition is counted, and the
(few) partition counts are summed into offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, null-safe.

    A plain equality would filter nulls out of one side only, and Spark then
    scans and shuffles the shared input of both sides twice.
    """
    right = right.select(*(F.col(k).alias(f"_r{k}") for k in keys), *(c for c in right.columns if c not in keys))
    matched = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_r{k}")) for k in keys))
    return left.join(right, matched, "left").drop(*(f"_r{k}" for k in keys))


def previous_nonnull_in_group(df: DataFrame, group: list[str], order: str, value: str,
                              out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: ``value`` of the nearest earlier row of the group where it is not NULL.

    ``order`` is an integer column, unique within the group.  Inside a block
    the nearest earlier value is a running ``last(..., ignorenulls)``; rows
    with none in their block take the last value of the nearest earlier
    block that has one, found by the same scan over one row per block.  The
    block rows come from the already partitioned window output, and the
    carry is joined back on the block key, so the large side is shuffled
    once.
    """
    b = "_blk"
    rows = df.withColumn(b, F.floor(F.col(order) / block))
    w = (Window.partitionBy(*group, b).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_in", F.last(value, ignorenulls=True).over(w))
    block_last = inside.groupBy(*group, b).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_bl"))
    wb = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = block_last.select(*group, b, F.last("_bl", ignorenulls=True).over(wb).alias("_carry"))
    return (_same(inside, carried, [*group, b])
            .withColumn(out, F.coalesce("_in", "_carry"))
            .drop("_in", "_carry", b))


def prefix_max_in_group(df: DataFrame, group: list[str], order: str, value: str,
                        out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows of the group strictly before in ``order``."""
    b = "_blk"
    rows = df.withColumn(b, F.floor(F.col(order) / block))
    w = (Window.partitionBy(*group, b).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_in", F.max(value).over(w))
    block_max = inside.groupBy(*group, b).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select(*group, b, F.max("_bmax").over(wb).alias("_before"))
    return (_same(inside, before, [*group, b])
            .withColumn(out, F.greatest("_in", "_before"))
            .drop("_in", "_before", b))


def prefix_sum_in_group(df: DataFrame, group: list[str], order: str, value: str,
                        out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the group strictly before in ``order``, 0 for the first."""
    b = "_blk"
    rows = df.withColumn(b, F.floor(F.col(order) / block))
    w = (Window.partitionBy(*group, b).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_in", F.sum(value).over(w))
    block_sum = inside.groupBy(*group, b).agg(F.sum(value).alias("_bsum"))
    wb = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = block_sum.select(*group, b, F.sum("_bsum").over(wb).alias("_before_block"))
    return (_same(inside, before, [*group, b])
            .withColumn(out, F.coalesce("_in", F.lit(0)) + F.coalesce("_before_block", F.lit(0)))
            .drop("_in", "_before_block", b))


def global_positions(df: DataFrame, order: list, out: str = "seq",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    Rows are range-partitioned on the full order (so a frequent leading key
    is spread over several partitions), sorted inside partitions and written
    to the checkpoint folder, which fixes the layout that the partition counts
    refer to.  Offsets are a running sum over one row per partition.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_rid", F.monotonically_increasing_id()))
    frozen = sorted_rows.checkpoint(eager=True)
    counts = frozen.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_rid").alias("_r0"))
    offsets = counts.select(
        "_pid", "_r0",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (frozen.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_off") + F.col("_rid") - F.col("_r0") + 1)
            .drop("_pid", "_rid", "_r0", "_off"))
