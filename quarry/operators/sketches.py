"""Bounded-memory estimates: distinct counts, quantiles and frequent items.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^16
  buckets: about 0.4% relative standard error for large counts, and exact
  coupon lists while a group has few distinct values.  A sketch's size is
  fixed by its bucket count, whatever the number of distinct values.
* Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error
  about 0.01% of the group), which returns values that occur in the data.
* Frequent items use a mergeable Misra-Gries summary.  Each task keeps at
  most ``k`` counters while it reads its rows batch by batch; the per-task
  summaries are then summed per item by a normal aggregate and cut back to
  ``k`` counters by subtracting the (k+1)-th largest sum.  Every estimate is
  an undercount by at most ``N / (k + 1)`` for ``N`` items in total.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(col, lg_k: int = HLL_LG_K):
    """HyperLogLog estimate of the number of distinct values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities=(0.5, 0.95, 0.99),
                     names=("p50", "p95", "p99"), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact row count ``requests`` and approximate quantiles of ``value``."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.groupBy(group).agg(F.count("*").alias("requests"), q.alias("_q"))
    return out.select(group, "requests", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _summarise(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch["item"].value_counts()
            counts = counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})
    return run


def frequent_items(items: DataFrame, column: str, k: int) -> DataFrame:
    """``item, count`` Misra-Gries estimates for at most ``k`` candidate items.

    ``items`` holds one row per occurrence; NULLs are ignored.
    """
    rows = items.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    partial = rows.mapInPandas(_summarise(k), "item string, count bigint")
    merged = partial.groupBy("item").agg(F.sum("count").alias("count"))
    cut = F.coalesce(
        merged.orderBy(F.col("count").desc()).limit(k + 1)
        .agg(F.when(F.count("*") > k, F.min("count")).alias("_cut")).scalar(),
        F.lit(0))
    return merged.select("item", (F.col("count") - cut).alias("count")).where(F.col("count") > 0)


def heavy_hitters(items: DataFrame, column: str, share: float, below: float, k: int) -> DataFrame:
    """Items estimated to make up at least ``share`` of all rows.

    With an error of at most ``N / (k + 1)``, the report threshold halfway
    between ``below`` and ``share`` reports every item of true share
    ``>= share`` and none below ``below`` whenever ``N / (k + 1)`` is smaller
    than half the gap.
    """
    if not below < share:
        raise ValueError("the exclusion share must be below the report share")
    if 1.0 / (k + 1) >= (share - below) / 2:
        raise ValueError("k is too small for the requested separation")
    total = items.where(F.col(column).isNotNull()).agg(F.count("*").alias("_n")).scalar()
    threshold = (share + below) / 2
    summary = frequent_items(items, column, k)
    return summary.where(F.col("count") >= F.lit(threshold) * total).select(
        F.col("item").alias(column), F.col("count").cast("double").alias("estimate"))
