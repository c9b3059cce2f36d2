"""Core numbers: how deep a vertex lies in the densely linked part of a graph.

A vertex has core number ``k`` if it belongs to some set of vertices that each
have ``k`` neighbours within the set, and to none for ``k + 1``.  Peeling off
the vertices with the fewest neighbours one by one finds these numbers, but
only in sequence.  Here every vertex starts with its number of neighbours and
repeatedly takes the largest ``h`` such that ``h`` of its neighbours stand at
``h`` or more.  The numbers only fall, and they come to rest at the core numbers.

Each vertex also knows how many neighbours hold it, standing at its own number or
more.  It falls only when these become too few, so a round looks at the
neighbours of falling vertices alone, and late rounds are small.

A vertex never needs the list of its neighbours: counts per value are enough,
and values above its own count as its own.  So even a hub has few rows, which
are added up before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import ROLLING, numbered, simple_pairs
from quarry.operators.staging import Stage


def _lowered(links: DataFrame, falling: DataFrame, cores: DataFrame) -> DataFrame:
    """``vertex, old, core, held`` for the vertices ``falling`` (``vertex, core``), after one round."""
    near = (links.join(falling.select(F.col("vertex").alias("src"), F.col("core").alias("old")), "src")
            .join(cores.select(F.col("vertex").alias("dst"), F.col("core").alias("_near")), "dst")
            .groupBy("src", "old", F.least("_near", "old").alias("_value")).agg(F.count("*").alias("_n")))
    at_least = F.sum("_n").over(Window.partitionBy("src").orderBy(F.col("_value").desc()))
    # Between two values that occur, the number of neighbours at or above stays the same.
    below = F.coalesce(F.lead("_value").over(Window.partitionBy("src").orderBy(F.col("_value").desc())), F.lit(0))
    best = near.select("src", "old", at_least.alias("held"), F.least("_value", at_least).alias("core"), below.alias("_below"))
    return (best.where("core > _below").groupBy(F.col("src").alias("vertex"), "old")
            .agg(F.max(F.struct("core", "held")).alias("_best")).select("vertex", "old", "_best.core", "_best.held"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``vertex, core`` for every vertex with a neighbour in ``src, dst``.

    Direction, repeated edges and edges from a vertex to itself do not count.
    The rounds needed grow with the longest chain along which vertices are
    peeled off, which is short in graphs with hubs.
    """
    fixed, rounds = Stage(edges.sparkSession, "cores"), Stage(edges.sparkSession, "cores-rounds")
    falls = Stage(edges.sparkSession, "cores-falls")
    names, pairs = numbered(simple_pairs(edges), fixed)
    links = fixed.write(pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    cores = rounds.write(links.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("core"))
                         .withColumn("held", F.lit(0).cast("bigint")), keep=ROLLING)
    while True:
        # Tables of their own, so that joins know how small they are.
        falling = falls.write(cores.where("held < core").select("vertex", "core"), keep=ROLLING)
        if falling.isEmpty():
            return names.join(cores.withColumnRenamed("vertex", "number"), "number").select("vertex", "core")
        fallen = falls.write(_lowered(links, falling, cores), keep=ROLLING)
        now = (cores.join(fallen.select("vertex", F.col("core").alias("_core"), F.col("held").alias("_held")), "vertex", "left")
               .select("vertex", F.coalesce("_core", "core").alias("core"), F.coalesce("_held", "held").alias("held")))
        lost = (links.join(fallen.select(F.col("vertex").alias("dst"), "old", F.col("core").alias("_low")), "dst")
                .join(now.select(F.col("vertex").alias("src"), "core"), "src").where("old >= core AND _low < core")
                .groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("_lost")))
        cores = rounds.write(now.join(lost, "vertex", "left").select(
            "vertex", "core", (F.col("held") - F.coalesce("_lost", F.lit(0))).alias("held")), keep=ROLLING)
